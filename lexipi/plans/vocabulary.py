"""Jobs on how the vocabulary of ``text_lines`` varies: spellings, surges, distinct words of any period.

A line's day is the date of ``written_ts``. Rows with an equal ``line_id`` are
copies of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexipi.functions.tokens import token_array
from lexipi.operators.text import count_words, tokenize
from lexipi.plans.batches import count_batches
from lexipi.plans.words import text_lines, word_counts
from lexipi.session import new_work_folder

# 2**14 registers: a standard error of 0.8 %, in 16 KB for each day at most.
SKETCH_BITS = 14
SURGE_SCORE = 15.13
DAYS_BEFORE = 28


def spelling_variants(counts: DataFrame, least_count: int = 10, least_chars: int = 4) -> DataFrame:
    """Pairs of words that are one edit apart: (word, variant, word_cnt, variant_cnt).

    An edit inserts, deletes or replaces one character. ``word`` is the more
    frequent one, on a tie the smaller, and occurs at least ``least_count``
    times; both have ``least_chars`` characters or more. ``counts`` has
    (word, cnt).

    Words one replacement apart are equal once the character at that place is
    left out, and of two words one insertion apart the longer one becomes the
    other. So words are joined on hashes of what is left of them, not
    compared in pairs, and only pairs that meet are measured. Both sides are
    shuffled: a word has more keys than Spark's size estimate expects, so it
    would send a large vocabulary to every executor.
    """
    def keys(word: Column, longer: int, whole: int) -> Column:
        places = F.sequence(F.lit(1), F.length(word))
        replaced = F.transform(places, lambda i: F.xxhash64(i, F.left(word, i - 1), F.lit("|"), F.substring(word, i + 1, F.length(word))))
        shorter = F.transform(places, lambda i: F.xxhash64(F.lit(longer), F.concat(F.left(word, i - 1), F.substring(word, i + 1, F.length(word)))))
        return F.explode(F.concat(replaced, F.array_distinct(shorter), F.array(F.xxhash64(F.lit(whole), word))))

    long_enough = counts.where(F.length("word") >= least_chars)
    word = long_enough.where(F.col("cnt") >= least_count).select("word", F.col("cnt").alias("word_cnt"), keys(F.col("word"), -1, -2).alias("key"))
    variant = long_enough.select(F.col("word").alias("variant"), F.col("cnt").alias("variant_cnt"), keys(F.col("word"), -2, -1).alias("key"))
    first = (F.col("word_cnt") > F.col("variant_cnt")) | (F.col("word_cnt") == F.col("variant_cnt")) & (F.col("word") < F.col("variant"))
    return (
        word.join(variant.hint("merge"), "key").where(first & (F.levenshtein("word", "variant", 1) == 1))
        .select("word", "variant", "word_cnt", "variant_cnt")
    )


def spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspellings and other written forms of the frequent words of all lines."""
    # Written, as both sides of the join read the counts.
    folder = new_work_folder(spark, "word-counts")
    word_counts(spark, tables_dir).write.parquet(folder)
    return spelling_variants(spark.read.parquet(folder))


def _lines_of_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line once: (line_id, day, line)."""
    return text_lines(spark, tables_dir).select("line_id", F.to_date("written_ts").alias("day"), "line").distinct()


def word_surge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a word is in far more lines than in the four weeks before: (word, day, n_lines, expected, score).

    The score is the log-likelihood ratio of the word's share of the day's
    lines against its share of those four weeks. Words are counted by day
    first, so a word has at most one row a day in the window over its days.
    """
    lines = _lines_of_days(spark, tables_dir)
    number = F.unix_date("day").alias("number")
    totals = lines.groupBy("day").agg(F.count(F.lit(1)).alias("day_lines")).select("day", "day_lines", number)
    # One row a day, however many lines there are.
    before = totals.select(F.explode(F.sequence(F.col("number") + 1, F.col("number") + DAYS_BEFORE)).alias("number"), F.col("day_lines").alias("earlier"))
    totals = totals.join(before.groupBy("number").agg(F.sum("earlier").alias("earlier_lines")), "number").select("day", "day_lines", "earlier_lines")

    holding = lines.select("day", F.explode(F.array_distinct(token_array("line"))).alias("word"))
    counts = count_words(holding, by=["day"], count="n_lines")
    weeks = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    both = counts.withColumn("earlier", F.coalesce(F.sum("n_lines").over(weeks), F.lit(0))).join(F.broadcast(totals), "day")
    a, b, day, past = (F.col(c).cast("double") for c in ("n_lines", "earlier", "day_lines", "earlier_lines"))
    share = (a + b) / (day + past)
    score = 2 * (a * F.ln(a / (day * share)) + F.when(b > 0, b * F.ln(b / (past * share))).otherwise(0.0))
    return (
        both.where(a * past > b * day)
        .select("word", "day", "n_lines", (day * b / past).alias("expected"), score.alias("score"))
        .where(F.col("score") >= SURGE_SCORE)
    )


WORD_SURGE_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, written_ts::DATE AS day, line FROM text_lines),
t AS (SELECT day, count(*) AS day_lines FROM l GROUP BY day),
p AS (SELECT t.day, t.day_lines, sum(e.day_lines) AS earlier_lines FROM t JOIN t e ON e.day BETWEEN t.day - 28 AND t.day - 1 GROUP BY t.day, t.day_lines),
w AS (SELECT day, unnest(list_distinct(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS word FROM l),
c AS (SELECT word, day, count(*) AS a FROM w GROUP BY word, day),
b AS (
  SELECT *, coalesce(sum(a) OVER (PARTITION BY word ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS b FROM c
),
s AS (
  SELECT word, day, a, day_lines * b / earlier_lines::DOUBLE AS expected, a * earlier_lines > b * day_lines AS more,
         2 * (a * ln(a / (day_lines * ((a + b) / (day_lines + earlier_lines)::DOUBLE)))
              + CASE WHEN b > 0 THEN b * ln(b / (earlier_lines * ((a + b) / (day_lines + earlier_lines)::DOUBLE))) ELSE 0 END) AS score
  FROM b JOIN p USING (day)
)
SELECT word, day, a::BIGINT AS n_lines, expected, score FROM s WHERE more AND score >= 15.13
"""


def summarise_days(lines: DataFrame, folder: str) -> None:
    """Write a sketch of the words used on each day of ``lines`` (day, line); days without a word have an empty one."""
    words = lines.select("day", F.explode_outer(token_array("line")).alias("word"))
    words.groupBy("day").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("words")).write.parquet(folder)


def distinct_words_of_periods(summaries: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For each stored day, the distinct words of the ``lengths`` days that end with it, as (day, n_words_<length>d).

    Sketches of several days merge into the sketch of all their words, so a
    word used on many days counts once and no text is read.
    """
    ends = F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1))).alias("ago")
    spread = summaries.select("words", "day", ends).select("words", "ago", F.date_add("day", F.col("ago")).alias("day"))
    merged = spread.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(
        *(F.hll_union_agg(F.when(F.col("ago") < n, F.col("words"))).alias(f"_{n}") for n in lengths)
    )
    return merged.select("day", *(F.hll_sketch_estimate(f"_{n}").alias(f"n_words_{n}d") for n in lengths))


def rolling_distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words of the last 7 and 28 days, from stored daily sketches alone, within 5 % of the exact number."""
    folder = new_work_folder(spark, "daily-words")
    summarise_days(text_lines(spark, tables_dir).select(F.to_date("written_ts").alias("day"), "line"), folder)
    return distinct_words_of_periods(spark.read.parquet(folder))


def count_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered word counts against a recount of the text, per source and day.

    (source, day, n_same, n_different, n_only_delivered, n_only_text). Both
    sides are added up in one grouping, which also matches null sources.
    """
    first = F.min(F.struct("delivered_ts", -F.col("cnt"), F.col("source"), F.col("count_date").alias("day"), F.col("cnt").alias("delivered"))).alias("first")
    delivered = count_batches(spark, tables_dir).groupBy("batch_id", "word").agg(first).select("word", "first.source", "first.day", "first.delivered")
    lines = text_lines(spark, tables_dir).select("line_id", "source", F.to_date("written_ts").alias("day"), "line").distinct()
    recount = count_words(tokenize(lines, keep=["source", "day"]), by=["source", "day"], count="recounted")
    both = delivered.unionByName(recount, allowMissingColumns=True).groupBy("source", "day", "word").agg(
        F.sum("delivered").alias("delivered"), F.sum("recounted").alias("recounted")
    )
    return both.groupBy("source", "day").agg(
        F.count_if(F.col("delivered") == F.col("recounted")).alias("n_same"),
        F.count_if(F.col("delivered") != F.col("recounted")).alias("n_different"),
        F.count_if(F.col("recounted").isNull()).alias("n_only_delivered"),
        F.count_if(F.col("delivered").isNull()).alias("n_only_text"),
    )


COUNT_RECONCILIATION_SQL = r"""
WITH d AS (
  SELECT source, count_date AS day, word, sum(cnt) AS delivered FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, word ORDER BY delivered_ts, cnt DESC) AS rn FROM count_batches
  ) WHERE rn = 1 GROUP BY ALL
), t AS (
  SELECT source, day, word, count(*) AS recounted FROM (
    SELECT source, written_ts::DATE AS day, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM (SELECT DISTINCT line_id, source, written_ts, line FROM text_lines)
  ) GROUP BY ALL
), b AS (
  SELECT source, day, word, sum(delivered) AS delivered, sum(recounted) AS recounted FROM (
    SELECT source, day, word, delivered, NULL AS recounted FROM d UNION ALL SELECT source, day, word, NULL, recounted FROM t
  ) GROUP BY ALL
)
SELECT source, day, count(*) FILTER (delivered = recounted) AS n_same, count(*) FILTER (delivered != recounted) AS n_different,
       count(*) FILTER (recounted IS NULL) AS n_only_delivered, count(*) FILTER (delivered IS NULL) AS n_only_text
FROM b GROUP BY source, day
"""
