"""Word statistics over ``text_lines`` (lines of raw text files).

``text_lines`` holds one row per line with its file, byte offset, source
collection, event time and arrival time; re-delivered copies repeat a row
exactly and count like any other row unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.operators.approx import approx_distinct, approx_frequent
from lexipi.operators.ranking import most_frequent, rank_all, sort_by_key, top_k_per_group
from lexipi.operators.text import (
    count_words,
    drop_stopwords,
    stop_words_of_array,
    stop_words_of_config,
    sum_by_key,
    tokenize,
    with_stop_flag,
    word_count,
)
from lexipi.functions.tokens import token_array
from lexipi.session import new_work_folder, spread
from lexipi.tables import read_table

DEFAULT_STOP_LIST = "default"

# Bytes of text that one task counts by file, and the span of a file that stays together.
PART_BYTES = 32 << 20
SPAN_BYTES = 1 << 20


def text_lines(spark: SparkSession, tables_dir: str, *columns: str, partitions: int | None = None) -> DataFrame:
    """The ``text_lines`` table, or only ``columns`` of it, dealt into ``partitions`` if given."""
    table = read_table(spark, tables_dir, "text_lines")
    return spread(table.select(*columns) if columns else table, partitions)


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, word) for every token occurrence of every line."""
    return tokenize(text_lines(spark, tables_dir, "line_id", "line"), text="line", keep=["line_id"])


TOKENS_SQL = r"""
SELECT line_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
"""


def stopword_filter(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_STOP_LIST) -> DataFrame:
    """Tokens that equal no word of the named stop list's ``words`` array."""
    stop = stop_words_of_array(read_table(spark, tables_dir, "stop_lists"), list_name)
    return drop_stopwords(tokens(spark, tables_dir), stop)


STOPWORD_FILTER_SQL = r"""
WITH stop AS (
  SELECT DISTINCT unnest(words) AS word FROM stop_lists WHERE list_name = 'default'
), t AS (
  SELECT line_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
)
SELECT line_id, word FROM t WHERE word NOT IN (SELECT word FROM stop WHERE word IS NOT NULL AND word <> '')
"""


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, cnt) over every row of ``text_lines``, copies included."""
    return word_count(text_lines(spark, tables_dir, "line"), text="line")


WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""


def file_parts(lines: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """(file_path, line) in parts of about ``part_bytes`` of text, neighbouring lines of a file together.

    Nearly every word is new to a part when words are counted by file, so a
    task keeps about as many counts as it reads words. Parts of a fixed size
    bound its memory however large the stored files and their row groups are,
    and a large file is still counted by many tasks.
    """
    size = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    parts = max(lines.sparkSession.sparkContext.defaultParallelism, -(-size // part_bytes))
    span = F.floor(F.col("byte_offset") / F.lit(SPAN_BYTES))
    return lines.select("file_path", "byte_offset", "line").repartition(parts, "file_path", span).select("file_path", "line")


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_path, word, cnt) per input file."""
    lines = file_parts(text_lines(spark, tables_dir))
    return word_count(lines, text="line", by=["file_path"]).select("file_path", "word", "cnt")


WORD_COUNT_BY_FILE_SQL = r"""
SELECT file_path, word, count(*)::BIGINT AS cnt
FROM (SELECT file_path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY file_path, word
"""


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, word, cnt) per source collection; a null source is its own group."""
    return word_count(text_lines(spark, tables_dir, "source", "line"), text="line", by=["source"]).select("source", "word", "cnt")


WORD_COUNT_BY_SOURCE_SQL = r"""
SELECT source, word, count(*)::BIGINT AS cnt
FROM (SELECT source, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY source, word
"""


def merge_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source counts merged into overall counts per word."""
    return sum_by_key(word_count_by_source(spark, tables_dir), ["word"], "cnt")


def sorted_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in ascending UTF-8 byte order of word."""
    return sort_by_key(word_counts(spark, tables_dir), "word")


def top_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent word and its count (smallest word on a tie)."""
    return most_frequent(word_counts(spark, tables_dir))


MOST_FREQUENT_SQL = r"""
SELECT word, cnt FROM (
""" + WORD_COUNT_SQL + r"""
) ORDER BY cnt DESC, word LIMIT 1
"""


def most_frequent_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's most frequent word; files with no token have no row."""
    return most_frequent(word_count_by_file(spark, tables_dir), by=["file_path"]).select("file_path", "word", "cnt")


MOST_FREQUENT_PER_FILE_SQL = r"""
SELECT file_path, word, cnt FROM (
  SELECT file_path, word, cnt, row_number() OVER (PARTITION BY file_path ORDER BY cnt DESC, word) AS rn FROM (
""" + WORD_COUNT_BY_FILE_SQL + r"""
  )
) WHERE rn = 1
"""


def top_words_per_source(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each source, ranks 1..k without shared ranks."""
    return top_k_per_group(word_count_by_source(spark, tables_dir), by=["source"], k=k)


TOP_WORDS_PER_SOURCE_SQL = r"""
SELECT source, rnk::INTEGER AS rnk, word, cnt FROM (
  SELECT source, word, cnt, row_number() OVER (PARTITION BY source ORDER BY cnt DESC, word) AS rnk FROM (
""" + WORD_COUNT_BY_SOURCE_SQL + r"""
  )
) WHERE rnk <= 10
"""


def word_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with its unique frequency rank (count descending, then word)."""
    return rank_all(word_counts(spark, tables_dir))


WORD_RANK_SQL = r"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rnk FROM (
""" + WORD_COUNT_SQL + ")"


def word_counts_without_config_stop_list(
    spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_STOP_LIST
) -> DataFrame:
    """Word counts after dropping the words of a stop list's configuration string."""
    stop = stop_words_of_config(read_table(spark, tables_dir, "stop_lists"), list_name)
    return word_count(text_lines(spark, tables_dir, "line"), text="line", stop_words=stop)


WORD_COUNT_STOPWORDS_SQL = r"""
WITH stop AS (
  SELECT DISTINCT unnest(regexp_extract_all(raw_value, '[^, \t\n\r\f]+')) AS word
  FROM stop_lists WHERE list_name = 'default'
)
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word NOT IN (SELECT word FROM stop)
GROUP BY word
"""


def most_frequent_after_stopwords(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_STOP_LIST) -> DataFrame:
    """The most frequent word once the configured stop list is removed."""
    return most_frequent(word_counts_without_config_stop_list(spark, tables_dir, list_name))


MOST_FREQUENT_AFTER_STOPWORDS_SQL = (
    "SELECT word, cnt FROM (" + WORD_COUNT_STOPWORDS_SQL + ") ORDER BY cnt DESC, word LIMIT 1"
)


def stop_list_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(list_id, list_name, word) for the distinct pieces of every configuration string."""
    lists = read_table(spark, tables_dir, "stop_lists")
    from lexipi.functions.tokens import split_stop_config

    return lists.select("list_id", "list_name", F.explode(split_stop_config("raw_value")).alias("word"))


STOP_LIST_PARSE_SQL = r"""
SELECT DISTINCT list_id, list_name, unnest(regexp_extract_all(raw_value, '[^, \t\n\r\f]+')) AS word FROM stop_lists
"""


def stopword_share_per_source(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_STOP_LIST) -> DataFrame:
    """Per source: tokens, tokens in the stop list, and their share.

    Counting per (source, word) first means the stop-list join runs on
    distinct words, not on every token.
    """
    stop = stop_words_of_array(read_table(spark, tables_dir, "stop_lists"), list_name)
    counts = word_count_by_source(spark, tables_dir)
    flagged = with_stop_flag(counts, stop)
    per_source = flagged.groupBy("source").agg(
        F.sum("cnt").cast("long").alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("is_stop"), F.col("cnt"))), F.lit(0)).cast("long").alias("n_stop"),
    )
    sources = text_lines(spark, tables_dir).select(F.col("source").alias("_source")).distinct()
    out = sources.join(per_source, sources["_source"].eqNullSafe(per_source["source"]), "left").select(
        F.col("_source").alias("source"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce("n_stop", F.lit(0)).cast("long").alias("n_stop"),
    )
    return out.withColumn(
        "stop_share",
        F.when(F.col("n_tokens") == F.lit(0), F.lit(None).cast("double")).otherwise(
            F.col("n_stop").cast("double") / F.col("n_tokens").cast("double")
        ),
    )


STOPWORD_SHARE_PER_SOURCE_SQL = r"""
WITH stop AS (
  SELECT DISTINCT unnest(words) AS word FROM stop_lists WHERE list_name = 'default'
), t AS (
  SELECT source, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
), s AS (SELECT DISTINCT source FROM text_lines),
agg AS (
  SELECT source, count(*)::BIGINT AS n_tokens,
         count(*) FILTER (WHERE word IN (SELECT word FROM stop WHERE word IS NOT NULL))::BIGINT AS n_stop
  FROM t GROUP BY source
)
SELECT s.source, coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(n_stop, 0)::BIGINT AS n_stop,
       CASE WHEN coalesce(n_tokens, 0) = 0 THEN NULL ELSE n_stop::DOUBLE / n_tokens::DOUBLE END AS stop_share
FROM s LEFT JOIN agg ON s.source IS NOT DISTINCT FROM agg.source
"""


def corpus_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows, blank rows, tokens, distinct words and bytes (line plus newline).

    One tokenizing pass over parts of bounded size. Each line becomes one row per token
    (or a single row without a word when it has none), and the line's own
    figures ride on its first row. Aggregating by (file, word) first gives
    the distinct words and spreads a large file over many tasks; the second
    aggregate by file then combines those rows before its shuffle.
    """
    lines = file_parts(text_lines(spark, tables_dir)).select(
        "file_path", (F.octet_length("line") + F.lit(1)).alias("_bytes"), token_array("line").alias("_tokens")
    )
    exploded = lines.select(
        "file_path", "_bytes", F.size("_tokens").alias("_n"), F.posexplode_outer("_tokens").alias("_pos", "word")
    )
    first = F.coalesce(F.col("_pos"), F.lit(0)) == F.lit(0)
    per_word = exploded.groupBy("file_path", "word").agg(
        F.count("word").alias("_tokens"),
        F.count_if(first).alias("_rows"),
        F.count_if(first & (F.col("_n") == F.lit(0))).alias("_blank"),
        F.sum(F.when(first, F.col("_bytes"))).alias("_bytes"),
    )
    return per_word.groupBy("file_path").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_blank").cast("long").alias("n_blank"),
        F.sum("_tokens").cast("long").alias("n_tokens"),
        F.count("word").cast("long").alias("n_words"),
        F.sum("_bytes").cast("long").alias("n_bytes"),
    )


CORPUS_STATS_PER_FILE_SQL = r"""
WITH l AS (SELECT file_path, line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines),
a AS (
  SELECT file_path, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE len(toks) = 0)::BIGINT AS n_blank,
         sum(len(toks))::BIGINT AS n_tokens, sum(strlen(line) + 1)::BIGINT AS n_bytes
  FROM l GROUP BY file_path
),
w AS (SELECT file_path, count(DISTINCT word)::BIGINT AS n_words FROM (SELECT file_path, unnest(toks) AS word FROM l) GROUP BY file_path)
SELECT a.file_path, n_rows, n_blank, n_tokens, coalesce(n_words, 0)::BIGINT AS n_words, n_bytes
FROM a LEFT JOIN w USING (file_path)
"""


def windowed_word_count(spark: SparkSession, tables_dir: str, window: str = "1 hour") -> DataFrame:
    """(window_start, word, cnt) per one-hour window of the lines' event time."""
    lines = text_lines(spark, tables_dir, "written_ts", "line").select(
        F.window("written_ts", window).start.alias("window_start"), "line"
    )
    return word_count(lines, text="line", by=["window_start"]).select("window_start", "word", "cnt")


WINDOWED_WORD_COUNT_SQL = r"""
SELECT date_trunc('hour', written_ts) AS window_start, word, count(*)::BIGINT AS cnt
FROM (SELECT written_ts, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY 1, 2
"""


def word_count_once_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with re-delivered copies of a line (same line_id) counted once.

    Copies of a line are equal rows, so a distinct on (line_id, line) keeps
    one of each; it is a hash aggregate that drops copies in every task
    before the shuffle, with no sort of the whole table.
    """
    lines = text_lines(spark, tables_dir).select("line_id", "line").distinct()
    return word_count(lines, text="line")


WORD_COUNT_ONCE_PER_LINE_SQL = r"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM (SELECT DISTINCT line_id, line FROM text_lines))
GROUP BY word
"""


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words (about 0.5% standard error)."""
    return approx_distinct(tokens(spark, tables_dir), "word")


def approx_word_counts(spark: SparkSession, tables_dir: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Frequent words (share >= support) with counts within error * tokens."""
    return approx_frequent(tokens(spark, tables_dir), support=support, error=error)


def keyword_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which files hold each word: (word, file_path, cnt, n_files, weight).

    ``weight`` is ``cnt * ln(files / files with the word)``, so a word found in
    every file tells nothing. The index is written sorted by word, and a lookup
    by word reads only the files whose range holds it. The counts are written first: the
    files of a word are counted from them and joined back, which splits a
    word of very many files over several tasks.
    """
    n_all = text_lines(spark, tables_dir, "file_path").distinct().count()
    counted = new_work_folder(spark, "file-word-counts")
    word_count_by_file(spark, tables_dir).write.parquet(counted)
    counts = spark.read.parquet(counted)
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    index = counts.join(files, "word").select(
        "word", "file_path", "cnt", "n_files", (F.col("cnt") * F.log(F.lit(float(n_all)) / F.col("n_files"))).alias("weight")
    )
    out = new_work_folder(spark, "keyword-index")
    index.repartitionByRange("word", "file_path").sortWithinPartitions("word", "file_path").write.parquet(out)
    return spark.read.parquet(out)


KEYWORD_INDEX_SQL = r"""
WITH c AS (
  SELECT word, file_path, count(*)::BIGINT AS cnt
  FROM (SELECT file_path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
  GROUP BY word, file_path
), f AS (SELECT word, count(*)::BIGINT AS n_files FROM c GROUP BY word)
SELECT word, file_path, cnt, n_files, cnt * ln((SELECT count(DISTINCT file_path) FROM text_lines)::DOUBLE / n_files) AS weight
FROM c JOIN f USING (word)
"""


def next_word_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word follows another in a line: (word, next_word, cnt, share).

    ``share`` is the pair's part of all pairs that begin with ``word``. Pairs
    are counted and written before the totals per word are joined to them, so
    a frequent word costs one row per distinct follower, not per occurrence.
    """
    words = text_lines(spark, tables_dir, "line").select(token_array(F.col("line")).alias("words"))
    n_pairs = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = words.select(
        F.slice("words", F.lit(1), n_pairs).alias("word"), F.slice("words", F.lit(2), n_pairs).alias("next_word")
    ).select(F.inline(F.arrays_zip("word", "next_word")))
    counted = new_work_folder(spark, "word-pairs")
    pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt")).write.parquet(counted)
    counts = spark.read.parquet(counted)
    totals = counts.groupBy("word").agg(F.sum("cnt").alias("total"))
    return counts.join(totals, "word").select("word", "next_word", "cnt", (F.col("cnt") / F.col("total")).alias("share"))


NEXT_WORD_SQL = r"""
WITH t AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM text_lines
), p AS (
  SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM t WHERE len(w) > 1
), c AS (
  SELECT word, next_word, count(*)::BIGINT AS cnt FROM p GROUP BY word, next_word
)
SELECT word, next_word, cnt, cnt / (sum(cnt) OVER (PARTITION BY word))::BIGINT AS share FROM c
"""
