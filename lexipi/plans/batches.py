"""Jobs over ``count_batches``: word counts delivered in batches by upstream counters.

A batch covers one source and one day. Batches can arrive late, be
delivered again in full with a later ``delivered_ts``, and hold rows written
twice. Where a batch must count once, each (batch_id, word) takes the cnt
of its earliest delivery (the largest cnt among rows of that delivery).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.operators.ranking import most_frequent
from lexipi.operators.text import sum_by_key as merge_counts
from lexipi.tables import read_table


def count_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_batches")


def counted_once(batches: DataFrame) -> DataFrame:
    """(batch_id, word, count_date, cnt): one counted value per (batch_id, word)."""
    best = F.min(
        F.struct(F.col("delivered_ts").alias("ts"), F.negative(F.col("cnt")).alias("neg"), F.col("count_date").alias("d"))
    ).alias("_best")
    return batches.groupBy("batch_id", "word").agg(best).select(
        "batch_id", "word", F.col("_best.d").alias("count_date"), F.negative(F.col("_best.neg")).alias("cnt")
    )


def source_word_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, word, cnt): every delivered row added per (source, word)."""
    return merge_counts(count_batches(spark, tables_dir), ["source", "word"], "cnt")


SUM_BY_KEY_SQL = "SELECT source, word, sum(cnt)::BIGINT AS cnt FROM count_batches GROUP BY source, word"


def merge_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, cnt): every delivered row added, as a plain merge of partial counts."""
    return merge_counts(count_batches(spark, tables_dir), ["word"], "cnt")


MERGE_BATCH_COUNTS_SQL = "SELECT word, sum(cnt)::BIGINT AS cnt FROM count_batches GROUP BY word"

_COUNTED_ONCE_SQL = """
SELECT batch_id, word, count_date, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, word ORDER BY delivered_ts, cnt DESC) AS rn FROM count_batches
) WHERE rn = 1
"""


def merge_batch_counts_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, cnt) with every batch counted once despite redeliveries and copies."""
    return merge_counts(counted_once(count_batches(spark, tables_dir)), ["word"], "cnt")


MERGE_BATCH_COUNTS_ONCE_SQL = f"SELECT word, sum(cnt)::BIGINT AS cnt FROM ({_COUNTED_ONCE_SQL}) GROUP BY word"


def daily_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(count_date, word, cnt): batches counted once, late ones toward their own day."""
    return merge_counts(counted_once(count_batches(spark, tables_dir)), ["count_date", "word"], "cnt")


DAILY_WORD_COUNTS_SQL = (
    f"SELECT count_date, word, sum(cnt)::BIGINT AS cnt FROM ({_COUNTED_ONCE_SQL}) GROUP BY count_date, word"
)


def top_word_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's most frequent word of the merged batch counts."""
    return most_frequent(daily_word_counts(spark, tables_dir), by=["count_date"]).select("count_date", "word", "cnt")


TOP_WORD_PER_DAY_SQL = f"""
SELECT count_date, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY count_date ORDER BY cnt DESC, word) AS rn FROM ({DAILY_WORD_COUNTS_SQL})
) WHERE rn = 1
"""


def batch_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: deliveries, first/last delivery, words, rows, copies and conflicting words."""
    b = count_batches(spark, tables_dir)
    per_delivery_word = b.groupBy("batch_id", "word", "delivered_ts").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("cnt").alias("_lo"), F.max("cnt").alias("_hi")
    )
    per_word = per_delivery_word.groupBy("batch_id", "word").agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_keys"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    words = per_word.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.sum("_rows").alias("n_rows"),
        F.sum(F.col("_rows") - F.col("_keys")).alias("n_copies"),
        F.count_if(F.col("_lo") != F.col("_hi")).alias("n_conflicts"),
    )
    deliveries = (
        b.select("batch_id", "delivered_ts")
        .distinct()
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("delivered_ts").alias("first_delivered"),
            F.max("delivered_ts").alias("last_delivered"),
        )
    )
    out = deliveries.join(words, "batch_id")
    return out.select(
        "batch_id",
        F.col("n_deliveries").cast("long"),
        "first_delivered",
        "last_delivered",
        F.col("n_words").cast("long"),
        F.col("n_rows").cast("long"),
        F.col("n_copies").cast("long"),
        F.col("n_conflicts").cast("long"),
    )


BATCH_REDELIVERY_REPORT_SQL = """
WITH w AS (
  SELECT batch_id, word, count(*) AS rows_, count(DISTINCT delivered_ts) AS keys_, min(cnt) AS lo, max(cnt) AS hi
  FROM count_batches GROUP BY batch_id, word
)
SELECT d.batch_id, d.n_deliveries, d.first_delivered, d.last_delivered,
       count(*)::BIGINT AS n_words, sum(rows_)::BIGINT AS n_rows, sum(rows_ - keys_)::BIGINT AS n_copies,
       count(*) FILTER (WHERE lo <> hi)::BIGINT AS n_conflicts
FROM w JOIN (
  SELECT batch_id, count(DISTINCT delivered_ts)::BIGINT AS n_deliveries, min(delivered_ts) AS first_delivered,
         max(delivered_ts) AS last_delivered FROM count_batches GROUP BY batch_id
) d USING (batch_id)
GROUP BY d.batch_id, d.n_deliveries, d.first_delivered, d.last_delivered
"""
