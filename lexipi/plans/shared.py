"""Jobs over the shared tables: documents, events and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.functions.geometry import inside_circle, squared_distance
from lexipi.operators.points import region_tally, with_halton
from lexipi.operators.tallies import estimate_from_counts
from lexipi.operators.text import word_count
from lexipi.plans.halton_sql import estimate_sql, halton_sql, inside_sql
from lexipi.session import spread
from lexipi.tables import read_table


def documents_word_count(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """(word, cnt) over ``documents.text``; null or empty text gives nothing.

    ``partitions`` deals the texts evenly before they are cut into words,
    which helps when the table is stored as a single row group.
    """
    docs = spread(read_table(spark, tables_dir, "documents").select("text"), partitions)
    return word_count(docs, text="text")


DOCUMENTS_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""


def events_halton_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(event_id, x, y): each event placed at the Halton point of event_id + 1."""
    events = read_table(spark, tables_dir, "events").select("event_id")
    return with_halton(events.withColumn("_idx", F.col("event_id") + F.lit(1)), index="_idx").select("event_id", "x", "y")


def events_halton_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pi estimated from the Halton points of all events (index event_id + 1)."""
    tally = region_tally(events_halton_points(spark, tables_dir))
    return estimate_from_counts(tally).select("n_inside", "n_outside", "estimate")


def embedding_radius_filter(spark: SparkSession, tables_dir: str, radius: float = 0.15) -> DataFrame:
    """(vec_id, dist2) of embeddings whose first two values lie within ``radius`` of the origin."""
    emb = read_table(spark, tables_dir, "embeddings").select(
        "vec_id",
        F.try_element_at("embedding", F.lit(1)).cast("double").alias("x"),
        F.try_element_at("embedding", F.lit(2)).cast("double").alias("y"),
    )
    kept = emb.where(inside_circle("x", "y", center=(0.0, 0.0), radius=radius))
    return kept.select("vec_id", squared_distance("x", "y", center=(0.0, 0.0)).alias("dist2"))


EMBEDDING_RADIUS_FILTER_SQL = r"""
SELECT vec_id, (x - 0.0::DOUBLE) * (x - 0.0::DOUBLE) + (y - 0.0::DOUBLE) * (y - 0.0::DOUBLE) AS dist2 FROM (
  SELECT vec_id, embedding[1]::DOUBLE AS x, embedding[2]::DOUBLE AS y FROM embeddings WHERE len(embedding) >= 2
) WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
  AND (x - 0.0::DOUBLE) * (x - 0.0::DOUBLE) + (y - 0.0::DOUBLE) * (y - 0.0::DOUBLE) <= 0.15::DOUBLE * 0.15::DOUBLE
"""


HALTON_POINTS_SQL = f"""
SELECT event_id, {halton_sql('(event_id + 1)', 2)} AS x, {halton_sql('(event_id + 1)', 3)} AS y FROM events
"""

EVENTS_HALTON_ESTIMATE_SQL = f"""
WITH p AS (SELECT {inside_sql(halton_sql('(event_id + 1)', 2), halton_sql('(event_id + 1)', 3))} AS inside FROM events),
c AS (SELECT count(*) FILTER (WHERE inside)::BIGINT AS n_inside, count(*) FILTER (WHERE NOT inside)::BIGINT AS n_outside FROM p)
SELECT n_inside, n_outside, {estimate_sql('n_inside', 'n_outside')} AS estimate FROM c
"""
