"""Bounded training samples and the rows set aside for judging a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HELD_OUT_FOLD, FOLDS = 2, 4


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: a quarter of all ids, by checksum. A null id is not."""
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def sample_per_class(labels: DataFrame, id_col: str, label_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of each class, those with the lowest hash of their id; null labels drop out.

    Counts by range of hashes show first which ranges hold the sample, so that
    the rows of a very common class are not all sorted in one task.
    """
    named = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(id_col, label_col)
        .withColumn("_range", F.shiftright(F.xxhash64(id_col), 54))
    )
    earlier = Window.partitionBy(label_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    needed = (
        named.groupBy(label_col, "_range").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .where(F.col("_before") < rows)
        .select(label_col, "_range")
    )
    order = Window.partitionBy(label_col).orderBy(F.xxhash64(id_col), id_col)
    return (
        named.join(needed, [label_col, "_range"], "left_semi")
        .withColumn("_nth", F.row_number().over(order))
        .where(F.col("_nth") <= rows)
        .select(id_col, label_col)
    )
