"""Ordering, top-1, top-k and global ranks of counted rows.

Ties on the count always go to the smallest key in UTF-8 byte order, which
is Spark's default string order (code point order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexipi.session import checkpoint_root

# Positions of rows within one partition use the low 33 bits of
# monotonically_increasing_id(); the partition number is in the bits above.
_POSITION_BITS = 33


def sort_by_key(df: DataFrame, key: str = "word") -> DataFrame:
    """Rows in ascending key order, as one globally sorted output.

    Spark range-partitions on the key and sorts each partition, so the
    sort is spread over all tasks rather than one reducer.
    """
    return df.orderBy(F.col(key).asc())


def most_frequent(df: DataFrame, key: str = "word", count: str = "cnt", by: Sequence[str] = ()) -> DataFrame:
    """The key with the largest count (smallest key on a tie), per ``by`` group.

    A min over ``(-count, key)`` structs is a partial-then-final aggregate:
    no sort and no group ever gathered in one task. Empty input gives no rows.
    """
    best = F.min(F.struct(F.negative(F.col(count)).alias("neg"), F.col(key).alias("key"))).alias("_best")
    out = df.groupBy(*by).agg(best).where(F.col("_best").isNotNull())
    return out.select(*by, F.col("_best.key").alias(key), F.negative(F.col("_best.neg")).alias(count))


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    k: int,
    key: str = "word",
    count: str = "cnt",
    rank: str = "rnk",
) -> DataFrame:
    """The ``k`` rows of largest count per group, ties broken by key; ranks 1..k.

    ``row_number() <= k`` lets Catalyst insert a partial window-group limit
    before the shuffle, so each task sends at most ``k`` rows per group and a
    hot group never arrives whole in one task.
    """
    order = Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(key).asc())
    ranked = df.withColumn(rank, F.row_number().over(order))
    return ranked.where(F.col(rank) <= F.lit(k)).select(*by, rank, key, count)


def rank_all(
    df: DataFrame,
    key: str = "word",
    count: str = "cnt",
    rank: str = "rnk",
    partitions: int | None = None,
) -> DataFrame:
    """Unique 1-based ranks of all rows by count descending, then key ascending.

    A window without partitioning would pull every row into one task.
    Instead the rows are range-partitioned and sorted on the order, each
    row's position inside its partition is taken, the sorted result is
    checkpointed so positions stay fixed, and a per-partition offset (one
    row per partition, small by construction) is added.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(count).desc(), F.col(key).asc()]
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .select(key, count, (F.col("_start") + local + F.lit(1)).alias(rank))
    )
