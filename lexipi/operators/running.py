"""Running values per group (positions, running sums, maxima of earlier rows).

A window partitioned by the group sends every row of a group to one task,
so a group holding a third of the table would be ordered by a single task.
``running_totals`` spreads the work instead:

1. range-partition the rows on (group, order) and sort each partition, so a
   large group is cut into consecutive pieces over many partitions; the
   result is checkpointed with each row's partition and position, so the
   layout stays fixed for the steps below and survives lost executors;
2. take each group's count, sums and maxima per partition (one row per
   partition and group);
3. for every partition, combine what the earlier partitions hold of the
   same group. Only a partition's first group can have started in an
   earlier partition, so this carry-in table has at most one row per
   partition and is broadcast;
4. run the window per (partition, group) and add the carry-in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexipi.session import checkpoint_root

# Positions of rows within one partition use the low 33 bits of
# monotonically_increasing_id(); the partition number is in the bits above.
_POSITION_BITS = 33


def _plus(carried: Column, local: Column) -> Column:
    """carried + local with SQL SUM semantics: null only when both are null."""
    return F.when(carried.isNull() & local.isNull(), F.lit(None)).otherwise(
        F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    prior_max: Mapping[str, str] | None = None,
    position: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add running values per ``by`` group in ascending ``order``.

    ``sums`` maps an output column to the column summed over the group's
    rows up to and including the current one; ``prior_max`` maps an output
    column to the column whose maximum over the group's earlier rows is
    taken (null for the first row); ``position`` names a 1-based position
    within the group. ``order`` should make rows unique within a group, or
    rows that tie are numbered in an arbitrary but fixed order. The new
    columns follow the input's, in the order sums, maxima, position.
    """
    sums = dict(sums or {})
    prior_max = dict(prior_max or {})
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [*by, *order]
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_pos"), _POSITION_BITS))
    )

    value_sums = {f"_sum{i}": src for i, src in enumerate(sums.values())}
    value_maxes = {f"_max{i}": src for i, src in enumerate(prior_max.values())}
    summary = ordered.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(src).alias(name) for name, src in value_sums.items()],
        *[F.max(src).alias(name) for name, src in value_maxes.items()],
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        F.col("_part").alias("_c_part"),
        *[F.col(b).alias(f"_c_{b}") for b in by],
        F.sum("_n").over(earlier).alias("_c_n"),
        *[F.sum(name).over(earlier).alias(f"_c{name}") for name in value_sums],
        *[F.max(name).over(earlier).alias(f"_c{name}") for name in value_maxes],
    ).where(F.col("_c_n").isNotNull())

    match = F.col("_part") == F.col("_c_part")
    for b in by:
        match = match & F.col(b).eqNullSafe(F.col(f"_c_{b}"))
    joined = ordered.join(F.broadcast(carry), match, "left")

    within = Window.partitionBy("_part", *by).orderBy("_pos")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    added = {}
    for (out, src), name in zip(sums.items(), value_sums):
        added[out] = _plus(F.col(f"_c{name}"), F.sum(src).over(upto))
    for (out, src), name in zip(prior_max.items(), value_maxes):
        added[out] = F.greatest(F.col(f"_c{name}"), F.max(src).over(before))
    if position is not None:
        added[position] = (F.coalesce(F.col("_c_n"), F.lit(0)) + F.row_number().over(within)).cast("long")
    return joined.select(*df.columns, *[col.alias(out) for out, col in added.items()])
