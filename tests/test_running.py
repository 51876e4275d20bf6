"""Running totals spread over partitions against a plain window over each group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from lexipi.operators.running import running_totals


def rows(seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(600):
        # Group "hot" holds two thirds of the rows; a null group and small groups hold the rest.
        g = "hot" if i % 3 else rng.choice(["a", "b", None, "c"])
        v = None if i % 17 == 0 else rng.randint(-5, 50)
        out.append((g, rng.randint(0, 40), i, v))
    return out


def expected(df):
    w = Window.partitionBy("g").orderBy("o", "id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "g", "o", "id", "v",
        F.sum("v").over(upto).alias("cum_v"),
        F.max("v").over(before).alias("prior_max_v"),
        F.row_number().over(w).cast("long").alias("seq"),
    )


def test_running_totals_match_a_window_per_group(spark):
    df = spark.createDataFrame(rows(), "g string, o int, id int, v int")
    for partitions in (1, 5, 13):
        got = running_totals(
            df, ["g"], ["o", "id"], sums={"cum_v": "v"}, prior_max={"prior_max_v": "v"}, position="seq",
            partitions=partitions,
        )
        assert got.columns == ["g", "o", "id", "v", "cum_v", "prior_max_v", "seq"]
        assert sorted(got.collect(), key=str) == sorted(expected(df).collect(), key=str)


def test_hot_group_is_cut_over_partitions(spark):
    df = spark.createDataFrame(rows(), "g string, o int, id int, v int")
    got = running_totals(df, ["g"], ["o", "id"], position="seq", partitions=13)
    pieces = got.where(F.col("g") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert pieces > 1
