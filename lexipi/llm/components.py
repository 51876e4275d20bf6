"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexipi.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node of the edges can reach, as (node, component).

    Alternates two steps until the edges stop changing: every node's larger
    neighbours, then its smaller ones, are tied to its smallest neighbour.
    Each step is an aggregate and a join on single edges, so a node with very
    many neighbours is never gathered in one task, and every round is
    checkpointed. The number of rounds grows with the logarithm of the
    longest chain. Repeated edges are allowed; edges with a null end and
    edges from a node to itself are ignored.
    """
    checkpoint_root(edges.sparkSession)
    current = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a) != F.col(b))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        # Larger neighbours of each node go to its smallest neighbour.
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
        large = current.join(low, F.col("v") == F.col("k")).select("u", F.col("m").alias("v")).distinct()
        # Smaller neighbours of each node, and the node, go to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "k")
        small = (
            large.join(least, F.col("u") == F.col("k"))
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        state = small.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.count_distinct("u")
        ).first()
        if state == before or state[0] == state[2] and small.join(
            small.select(F.col("u").alias("k")), F.col("v") == F.col("k"), "left_semi"
        ).isEmpty():
            break
        before, current = state, small
    return small.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        small.select("v", "v").distinct()
    )
