"""Each point's nearest other point within its group, exactly, without comparing all pairs.

1. Points at equal coordinates form one place. They are each other's
   neighbours at distance 0, so only places with one point search further.
2. Every place gets a grid of square cells fine enough that its own cell holds
   few places, so a dense clump is cut as finely as it needs.
3. A point compares itself with the places in its cell and the eight around
   it. All others are more than a cell's width away, so a neighbour nearer
   than that is final.
4. The points still searching go on with cells four times as wide. They are
   at least one old width apart from all others, so few of them share a cell.
   Comparisons therefore stay in proportion to the points, however these lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexipi.session import checkpoint_root

# Cells have a width of 2^-level. Doubles near 1 are 2^-53 apart, so a cell of the last level holds few places.
LAST_LEVEL = 50
# Levels between one width and the next.
STEP = 2
# A cell with more places than this is cut further before the search.
CROWDED = 64


def _cell(axis: str, level: Column) -> Column:
    return F.floor(F.col(axis) * F.pow(F.lit(2.0), level)).cast("long")


def _sized_cells(places: DataFrame) -> DataFrame:
    """Add ``level``: about two places per cell of an evenly filled group, and finer cells where places crowd."""
    sizes = places.groupBy(F.col("g").alias("g_")).agg(F.count(F.lit(1)).alias("n"))
    level = F.greatest(F.ceil(F.log2(F.col("n") / 2.0) / 2), F.lit(0)).cast("int")
    sized = places.join(sizes, F.col("g").eqNullSafe(F.col("g_"))).select("g", "x", "y", "id", "n_points", level.alias("level")).checkpoint()
    while True:
        cells = sized.withColumns({"cx": _cell("x", F.col("level")), "cy": _cell("y", F.col("level"))})
        crowded = (
            cells.where(F.col("level") < LAST_LEVEL).groupBy("g", "level", "cx", "cy").count().where(F.col("count") > CROWDED)
            .select(F.col("g").alias("g_"), F.col("level").alias("level_"), F.col("cx").alias("cx_"), F.col("cy").alias("cy_"))
            .checkpoint()
        )
        if crowded.isEmpty():
            return sized
        same = F.col("g").eqNullSafe(F.col("g_")) & (F.col("level") == F.col("level_")) & (F.col("cx") == F.col("cx_")) & (F.col("cy") == F.col("cy_"))
        finer = F.when(F.col("level_").isNull(), F.col("level")).otherwise(F.least(F.col("level") + STEP, F.lit(LAST_LEVEL)))
        sized = cells.join(crowded, same, "left").select("g", "x", "y", "id", "n_points", finer.alias("level")).checkpoint()


def _nearest_around(searching: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``best`` (dist2, id): the nearest place in the nine cells around each point, null if there is none."""
    levels = searching.select(F.col("g").alias("g_"), F.col("level").alias("level_")).distinct()
    around = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    looks = searching.withColumn("by", F.explode(around)).withColumns(
        {"cx": _cell("x", F.col("level")) + F.col("by.i"), "cy": _cell("y", F.col("level")) + F.col("by.j")}
    )
    filed = places.join(levels, F.col("g").eqNullSafe(F.col("g_"))).select(
        "g_", "level_", _cell("x", F.col("level_")).alias("cx_"), _cell("y", F.col("level_")).alias("cy_"),
        F.col("x").alias("x_"), F.col("y").alias("y_"), F.col("id").alias("id_"),
    )
    same = F.col("g").eqNullSafe(F.col("g_")) & (F.col("level") == F.col("level_")) & (F.col("cx") == F.col("cx_")) & (F.col("cy") == F.col("cy_"))
    dx, dy = F.col("x") - F.col("x_"), F.col("y") - F.col("y_")
    # A point meets itself in its own cell, so it stays in the result when it meets no other.
    other = F.when(F.col("id") != F.col("id_"), F.struct((dx * dx + dy * dy).alias("dist2"), F.col("id_").alias("id")))
    return looks.join(filed, same).groupBy("g", "x", "y", "id", "level").agg(F.min(other).alias("best"))


def nearest_neighbours(points: DataFrame, by: str = "experiment", point_id: str = "point_id", x: str = "x", y: str = "y") -> DataFrame:
    """(point_id, neighbour_id, dist2) for every point of the unit square, its edges included.

    The neighbour is the other point of the same ``by`` value at the least
    squared distance, the smallest id on a tie. A null ``by`` is a group of its
    own. Points outside the square, or with a null or NaN coordinate, have no
    row and are nobody's neighbour; a point alone in its group has nulls. Ids
    must be unique.
    """
    checkpoint_root(points.sparkSession)
    used = points.where(F.col(x).between(0, 1) & F.col(y).between(0, 1)).select(
        F.col(by).alias("g"), F.col(x).alias("x"), F.col(y).alias("y"), F.col(point_id).alias("id")
    )
    places = used.groupBy("g", "x", "y").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_points"))
    places = _sized_cells(places)

    shared = places.where(F.col("n_points") > 1).select(
        F.col("g").alias("g_"), F.col("x").alias("x_"), F.col("y").alias("y_"), F.col("id").alias("neighbour_id")
    )
    here = F.col("g").eqNullSafe(F.col("g_")) & (F.col("x") == F.col("x_")) & (F.col("y") == F.col("y_"))
    later = used.join(shared, here).where(F.col("id") != F.col("neighbour_id")).select("id", "neighbour_id")
    first = later.groupBy(F.col("neighbour_id").alias("id")).agg(F.min("id").alias("neighbour_id"))
    answers = [later.union(first).withColumn("dist2", F.lit(0.0))]

    searching = places.where(F.col("n_points") == 1).select("g", "x", "y", "id", "level")
    while True:
        found = _nearest_around(searching, places).checkpoint()
        final = (F.col("level") == 0) | F.coalesce(F.col("best.dist2") < F.pow(F.lit(4.0), -F.col("level")), F.lit(False))
        answers.append(found.where(final).select("id", F.col("best.id").alias("neighbour_id"), F.col("best.dist2").alias("dist2")))
        searching = found.where(~final).select("g", "x", "y", "id", F.greatest(F.col("level") - STEP, F.lit(0)).alias("level"))
        if searching.isEmpty():
            return reduce(DataFrame.union, answers).withColumnRenamed("id", point_id)
