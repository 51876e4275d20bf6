"""Jobs over ``dart_points``: points recorded by experiments as users store them.

Coordinates may be null, NaN, on the circle or outside the unit square; a
null coordinate counts on neither side of the circle and NaN counts outside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.functions.geometry import squared_distance as squared_distance_column
from lexipi.operators.neighbours import nearest_neighbours
from lexipi.operators.points import region_tally, within_radius
from lexipi.operators.tallies import estimate_from_counts, ratio_estimate, tally_rows
from lexipi.plans.halton_sql import estimate_sql
from lexipi.tables import read_table


def dart_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dart_points")


def point_distances(spark: SparkSession, tables_dir: str, center: tuple[float, float] = (0.5, 0.5)) -> DataFrame:
    """(point_id, dist2) to ``center`` for every point."""
    return dart_points(spark, tables_dir).select("point_id", squared_distance_column("x", "y", center).alias("dist2"))


SQUARED_DISTANCE_SQL = """
SELECT point_id, (x - 0.5::DOUBLE) * (x - 0.5::DOUBLE) + (y - 0.5::DOUBLE) * (y - 0.5::DOUBLE) AS dist2 FROM dart_points
"""


def points_within_radius(
    spark: SparkSession, tables_dir: str, center: tuple[float, float] = (0.5, 0.5), radius: float = 0.5
) -> DataFrame:
    """(point_id, x, y) of the points on or inside the circle."""
    return within_radius(dart_points(spark, tables_dir).select("point_id", "x", "y"), center=center, radius=radius)


_INSIDE = "((x - 0.5::DOUBLE) * (x - 0.5::DOUBLE) + (y - 0.5::DOUBLE) * (y - 0.5::DOUBLE) <= 0.25::DOUBLE)"

RADIUS_FILTER_SQL = f"""
SELECT point_id, x, y FROM dart_points WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND {_INSIDE}
"""


def experiment_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(experiment, n_inside, n_outside); a null experiment is its own group."""
    return region_tally(dart_points(spark, tables_dir), by=["experiment"])


REGION_TALLY_SQL = f"""
SELECT experiment,
  count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND {_INSIDE})::BIGINT AS n_inside,
  count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND (isnan(x) OR isnan(y) OR NOT {_INSIDE}))::BIGINT AS n_outside
FROM dart_points GROUP BY experiment
"""


def experiment_tally_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(experiment, is_inside, n): two rows per experiment, zeros kept."""
    return tally_rows(experiment_tally(spark, tables_dir), by=["experiment"])


TALLY_ROWS_SQL = f"""
WITH t AS ({REGION_TALLY_SQL})
SELECT experiment, true AS is_inside, n_inside AS n FROM t
UNION ALL SELECT experiment, false AS is_inside, n_outside AS n FROM t
"""


def overall_estimate(spark: SparkSession, tables_dir: str, scale: float = 4) -> DataFrame:
    """Tally rows of all experiments reduced to one ratio estimate."""
    return ratio_estimate(experiment_tally_rows(spark, tables_dir), scale=scale)


RATIO_ESTIMATE_SQL = f"""
WITH t AS ({REGION_TALLY_SQL}), s AS (SELECT coalesce(sum(n_inside), 0)::BIGINT AS n_inside, coalesce(sum(n_outside), 0)::BIGINT AS n_outside FROM t)
SELECT n_inside, n_outside, {estimate_sql('n_inside', 'n_outside')} AS estimate FROM s
"""


def point_area_estimate_by_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, pi estimated from the share of its points inside the circle."""
    return estimate_from_counts(experiment_tally(spark, tables_dir))


POINT_AREA_ESTIMATE_BY_EXPERIMENT_SQL = f"""
WITH t AS ({REGION_TALLY_SQL})
SELECT experiment, n_inside, n_outside, {estimate_sql('n_inside', 'n_outside')} AS estimate FROM t
"""


def uniformity_check_job(spark: SparkSession, tables_dir: str, cells: int = 8) -> DataFrame:
    """Per experiment, how evenly its points cover the unit square.

    The square is cut into ``cells`` x ``cells`` cells that hold their lower
    and left edges. ``chi2`` sums (count - expected)^2 / expected over all
    of them, empty ones included. Points outside [0, 1) x [0, 1), or with a null
    or NaN coordinate, are ``n_unused``. Points are counted per cell before an
    experiment's counts, one per cell at most, come together.
    """
    def inside(c: str) -> Column:
        return (F.col(c) >= 0) & (F.col(c) < 1)

    cell = F.when(inside("x") & inside("y"), F.floor(F.col("x") * cells) * cells + F.floor(F.col("y") * cells))
    counts = dart_points(spark, tables_dir).groupBy("experiment", cell.alias("cell")).agg(F.count(F.lit(1)).alias("c"))
    used = F.col("cell").isNotNull()
    per_experiment = counts.groupBy("experiment").agg(
        F.coalesce(F.sum(F.when(used, F.col("c"))), F.lit(0)).alias("n_used"),
        F.coalesce(F.sum(F.when(~used, F.col("c"))), F.lit(0)).alias("n_unused"),
        (F.lit(cells * cells) - F.count("cell")).alias("n_empty"),
        F.sort_array(F.collect_list(F.when(used, F.col("c")))).alias("filled"),
    )
    expected = F.col("n_used") / F.lit(float(cells * cells))
    spread = F.aggregate("filled", F.lit(0.0), lambda total, c: total + (c - expected) * (c - expected) / expected)
    return per_experiment.select(
        "experiment", "n_used", "n_unused", "n_empty",
        F.when(F.col("n_used") > 0, spread + F.col("n_empty") * expected).alias("chi2"),
    )


UNIFORMITY_CHECK_SQL = """
WITH p AS (
  SELECT experiment, CASE WHEN x >= 0 AND x < 1 AND y >= 0 AND y < 1 THEN floor(x * 8) * 8 + floor(y * 8) END AS cell FROM dart_points
), e AS (
  SELECT experiment, count(cell) AS n_used, count(*) - count(cell) AS n_unused, 64 - count(DISTINCT cell) AS n_empty FROM p GROUP BY experiment
), c AS (
  SELECT experiment, cell, count(*) AS c FROM p WHERE cell IS NOT NULL GROUP BY experiment, cell
)
SELECT e.experiment, n_used, n_unused, n_empty,
       CASE WHEN n_used > 0 THEN sum((c - n_used / 64) * (c - n_used / 64) / (n_used / 64)) + n_empty * (n_used / 64) END AS chi2
FROM e LEFT JOIN c ON e.experiment IS NOT DISTINCT FROM c.experiment
GROUP BY e.experiment, n_used, n_unused, n_empty
"""


def nearest_point_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recorded point's nearest other point in its experiment: (point_id, neighbour_id, dist2).

    Shows clumps, and measurements recorded twice at distance 0.
    """
    return nearest_neighbours(dart_points(spark, tables_dir))


NEAREST_POINT_SQL = """
WITH p AS (SELECT * FROM dart_points WHERE x BETWEEN 0 AND 1 AND y BETWEEN 0 AND 1)
SELECT a.point_id, b.point_id AS neighbour_id, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS dist2
FROM p a LEFT JOIN p b ON a.experiment IS NOT DISTINCT FROM b.experiment AND a.point_id <> b.point_id
QUALIFY row_number() OVER (PARTITION BY a.point_id ORDER BY dist2, neighbour_id) = 1
"""
