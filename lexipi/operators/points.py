"""Points: Halton coordinates, distances, radius filters and circle tallies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexipi.functions.geometry import DEFAULT_CENTER, DEFAULT_RADIUS, inside_circle, squared_distance
from lexipi.functions.halton import halton_x, halton_y


def with_halton(df: DataFrame, index: str = "idx", x: str = "x", y: str = "y") -> DataFrame:
    """Add the Halton point of ``index`` (bases 2 and 3) as double columns."""
    return df.withColumns({x: halton_x(index), y: halton_y(index)})


def with_squared_distance(
    df: DataFrame, x: str = "x", y: str = "y", center: tuple[float, float] = DEFAULT_CENTER, out: str = "dist2"
) -> DataFrame:
    """Add each point's squared distance to ``center``."""
    return df.withColumn(out, squared_distance(x, y, center))


def within_radius(
    df: DataFrame,
    x: str = "x",
    y: str = "y",
    center: tuple[float, float] = DEFAULT_CENTER,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Keep points with squared distance <= radius**2; null or NaN coordinates are dropped."""
    return df.where(inside_circle(x, y, center, radius))


def region_tally(
    df: DataFrame,
    x: str = "x",
    y: str = "y",
    center: tuple[float, float] = DEFAULT_CENTER,
    radius: float = DEFAULT_RADIUS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Points inside and outside the circle per ``by`` group, in one pass.

    A null coordinate counts on neither side and NaN counts as outside; a
    group whose points all have a null coordinate gets 0 and 0.
    """
    inside = inside_circle(x, y, center, radius)
    return df.groupBy(*by).agg(
        F.count_if(F.coalesce(inside, F.lit(False))).cast("long").alias("n_inside"),
        F.count_if(F.coalesce(~inside, F.lit(False))).cast("long").alias("n_outside"),
    )
