"""Squared distances and the circle test, in double arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default circle: inscribed in the unit square, so its share of points estimates pi/4.
DEFAULT_CENTER = (0.5, 0.5)
DEFAULT_RADIUS = 0.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(x: Column | str, y: Column | str, center: tuple[float, float] = DEFAULT_CENTER) -> Column:
    """(x-cx)*(x-cx) + (y-cy)*(y-cy) with no square root; null if x or y is null."""
    cx, cy = (float(v) for v in center)
    dx = _col(x).cast("double") - F.lit(cx)
    dy = _col(y).cast("double") - F.lit(cy)
    return dx * dx + dy * dy


def inside_circle(
    x: Column | str,
    y: Column | str,
    center: tuple[float, float] = DEFAULT_CENTER,
    radius: float = DEFAULT_RADIUS,
) -> Column:
    """True inside or on the circle, false outside or NaN, null for a null coordinate.

    Spark orders NaN above every number, so an explicit NaN test keeps NaN
    points outside.
    """
    r = float(radius)
    d2 = squared_distance(x, y, center)
    return F.when(d2.isNull(), F.lit(None).cast("boolean")).otherwise(~F.isnan(d2) & (d2 <= F.lit(r * r)))
