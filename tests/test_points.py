"""Ranges, Halton points, circle tests, tallies and estimates."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lexipi.operators.neighbours import CROWDED, nearest_neighbours
from lexipi.operators.points import region_tally, with_halton, with_squared_distance, within_radius


def ranges(spark, pairs):
    return spark.createDataFrame([(i, o, s) for i, (o, s) in enumerate(pairs)], "range_id long, range_offset long, range_size long")


def exact_halton(i: int, base: int) -> float:
    digits = 53 if base == 2 else 33
    rev, rest = 0, i
    for _ in range(digits):
        rev = rev * base + rest % base
        rest //= base
    return float(Fraction(rev, base**digits))


def halton_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "idx long")
    return {r.idx: (r.x, r.y) for r in with_halton(df).collect()}


def test_halton_known_points(spark):
    got = halton_rows(spark, list(range(0, 11)))
    want = {1: (1 / 2, 1 / 3), 2: (1 / 4, 2 / 3), 3: (3 / 4, 1 / 9), 4: (1 / 8, 4 / 9), 5: (5 / 8, 7 / 9),
            6: (3 / 8, 2 / 9), 7: (7 / 8, 5 / 9), 8: (1 / 16, 8 / 9), 9: (9 / 16, 1 / 27), 10: (5 / 16, 10 / 27)}
    assert got[0] == (0.0, 0.0)
    for i, point in want.items():
        assert got[i] == point


def test_halton_is_the_nearest_double_everywhere(spark):
    rng = random.Random(7)
    values = [3**33 - 1, 3**33 - 2, 2**53 - 1 if 2**53 - 1 < 3**33 else 3**32, 2**40, 10**15 + 7]
    values += [rng.randrange(0, 3**33) for _ in range(3000)] + list(range(1, 2000))
    got = halton_rows(spark, values)
    for i in values:
        assert got[i] == (exact_halton(i, 2), exact_halton(i, 3)), i


def test_halton_null_and_domain(spark):
    df = spark.createDataFrame([(None,)], "idx long")
    assert with_halton(df).collect()[0][1:] == (None, None)
    for bad in (-1, 3**33):
        with pytest.raises(Exception):
            with_halton(spark.createDataFrame([(bad,)], "idx long")).collect()


POINTS = [(1.0, 0.5), (0.5, 0.0), (0.0, 0.0), (float("nan"), 0.5), (None, 0.5)]


def points(spark, rows=POINTS):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(rows)], "point_id long, x double, y double")


def test_circle_edges(spark):
    d2 = {r.point_id: r.dist2 for r in with_squared_distance(points(spark)).collect()}
    assert d2[0] == 0.25 and d2[1] == 0.25 and d2[2] == 0.5 and d2[4] is None
    assert d2[3] != d2[3]
    assert sorted(r.point_id for r in within_radius(points(spark)).collect()) == [0, 1]
    tally = region_tally(points(spark)).collect()[0]
    assert (tally.n_inside, tally.n_outside) == (2, 2)


def test_group_with_only_null_points_has_zero_tallies(spark):
    df = spark.createDataFrame([("a", None, 0.1), ("b", 0.5, 0.5)], "g string, x double, y double")
    got = {r.g: (r.n_inside, r.n_outside) for r in region_tally(df, by=["g"]).collect()}
    assert got == {"a": (0, 0), "b": (1, 0)}


KNOWN = [(0, 0, 0, None), (1, 1, 0, 4.0), (8, 7, 1, 3.5), (100, 80, 20, 3.2), (1000, 787, 213, 3.148),
         (10000, 7852, 2148, 3.1408), (100000, 78530, 21470, 3.1412)]


def _brute_coverage(pairs):
    idx = [o + k for o, s in pairs if o is not None and s is not None and o >= 0 and s >= 0 for k in range(1, s + 1)]
    if not idx:
        return (0, 0, None, None, None)
    d = len(set(idx))
    return (len(idx), d, min(idx), max(idx), d == max(idx) - min(idx) + 1)


def _brute_neighbours(rows):
    used = [(i, g, x, y) for i, g, x, y in rows if x is not None and y is not None and 0 <= x <= 1 and 0 <= y <= 1]
    for i, g, x, y in used:
        others = [((x - x2) * (x - x2) + (y - y2) * (y - y2), i2) for i2, g2, x2, y2 in used if g2 == g and i2 != i]
        d, n = min(others, default=(None, None))
        yield i, (n, d)


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(11)
    rows = [("even", rng.random(), rng.random()) for _ in range(300)]
    # Two tight clumps far apart and far from a lone point, so cells are cut finely and the search widens again.
    rows += [("clumps", 0.25 + rng.random() * 2**-20, 0.25) for _ in range(3 * CROWDED)]
    rows += [("clumps", 0.9, 0.9 + rng.random() * 2**-30) for _ in range(3 * CROWDED)] + [("clumps", 0.0, 1.0)]
    rows += [("lattice", i / 8, j / 8) for i in range(9) for j in range(9)]
    rows += [(None, 0.5, 0.5)] * 40 + [(None, 0.5, 0.25), ("alone", 1.0, 1.0), ("pair", 0.0, 0.0), ("pair", 1.0, 1.0)]
    rows += [("even", float("nan"), 0.5), ("even", None, 0.5), ("even", 1.5, 0.5), ("unused", -0.1, 0.2), ("zeros", -0.0, 0.0), ("zeros", 0.0, -0.0)]
    rng.shuffle(rows)
    rows = [(i, *row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(rows, "point_id long, experiment string, x double, y double")
    got = {r.point_id: (r.neighbour_id, r.dist2) for r in nearest_neighbours(df).collect()}
    assert got == dict(_brute_neighbours(rows))


def test_nearest_neighbours_of_no_points(spark):
    assert nearest_neighbours(points(spark, [(None, 0.5)]).withColumn("experiment", F.lit("e"))).collect() == []
