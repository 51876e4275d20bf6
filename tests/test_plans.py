"""Every plan over the stored tables against its SQL statement run in DuckDB.

Runs on the smallest scale and on the copy of the tables with nulls,
repeated rows and repeated keys, when that copy is present.
"""

from __future__ import annotations

import os

import pytest

from conftest import data_root, duck, rows_of, sql_rows
from lexipi.plans import  points, shared, words

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck(folder)


@pytest.mark.parametrize(
    "plan, sql", [(words.keyword_index_job, words.KEYWORD_INDEX_SQL), (points.uniformity_check_job, points.UNIFORMITY_CHECK_SQL)]
)
def test_real_valued_plan_matches_sql(spark, tables, plan, sql):
    """Logarithms and sums of fractions may differ in the last digits."""
    folder, con = tables
    got, want = rows_of(plan(spark, folder)), sql_rows(con, sql)
    assert [g[:-1] for g in got] == [w[:-1] for w in want]
    for g, w in zip(got, want):
        assert g[-1] == (w[-1] if w[-1] is None else pytest.approx(w[-1], rel=1e-12, abs=1e-12)), g


def test_followers_of_repeated_words(spark, scratch):
    rows = [("a a a",), ("a  b",), ("",), ("b",), (None,)]
    spark.createDataFrame(rows, "line string").write.parquet(os.path.join(scratch, "text_lines.parquet"))
    assert rows_of(words.next_word_job(spark, scratch)) == [("a", "a", 2, 2 / 3), ("a", "b", 1, 1 / 3)]


def test_evenness_of_few_points(spark, scratch):
    rows = [("e", 0.0, 0.0), ("e", 0.1, 0.1), ("e", 0.125, 0.0), ("e", 1.0, 0.5), ("e", None, 0.5), ("none", float("nan"), 0.5)]
    spark.createDataFrame(rows, "experiment string, x double, y double").write.parquet(os.path.join(scratch, "dart_points.parquet"))
    e = 3 / 64
    chi2 = (2 - e) ** 2 / e + (1 - e) ** 2 / e + 62 * e
    got = rows_of(points.uniformity_check_job(spark, scratch))
    assert got == [("e", 3, 2, 62, pytest.approx(chi2)), ("none", 0, 1, 64, None)]


def test_flagship_totals_at_smallest_scale(spark):
    counts = shared.documents_word_count(spark, os.path.join(data_root(), "sf0.001"))
    rows = dict(counts.collect())
    assert len(rows) == 27782 and sum(rows.values()) == 79047
    assert max(rows.items(), key=lambda kv: (kv[1], [-ord(c) for c in kv[0]])) == ("the", 2475)


def test_approximate_words_within_bounds(spark):
    folder = os.path.join(data_root(), "sf0.001")
    exact = dict(words.word_counts(spark, folder).collect())
    total = sum(exact.values())
    est = dict(words.approx_word_counts(spark, folder).collect())
    assert all(w in est for w, c in exact.items() if c >= 0.001 * total)
    assert all(exact[w] >= 0.0009 * total and abs(e - exact[w]) <= 0.0001 * total for w, e in est.items())
    n = words.approx_distinct_words(spark, folder).collect()[0][0]
    assert abs(n - len(exact)) <= 0.02 * len(exact)
