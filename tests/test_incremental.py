"""Incremental jobs: a run stopped before its commit is redone without double counting."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest

from lexipi.operators.text import word_count
from lexipi.plans.batches import counted_once
from lexipi.plans.incremental import IncrementalBatchMerge, IncrementalWordCount

LINES = "line_id long, line string, arrived_ts timestamp_ntz"


def lines(spark):
    base = dt.datetime(2026, 1, 1, 12)
    rows = [(i, f"w{i % 7} the {'The' if i % 3 else ''} w{i % 2}", base + dt.timedelta(hours=9 * i)) for i in range(60)]
    rows += rows[:5]
    return spark.createDataFrame(rows, LINES)


def test_word_count_store_survives_a_stop(spark, scratch):
    df = lines(spark)
    job = IncrementalWordCount(spark, os.path.join(scratch, "store"))
    assert len(job.run(df, max_days=4)) == 4
    days = job.pending_days(df)[:3]
    job.write_totals(df, days)
    while job.run(df, max_days=5):
        pass
    assert job.pending_days(df) == []
    assert dict(job.current().collect()) == dict(word_count(df).collect())
    assert job.run(df) == []


BATCHES = "batch_id long, source string, count_date date, word string, cnt long, delivered_ts timestamp_ntz"


def test_batch_merge_store_counts_each_batch_once(spark, scratch):
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    t = [dt.datetime(2026, 1, 3, h) for h in range(6)]
    rows = [
        (1, "a", d1, "x", 3, t[0]), (1, "a", d1, "y", 1, t[0]), (1, "a", d1, "y", 1, t[0]),
        (2, "b", d2, "x", 5, t[1]),
        (1, "a", d1, "x", 3, t[3]), (1, "a", d1, "y", 1, t[3]),
        (3, None, d1, "x", 2, t[4]),
        (2, "b", d2, "x", 5, t[5]),
    ]
    df = spark.createDataFrame(rows, BATCHES)
    job = IncrementalBatchMerge(spark, os.path.join(scratch, "store"))
    assert job.run(df, t[1])
    job.write_totals(df, t[4])
    for upto in (t[2], t[4], t[5]):
        job.run(df, upto)
    want = {(r.count_date, r.word): r.cnt for r in counted_once(df).groupBy("count_date", "word").sum("cnt").withColumnRenamed("sum(cnt)", "cnt").collect()}
    got = {(r.count_date, r.word): r.cnt for r in job.current().collect()}
    assert got == want == {(d1, "x"): 5, (d1, "y"): 1, (d2, "x"): 5}


TALLIES = "run_id long, task_no long, attempt int, is_inside boolean, n long, written_ts timestamp_ntz"


def test_a_day_still_arriving_waits(spark, scratch):
    df = lines(spark)
    job = IncrementalWordCount(spark, os.path.join(scratch, "store"))
    open_day = dt.date(2026, 1, 5)
    early = df.where(f"arrived_ts < '{open_day} 06:00:00'")
    assert max(job.run(early, last_day=open_day - dt.timedelta(days=1))) < open_day
    job.run(df)
    assert dict(job.current().collect()) == dict(word_count(df).collect())


ELSEWHERE = """
import datetime as dt, sys
from lexipi.plans.incremental import IncrementalBatchMerge, _cut_points
from lexipi.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
t = dt.datetime(2026, 1, 3)
rows = [(i, "a", t.date(), "x", 1, t + dt.timedelta(hours=i)) for i in range(48)]
df = spark.createDataFrame(rows, "batch_id long, source string, count_date date, word string, cnt long, delivered_ts timestamp_ntz")
job = IncrementalBatchMerge(spark, sys.argv[1])
for upto in _cut_points(df, "delivered_ts", 6):
    job.run(df, upto)
assert job.current().first()["cnt"] == 48, job.current().collect()
"""


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_host_time_zone_changes_nothing(scratch, zone):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": zone, "PYTHONPATH": root}
    subprocess.run([sys.executable, "-c", ELSEWHERE, os.path.join(scratch, "store")], env=env, check=True, timeout=200)
