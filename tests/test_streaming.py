"""Streaming jobs: restart from a checkpoint, replayed batches, arrival order."""

from __future__ import annotations

import datetime as dt
import os

from lexipi.operators.text import word_count
from lexipi.streaming import jobs
from lexipi.streaming.alerts import missing_tally_alerts

LINE_SCHEMA = "line_id long, line string, written_ts timestamp_ntz"


def write_slice(spark, folder, i, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"slice-{i:04d}"))


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def line_rows(start, n):
    base = dt.datetime(2026, 1, 1)
    words = ["the", "The", "the,", "café", "～", "a\u000bb", "x"]
    return [(i, " ".join(words[(i + k) % len(words)] for k in range(i % 5)), base + dt.timedelta(minutes=7 * i))
            for i in range(start, start + n)]


def test_word_count_stream_restarts_without_loss_or_repeat(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    first = [line_rows(0, 40), line_rows(40, 25)]
    second = [line_rows(65, 30), line_rows(40, 10)]
    for i, rows in enumerate(first):
        write_slice(spark, src, i, rows, LINE_SCHEMA)
    jobs.running_word_counts(stream(spark, src, spark.createDataFrame([], LINE_SCHEMA).schema), out, ckpt)
    for i, rows in enumerate(second, start=len(first)):
        write_slice(spark, src, i, rows, LINE_SCHEMA)
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    got = dict(jobs.running_word_counts(stream(spark, src, schema), out, ckpt).collect())
    everything = spark.createDataFrame([r for rows in first + second for r in rows], LINE_SCHEMA)
    assert got == dict(word_count(everything).collect())
    again = dict(jobs.running_word_counts(stream(spark, src, schema), out, ckpt).collect())
    assert again == got


def test_top_words_per_group_after_a_restart(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    schema = "source string, line string"
    write_slice(spark, src, 0, [("s", "a a b"), (None, "x")], schema)
    lines = stream(spark, src, spark.createDataFrame([], schema).schema)
    first = jobs.running_top_words(lines, out, ckpt, k=1)
    assert {tuple(r) for r in first.select("source", "rnk", "word", "cnt").collect()} == {("s", 1, "a", 2), (None, 1, "x", 1)}
    write_slice(spark, src, 1, [("s", "b b"), (None, "")], schema)
    second = jobs.running_top_words(lines, out, ckpt, k=1)
    assert {tuple(r) for r in second.select("source", "rnk", "word", "cnt").collect()} == {("s", 1, "b", 3), (None, 1, "x", 1)}


BATCH_SCHEMA = "batch_id long, source string, count_date date, word string, cnt long, delivered_ts timestamp_ntz"


def test_batch_merge_counts_earliest_delivery_in_any_arrival_order(spark, scratch):
    d = dt.date(2026, 3, 1)
    t0, t1, t2 = (dt.datetime(2026, 3, 2, h) for h in (1, 5, 9))
    arrivals = [
        [(1, "news", d, "the", 5, t1), (1, "news", d, "The", 2, t1), (2, None, d, "the", 4, t1)],
        [(1, "news", d, "the", 5, t2), (1, "news", d, "The", 2, t2), (2, None, d, "the", 4, t1)],
        [(1, "news", d, "the", 7, t0), (3, "wiki", d, "big", 2147483647, t2), (3, "wiki", d, "big", 2147483647, t2)],
    ]
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    for i, rows in enumerate(arrivals):
        write_slice(spark, src, i, rows, BATCH_SCHEMA)
    schema = spark.createDataFrame([], BATCH_SCHEMA).schema
    got = dict(jobs.batch_merge_totals(stream(spark, src, schema), out, ckpt).collect())
    assert got == {"the": 7 + 4, "The": 2, "big": 2147483647}


def test_tally_stream_counts_lowest_attempt(spark, scratch):
    schema_ddl = "run_id long, task_no int, attempt int, is_inside boolean, n long, written_ts timestamp_ntz"
    t = dt.datetime(2026, 2, 1)
    arrivals = [
        [(1, 0, 1, True, 9, t), (1, 0, 1, False, 1, t)],
        [(1, 0, 0, True, 7, t), (1, 0, 0, False, 3, t), (1, 1, 0, True, 1, t), (2, 0, 0, True, 0, t)],
    ]
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    for i, rows in enumerate(arrivals):
        write_slice(spark, src, i, rows, schema_ddl)
    schema = spark.createDataFrame([], schema_ddl).schema
    got = {r.run_id: (r.n_inside, r.n_outside, r.estimate) for r in jobs.running_tally_estimate(stream(spark, src, schema), out, ckpt).collect()}
    assert got == {1: (8, 3, 32 / 11), 2: (0, 0, None)}


def expected_window_counts(slices, delay):
    """Brute-force hourly counts of a stream read one slice per micro-batch.

    Spark sets the watermark after each micro-batch to the latest event time
    seen minus ``delay``; it drops a row as late when the row's window ended
    at or before the watermark in force one micro-batch earlier.
    """
    counts, in_force, late_filter, latest = {}, None, None, None
    for rows in slices:
        for _, line, ts in rows:
            start = ts.replace(minute=0, second=0, microsecond=0)
            if late_filter is not None and start + dt.timedelta(hours=1) <= late_filter:
                continue
            for word in line.split():
                counts[(start, word)] = counts.get((start, word), 0) + 1
        batch_max = max(ts for _, _, ts in rows)
        latest = batch_max if latest is None else max(latest, batch_max)
        late_filter, in_force = in_force, latest - delay
    return counts


def test_windowed_stream_drops_lines_of_closed_windows(spark, scratch):
    def at(h, m):
        return dt.datetime(2026, 1, 1) + dt.timedelta(hours=h, minutes=m)

    slices = [
        [(1, "a b a", at(0, 10)), (2, "b", at(1, 59)), (3, "c", at(3, 20))],
        # Watermark 02:20 from here on; no watermark filters this micro-batch yet.
        [(4, "a", at(1, 30)), (5, "a c", at(2, 5)), (6, "d", at(6, 0))],
        # Rows of windows ended by 02:20 are dropped: 00:00 goes, 04:00 stays.
        [(7, "b", at(4, 59)), (8, "b b", at(5, 0)), (9, "", at(5, 30)), (10, "e", at(0, 0))],
        # Watermark 05:00 now filters: the hour 04:00 ends exactly at it and is dropped.
        [(11, "d", at(6, 40)), (12, "f", at(4, 10)), (13, "g", at(5, 1))],
    ]
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    for i, rows in enumerate(slices):
        write_slice(spark, src, i, rows, LINE_SCHEMA)
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    got = {(r.window_start, r.word): r.cnt for r in jobs.windowed_word_counts(stream(spark, src, schema), out, ckpt).collect()}
    assert got == expected_window_counts(slices, dt.timedelta(hours=1))
    assert (at(0, 0), "e") not in got and (at(4, 0), "f") not in got
    assert got[(at(5, 0), "g")] == 1 and got[(at(4, 0), "b")] == 1


def run_twice(spark, scratch, job, schema_ddl, first, second):
    """The job's rows after one slice, then after a restart with another slice, and after a restart without a new one."""
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    schema = spark.createDataFrame([], schema_ddl).schema
    results = []
    for i, rows in enumerate([first, second, None]):
        if rows is not None:
            write_slice(spark, src, i, rows, schema_ddl)
        results.append({tuple(r) for r in job(stream(spark, src, schema), out, ckpt).collect()})
    return results


def test_region_tally_after_a_restart(spark, scratch):
    first = [("a", 0.5, 0.5), ("a", 0.0, 0.0), (None, 0.5, None)]
    second = [("a", 0.5, 1.0), (None, 0.1, float("nan"))]
    got = run_twice(spark, scratch, jobs.running_region_tally, "experiment string, x double, y double", first, second)
    assert got == [{("a", 1, 1), (None, 0, 0)}, {("a", 2, 1), (None, 0, 1)}, {("a", 2, 1), (None, 0, 1)}]


def test_most_frequent_word_after_a_restart(spark, scratch):
    got = run_twice(spark, scratch, jobs.running_most_frequent, "line string", [("b b a",)], [("a a",), ("",)])
    assert got == [{("b", 2)}, {("a", 3)}, {("a", 3)}]


def test_range_estimates_after_a_restart(spark, scratch):
    def job(ranges, out, ckpt):
        return jobs.range_estimates(ranges, out, os.path.join(scratch, "quarantine"), ckpt)

    schema = "range_id long, job_id long, range_offset long, range_size long"
    got = run_twice(spark, scratch, job, schema, [(1, 1, 0, 8), (2, 2, 5, 0), (3, 3, -1, 4)], [(4, 1, 0, 8), (5, 4, None, 1)])
    assert got == [{(1, 7, 1, 3.5), (2, 0, 0, None)}, {(1, 14, 2, 3.5), (2, 0, 0, None)}, {(1, 14, 2, 3.5), (2, 0, 0, None)}]
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine")).select("range_id").collect()
    assert sorted(r.range_id for r in quarantined) == [3, 5]


def test_windowed_counts_after_a_restart(spark, scratch):
    at = [dt.datetime(2026, 1, 1, h, 30) for h in range(6)]
    got = run_twice(
        spark, scratch, jobs.windowed_word_counts, "line string, written_ts timestamp_ntz", [("a b", at[0]), ("a", at[4])], [("b b", at[4]), ("c", at[0])]
    )
    start = [t.replace(minute=0) for t in at]
    assert got[0] == {(start[0], "a", 1), (start[0], "b", 1), (start[4], "a", 1)}
    assert got[1] == got[2] == got[0] | {(start[4], "b", 2)}


def test_alerts_for_missing_tallies_after_a_restart(spark, scratch):
    schema_ddl = "run_id long, task_no int, attempt int, is_inside boolean, n long, written_ts timestamp_ntz"
    start = dt.datetime(2026, 2, 1)

    def record(run, task, is_inside, minutes, attempt=0):
        return (run, task, attempt, is_inside, 0, start + dt.timedelta(minutes=minutes))

    def passes(slices):
        for i, rows in slices:
            write_slice(spark, src, i, rows, schema_ddl)
        alerts = missing_tally_alerts(stream(spark, src, spark.createDataFrame([], schema_ddl).schema), out, ckpt)
        return sorted((r.run_id, r.task_no, r.is_inside, (r.deadline - start).total_seconds() / 60) for r in alerts.collect())

    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    # Task 0 is complete, 1 lacks its outside record, 2 its inside record, and 3 completes at its deadline.
    first = [record(1, 0, True, 0), record(1, 0, False, 1), record(1, 1, True, 2), record(1, 1, True, 2), record(1, 2, False, 50)]
    assert passes([(0, first)]) == []
    second = [record(1, 3, False, 55), record(1, 1, True, 61, attempt=1)]
    assert passes([(1, second)]) == []
    # Another task's record moves the time past the deadline of task 1.
    assert passes([(2, [record(2, 0, True, 70)])]) == [(1, 1, False, 62)]
    # Late records neither withdraw nor repeat an alert.
    third = [record(1, 2, True, 111), record(1, 3, True, 115), record(1, 1, False, 120), record(2, 0, False, 125)]
    late = [record(1, 1, True, 4000), record(1, 2, True, 4000), record(9, 9, True, 9000)]
    want = [(1, 1, False, 62), (1, 2, True, 110)]
    assert passes([(3, third)]) == want
    assert passes([(4, late)]) == want
    assert passes([]) == want


def test_state_has_no_more_parts_than_keep_the_cores_busy(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    write_slice(spark, src, 0, [("b b a",)], "line string")
    earlier = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        got = jobs.running_word_counts(stream(spark, src, spark.createDataFrame([], "line string").schema), out, ckpt)
        assert dict(got.collect()) == {"a": 1, "b": 2}
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", earlier)
    parts = [d for d in os.listdir(f"{ckpt}/state/0") if d.isdigit()]
    assert len(parts) == jobs.STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism
