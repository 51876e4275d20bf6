"""Alerts for map tasks that deliver only one of their two tally records in time.

Spark's keyed state with event-time timers: a silent task raises its alert
by itself, without a further record of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lexipi.session import ship_package
from lexipi.streaming.jobs import run_stream

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ALERT_SCHEMA = "run_id long, task_no long, is_inside boolean, deadline timestamp_ntz"


class MissingSide(StatefulProcessor):
    """Keeps the first time of each side of a task, and a timer at the task's deadline. Times are in microseconds."""

    def __init__(self, wait: int):
        self.wait = wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.firsts = handle.getValueState("firsts", "inside long, outside long")

    def _deadline(self, firsts: tuple) -> int:
        return min(t for t in firsts if t is not None) + self.wait

    def _timer(self, firsts: tuple) -> int:
        """The first whole millisecond after the deadline, as timers and watermarks count in milliseconds."""
        return self._deadline(firsts) // 1000 + 1

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self.firsts.get() if self.firsts.exists() else None
        inside, outside = before or (None, None)
        for row in rows:
            if row.is_inside:
                inside = row.at if inside is None else min(inside, row.at)
            else:
                outside = row.at if outside is None else min(outside, row.at)
        firsts = (inside, outside)
        if before is None or firsts != tuple(before):
            self.firsts.update(firsts)
        if before is None:
            self.handle.registerTimer(self._timer(firsts))
        elif self._timer(firsts) < self._timer(before):
            self.handle.deleteTimer(self._timer(before))
            self.handle.registerTimer(self._timer(firsts))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        firsts = self.firsts.get()
        deadline = self._deadline(firsts)
        for is_inside, first in zip((True, False), firsts):
            if first is None or first > deadline:
                yield Row(run_id=key[0], task_no=key[1], is_inside=is_inside, deadline=deadline)

    def close(self) -> None:
        pass


def missing_tally_alerts(tallies: DataFrame, output: str, checkpoint: str, wait_minutes: int = 60, lateness: str = "0 seconds") -> DataFrame:
    """One alert per task with a missing side: (run_id, task_no, is_inside, deadline).

    ``tallies`` is a stream of (run_id, task_no, is_inside, written_ts) in the
    order of ``written_ts``; rows may come up to ``lateness`` behind the latest
    one, and later ones are ignored. A task's deadline is ``wait_minutes`` after
    its earliest record. ``is_inside`` is the side without a record up to then.
    An alert is raised once the stream has passed the deadline (by up to a
    millisecond, plus ``lateness``). Attempts are not told apart, and nothing
    withdraws or repeats an alert.

    Alerts are appended to ``output`` as Parquet, each once, also after a
    restart from ``checkpoint``. State is two times per task. It is kept after the
    deadline, so that a record that comes days later starts nothing anew.
    """
    spark = tallies.sparkSession
    ship_package(spark)
    timed = tallies.select(
        F.col("run_id").cast("long"), F.col("task_no").cast("long"), "is_inside", F.col("written_ts").cast("timestamp").alias("event")
    ).withColumn("at", F.unix_micros("event")).withWatermark("event", lateness)
    alerts = timed.groupBy("run_id", "task_no").transformWithState(
        MissingSide(wait_minutes * 60_000_000), "run_id long, task_no long, is_inside boolean, deadline long", "Append", "eventTime"
    )
    # The deadline goes back to a wall-clock time the way it came, through the session's time zone.
    alerts = alerts.withColumn("deadline", F.timestamp_micros("deadline").cast("timestamp_ntz"))
    earlier = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)  # timers need it; a started stream keeps its own copy of the settings
    try:
        run_stream(alerts.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
    finally:
        spark.conf.set(_STATE_STORE, earlier)
    return spark.read.schema(ALERT_SCHEMA).parquet(output)


MISSING_TALLY_ALERTS_SQL = """
WITH t AS (SELECT run_id, task_no, min(written_ts) + INTERVAL 1 HOUR AS deadline FROM tally_log GROUP BY run_id, task_no),
s AS (
  SELECT t.run_id, t.task_no, deadline, bool_or(is_inside AND written_ts <= deadline) AS has_inside,
         bool_or(NOT is_inside AND written_ts <= deadline) AS has_outside
  FROM t JOIN tally_log USING (run_id, task_no) GROUP BY t.run_id, t.task_no, deadline
)
SELECT run_id, task_no, NOT has_inside AS is_inside, deadline FROM s
WHERE NOT (has_inside AND has_outside) AND deadline < (SELECT max(written_ts) FROM tally_log)
"""
