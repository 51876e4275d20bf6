"""Incremental jobs that keep a stored table current, safe to rerun after a stop.

A store folder holds versioned result tables and commit records:

* ``totals/run=<n>-<id>/``: the full result after run ``n``;
* ``commits/run=<n>-<id>/``: what run ``n`` merged, written last.

A run counts only once its commit record is complete (``_SUCCESS``). A run
that stops before that leaves an unreferenced totals folder behind; the
next run starts again from the last committed state, so nothing is counted
twice or skipped, and nothing has to be removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from lexipi.operators.text import word_count
from lexipi.plans.batches import counted_once
from lexipi.plans.tallies import TALLY_MERGE_JOB_SQL, run_estimates


def _committed_folders(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        path = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            out.append(str(path.toString()))
    return sorted(out)


@dataclass
class PendingRun:
    """A prepared run: its number and where its totals go."""

    run: int
    totals_path: str
    commit_path: str


class VersionedStore:
    """A table kept in whole versions, of which the last committed one is current."""

    commit_schema: StructType

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")

    def commits(self) -> DataFrame:
        paths = _committed_folders(self.spark, f"{self.store}/commits")
        if not paths:
            return self.spark.createDataFrame([], self.commit_schema)
        return self.spark.read.schema(self.commit_schema).parquet(*paths)

    def last_commit(self):
        rows = self.commits().orderBy(F.col("run").desc()).limit(1).collect()
        return rows[0] if rows else None

    def _next(self) -> PendingRun:
        last = self.last_commit()
        run = 1 if last is None else last["run"] + 1
        tag = f"run={run:06d}-{uuid.uuid4().hex}"
        return PendingRun(run, f"{self.store}/totals/{tag}", f"{self.store}/commits/{tag}")


def _local_time(value: dt.datetime) -> Column:
    """A time without zone as a literal.

    A datetime literal would be read in the host's time zone and shifted to
    the session's; text is not.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class IncrementalWordCount(VersionedStore):
    """Word totals over text lines, merged one arrival day at a time.

    A batch is one calendar day of ``arrived_ts``. Each run counts the tokens
    of days not yet merged and adds them into the stored totals.
    """

    commit_schema = StructType(
        [StructField("run", LongType()), StructField("totals_path", StringType()), StructField("day", DateType())]
    )

    def merged_days(self) -> DataFrame:
        return self.commits().select("day").distinct()

    def pending_days(self, lines: DataFrame, arrived: str = "arrived_ts") -> list[dt.date]:
        days = lines.select(F.to_date(arrived).alias("day")).distinct()
        pending = days.join(self.merged_days(), "day", "left_anti").orderBy("day")
        return [r["day"] for r in pending.collect()]

    def current(self) -> DataFrame:
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], "word string, cnt long")
        return self.spark.read.parquet(last["totals_path"])

    def write_totals(self, lines: DataFrame, days: list[dt.date], arrived: str = "arrived_ts") -> PendingRun:
        """First half of a run: write the new totals version (not yet visible)."""
        pending = self._next()
        # The outer bounds reach the scan, so a run reads the days it merges.
        begin, end = (_local_time(dt.datetime.combine(d, dt.time())) for d in (min(days), max(days) + dt.timedelta(days=1)))
        new = lines.where((F.col(arrived) >= begin) & (F.col(arrived) < end) & F.to_date(arrived).isin(days))
        fresh = word_count(new, text="line")
        totals = self.current().unionByName(fresh).groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt"))
        totals.write.parquet(pending.totals_path)
        return pending

    def commit(self, pending: PendingRun, days: list[dt.date]) -> None:
        """Second half of a run: record the merged days, making the version current."""
        rows = [(pending.run, pending.totals_path, d) for d in days]
        self.spark.createDataFrame(rows, self.commit_schema).coalesce(1).write.parquet(pending.commit_path)

    def run(self, lines: DataFrame, max_days: int | None = None, last_day: dt.date | None = None) -> list[dt.date]:
        """Merge up to ``max_days`` pending days (all if None); returns the days merged.

        A merged day is closed: lines that arrive for it later are not
        counted. While lines still arrive, name the last day that is complete
        as ``last_day``; later days then wait for another run.
        """
        days = [d for d in self.pending_days(lines) if last_day is None or d <= last_day]
        if max_days is not None:
            days = days[:max_days]
        if not days:
            return []
        pending = self.write_totals(lines, days)
        self.commit(pending, days)
        return days


class IncrementalBatchMerge(VersionedStore):
    """Daily word totals from delivered count batches, upserted run by run.

    Each run takes the rows delivered after the last run's high-water mark
    and up to its own. Every (batch_id, word) counts once, with the cnt of
    its earliest delivery; keys merged by earlier runs are recorded, so a
    redelivery adds nothing, and a late batch updates its own count_date.
    """

    commit_schema = StructType(
        [
            StructField("run", LongType()),
            StructField("totals_path", StringType()),
            StructField("keys_path", StringType()),
            StructField("high_water", TimestampNTZType()),
        ]
    )

    def current(self) -> DataFrame:
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], "count_date date, word string, cnt long")
        return self.spark.read.parquet(last["totals_path"])

    def merged_keys(self) -> DataFrame:
        paths = [r["keys_path"] for r in self.commits().select("keys_path").collect()]
        if not paths:
            return self.spark.createDataFrame([], "batch_id long, word string")
        return self.spark.read.parquet(*paths).select("batch_id", "word")

    def write_totals(self, batches: DataFrame, upto: dt.datetime) -> tuple[PendingRun, str] | None:
        last = self.last_commit()
        rows = batches.where(F.col("delivered_ts") <= _local_time(upto))
        if last is not None and last["high_water"] is not None:
            rows = rows.where(F.col("delivered_ts") > _local_time(last["high_water"]))
        pending = self._next()
        keys_path = pending.totals_path.replace("/totals/", "/keys/")
        fresh = counted_once(rows).join(self.merged_keys(), ["batch_id", "word"], "left_anti")
        fresh.select("batch_id", "word", "count_date", "cnt").write.parquet(keys_path)
        values = self.spark.read.parquet(keys_path)
        if last is not None and values.isEmpty():
            return None
        totals = (
            self.current()
            .unionByName(values.select("count_date", "word", "cnt"))
            .groupBy("count_date", "word")
            .agg(F.sum("cnt").cast("long").alias("cnt"))
        )
        totals.write.parquet(pending.totals_path)
        return pending, keys_path

    def commit(self, pending: PendingRun, keys_path: str, upto: dt.datetime) -> None:
        rows = [(pending.run, pending.totals_path, keys_path, upto)]
        self.spark.createDataFrame(rows, self.commit_schema).coalesce(1).write.parquet(pending.commit_path)

    def run(self, batches: DataFrame, upto: dt.datetime) -> bool:
        """Merge rows delivered up to ``upto``; returns whether a run was committed."""
        last = self.last_commit()
        if last is not None and last["high_water"] is not None and upto <= last["high_water"]:
            return False
        written = self.write_totals(batches, upto)
        if written is None:
            return False
        pending, keys_path = written
        self.commit(pending, keys_path, upto)
        return True


class IncrementalTallyMerge(VersionedStore):
    """Per-run estimates from map-task tally records, revised as records arrive.

    Each pass takes the records written after the last pass. Of each task and
    side, the lowest attempt seen by any pass counts, so one that arrives late
    takes the place of the value counted before. Passes add to a log of such
    values; only runs with new records are summed again from it.
    """

    commit_schema = StructType(
        [
            StructField("run", LongType()),
            StructField("totals_path", StringType()),
            StructField("values_path", StringType()),
            StructField("high_water", TimestampNTZType()),
        ]
    )

    def current(self) -> DataFrame:
        """(run_id, n_inside, n_outside, estimate) after the last complete pass."""
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], "run_id long, n_inside long, n_outside long, estimate double")
        return self.spark.read.parquet(last["totals_path"])

    def write_totals(self, log: DataFrame, upto: dt.datetime) -> tuple[PendingRun, str]:
        """First half of a pass: write the revised totals (not yet visible)."""
        last = self.last_commit()
        rows = log.where(F.col("written_ts") <= _local_time(upto))
        if last is not None:
            rows = rows.where(F.col("written_ts") > _local_time(last["high_water"]))
        pending = self._next()
        values_path = pending.totals_path.replace("/totals/", "/values/")
        first = F.min(F.struct("attempt", "n")).alias("first")
        rows.groupBy("run_id", "task_no", "is_inside").agg(first).select("run_id", "task_no", "is_inside", "first.*").write.parquet(values_path)
        earlier = [r["values_path"] for r in self.commits().select("values_path").collect()]
        touched = self.spark.read.parquet(values_path).select("run_id").distinct()
        values = self.spark.read.parquet(*earlier, values_path).join(touched, "run_id", "left_semi")
        kept = self.current().join(touched, "run_id", "left_anti")
        kept.unionByName(run_estimates(values)).write.parquet(pending.totals_path)
        return pending, values_path

    def commit(self, pending: PendingRun, values_path: str, upto: dt.datetime) -> None:
        """Second half of a pass: make its totals the current ones."""
        rows = [(pending.run, pending.totals_path, values_path, upto)]
        self.spark.createDataFrame(rows, self.commit_schema).coalesce(1).write.parquet(pending.commit_path)

    def run(self, log: DataFrame, upto: dt.datetime) -> bool:
        """Merge the records written up to ``upto``; returns whether there was a pass to do."""
        last = self.last_commit()
        if last is not None and upto <= last["high_water"]:
            return False
        self.commit(*self.write_totals(log, upto), upto)
        return True


def _cut_points(df: DataFrame, col: str, runs: int) -> list[dt.datetime]:
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return []
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]


def incremental_word_count_job(spark: SparkSession, tables_dir: str, days_per_run: int = 30) -> DataFrame:
    """Merge ``text_lines`` into a fresh store, ``days_per_run`` days at a time; return the totals."""
    from lexipi.session import new_work_folder
    from lexipi.tables import read_table

    lines = read_table(spark, tables_dir, "text_lines")
    job = IncrementalWordCount(spark, new_work_folder(spark, "incremental-word-count"))
    while job.run(lines, max_days=days_per_run):
        pass
    return job.current()


def incremental_batch_merge_job(spark: SparkSession, tables_dir: str, runs: int = 6) -> DataFrame:
    """Upsert ``count_batches`` into a fresh store in ``runs`` delivery windows; return daily totals."""
    from lexipi.session import new_work_folder
    from lexipi.tables import read_table

    batches = read_table(spark, tables_dir, "count_batches")
    job = IncrementalBatchMerge(spark, new_work_folder(spark, "incremental-batch-merge"))
    for upto in _cut_points(batches, "delivered_ts", runs):
        job.run(batches, upto)
    return job.current()


def incremental_tally_merge_job(spark: SparkSession, tables_dir: str, runs: int = 6) -> DataFrame:
    """Merge ``tally_log`` into a fresh store in ``runs`` passes; return the estimate of every run."""
    from lexipi.session import new_work_folder
    from lexipi.tables import read_table

    log = read_table(spark, tables_dir, "tally_log")
    job = IncrementalTallyMerge(spark, new_work_folder(spark, "incremental-tally-merge"))
    for upto in _cut_points(log, "written_ts", runs):
        job.run(log, upto)
    return job.current().select("run_id", "n_inside", "n_outside", "estimate")


TALLY_LOG_ESTIMATES_SQL = TALLY_MERGE_JOB_SQL.replace("task_tallies", "tally_log")
