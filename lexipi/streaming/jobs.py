"""Streaming jobs: running word counts, windowed counts, tallies and estimates.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, processes everything available (``availableNow``) and returns the
current result. Run it again with the same folders after a stop, or after more
input has arrived, to continue where it left off.

Running values live in Spark's state store alone. Once a stream has stopped,
they are read from its checkpoint and written as a new table below the output
folder, so no micro-batch writes results that a later one would replace.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.functions.geometry import inside_circle
from lexipi.operators.points import with_halton
from lexipi.operators.ranges import expand_ranges, split_valid_ranges
from lexipi.operators.ranking import most_frequent, top_k_per_group
from lexipi.operators.tallies import estimate_from_counts, ratio_estimate
from lexipi.operators.text import sum_by_key, tokenize

_PARTITIONS = "spark.sql.shuffle.partitions"

# Parts of a new stream's state for each core, at most.
STATE_PARTS_PER_CORE = 2


def run_stream(writer, checkpoint: str) -> None:
    """Process everything available, then stop; errors of the stream are raised here.

    Every part of the state writes files in each micro-batch, however few rows
    it has, so a new stream gets no more parts than keep all cores busy. One
    that goes on keeps the number it started with.
    """
    spark = SparkSession.active()
    earlier = spark.conf.get(_PARTITIONS)
    parts = min(int(earlier), STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    spark.conf.set(_PARTITIONS, str(parts))  # a started stream keeps its own copy of the settings
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(_PARTITIONS, earlier)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _aggregate(groups: DataFrame, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate and return its state: ``key`` and ``value`` structs, one row per group.

    ``value`` names each running value after its function, such as ``count``.
    """
    run_stream(groups.writeStream.outputMode("update").format("noop"), checkpoint)
    return groups.sparkSession.read.format("statestore").load(checkpoint)


def _stored(result: DataFrame, output: str) -> DataFrame:
    """The result as a new table below ``output``, which a stream that goes on does not change."""
    path = f"{output.rstrip('/')}/result-{uuid.uuid4().hex}"
    result.write.parquet(path)
    return result.sparkSession.read.parquet(path)


def running_word_counts(lines: DataFrame, output: str, checkpoint: str, text: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Running count per (by..., word) over a stream of lines; no row is dropped as late.

    The state store holds one count per distinct word and group. A null in a
    ``by`` column is a group of its own.
    """
    keys = [*by, "word"]
    counts = _aggregate(tokenize(lines, text=text, keep=list(by)).groupBy(*keys).count(), checkpoint)
    return _stored(counts.select(*(F.col("key")[k].alias(k) for k in keys), F.col("value.count").alias("cnt")), output)


def running_top_words(
    lines: DataFrame, output: str, checkpoint: str, by: str = "source", k: int = 10, text: str = "line"
) -> DataFrame:
    """The ``k`` most frequent words of each group of a stream of lines, with ranks 1..k.

    All words stay counted, so one that enters the list late has its full
    count.
    """
    return _stored(top_k_per_group(running_word_counts(lines, output, checkpoint, text=text, by=[by]), by=[by], k=k), output)


def running_most_frequent(lines: DataFrame, output: str, checkpoint: str, text: str = "line") -> DataFrame:
    """The most frequent word of a stream of lines, from its running word counts."""
    return most_frequent(running_word_counts(lines, output, checkpoint, text))


def windowed_word_counts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    event_time: str = "written_ts",
    window: str = "1 hour",
    watermark: str = "1 hour",
    text: str = "line",
) -> DataFrame:
    """Counts per (event-time window, word) over lines read in arrival order.

    After every micro-batch the watermark becomes the latest event time
    seen minus ``watermark``. A window closes once its end is at or before
    the watermark: its state is evicted, so state stays bounded however long
    the stream runs, and its later lines are dropped. Spark drops late lines
    using the watermark of the previous micro-batch, so a line can still
    count in the micro-batch in which its window closes.

    Spark's Parquet sink holds the closed windows, each written once, and the
    state store the open ones; the result is both.
    """
    spark, closed = lines.sparkSession, f"{output.rstrip('/')}/closed"
    # Watermarks need TIMESTAMP; with the session in UTC the cast keeps wall-clock values.
    timed = lines.withColumn("_event", F.col(event_time).cast("timestamp")).withWatermark("_event", watermark)
    tokens = tokenize(timed.select(F.window("_event", window).alias("w"), text), text=text, keep=["w"])
    run_stream(tokens.groupBy("w", "word").count().writeStream.outputMode("append").format("parquet").option("path", closed), checkpoint)
    kind = "w struct<start: timestamp, end: timestamp>, word string, count long"
    is_open = spark.read.format("statestore").load(checkpoint).select("key.w", "key.word", "value.count")
    both = spark.read.schema(kind).parquet(closed).union(is_open)
    return _stored(both.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "word", F.col("count").alias("cnt")), output)


def _sides(state: DataFrame, by: str) -> DataFrame:
    """(by, n_inside, n_outside) from counts by ``by`` and ``is_inside``; a null side counts as neither."""
    n = F.col("value.count")
    return state.groupBy(F.col("key")[by].alias(by)).agg(
        F.sum(F.when(F.col("key.is_inside"), n).otherwise(0)).alias("n_inside"),
        F.sum(F.when(~F.col("key.is_inside"), n).otherwise(0)).alias("n_outside"),
    )


def running_region_tally(points: DataFrame, output: str, checkpoint: str, by: str = "experiment") -> DataFrame:
    """Running inside/outside tallies per group over a stream of points."""
    placed = points.select(by, inside_circle("x", "y").alias("is_inside"))
    return _stored(_sides(_aggregate(placed.groupBy(by, "is_inside").count(), checkpoint), by), output)


def running_tally_estimate(tallies: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Per-run estimate over a stream of task tally records, lowest attempt counting.

    State holds the lowest attempt seen per (run, task, side); the result
    adds the value of every record per run.
    """
    first = _aggregate(tallies.groupBy("run_id", "task_no", "is_inside").agg(F.min(F.struct("attempt", "n"))), checkpoint)
    return _stored(ratio_estimate(first.select("key.run_id", "key.is_inside", "value.min.n"), by=["run_id"]), output)


def batch_merge_totals(batches: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Word totals over a stream of delivered batches, each batch counting once.

    State keeps, per (batch_id, word), the count of the earliest delivery (the
    largest cnt among that delivery's rows, should it hold copies).
    Redeliveries leave it unchanged and an earlier delivery replaces it. Spark
    combines rows of a key in every task before the shuffle, so a batch or word
    that makes up much of the stream never arrives whole in one task.
    """
    earliest = F.min(F.struct("delivered_ts", F.negative(F.col("cnt").cast("long")).alias("less")))
    first = _aggregate(batches.groupBy("batch_id", "word").agg(earliest), checkpoint)
    counted = first.select("key.word", F.negative(F.col("value.min.less")).alias("cnt"))
    return _stored(sum_by_key(counted, ["word"]), output)


def range_estimates(ranges: DataFrame, output: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Per-job estimates over a stream of control ranges.

    One stream writes invalid records to the ``quarantine`` folder. The other
    expands valid ranges and keeps each job's counts; a job whose valid ranges
    are all empty is kept with zeros.
    """
    valid, invalid = split_valid_ranges(ranges)
    run_stream(invalid.writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/quarantine")
    points = with_halton(expand_ranges(valid, keep=["job_id"])).select("job_id", inside_circle("x", "y").alias("is_inside"))
    jobs = valid.select("job_id", F.lit(None).cast("boolean").alias("is_inside"))
    counts = _aggregate(points.union(jobs).groupBy("job_id", "is_inside").count(), f"{checkpoint}/tallies")
    return _stored(estimate_from_counts(_sides(counts, "job_id")), output)
