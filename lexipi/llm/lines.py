"""Dropping lines that many documents share, such as menus and licence notes.

Lines are counted batch by batch. Each batch leaves a sorted run of line
hashes and in how many documents each occurs. Lines that some run already
shows in enough documents are settled: a batch merges with the runs and leaves
those out before it adds its own. Runs stand on levels; once a level has
``FAN`` of them, they are merged into one on the next, so a line stands in few
runs however many batches there were. All runs share one bucketing by hash, so
merging them moves no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.session import new_work_folder
from lexipi.tables import read_table

FAN = 2
BATCHES = 4
# Lines in at least one hundred-thousandth of all counted places are looked up by broadcast: at most this many exist.
MOST_BROADCAST = 100_000
BLANKS = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is worked out once, however often ``use`` looks at it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_hashes(text: Column, min_chars: int = 1) -> Column:
    """Each line's 128-bit hash; null for lines of fewer than ``min_chars`` characters.

    Lines are equal if they differ only in blanks around them and in the case
    of A-Z.
    """
    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(BLANKS))
        return F.when(F.length(key) >= min_chars, F.md5(key))

    return F.transform(_lines(F.translate(text.cast("string"), _UPPER, _LOWER)), hashed)


class LineRuns:
    """In how many documents each line occurs, over all batches added so far."""

    def __init__(self, spark: SparkSession, min_docs: int = 10, fan: int = FAN):
        self.spark, self.min_docs, self.fan = spark, min_docs, fan
        self.folder = new_work_folder(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        counts.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def _merged(self, runs: list[str]) -> DataFrame:
        merged = self.spark.table(runs[0])
        for run in runs[1:]:
            other = self.spark.table(run).withColumnRenamed("docs", "more")
            merged = merged.join(other.hint("merge"), "line", "full").select(
                "line", (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs")
            )
        return merged

    def add(self, hashes: DataFrame) -> None:
        """Count a batch: one row per document with its ``lines``, an array of hashes as from ``line_hashes``."""
        counts = (
            hashes.select(F.explode(F.array_distinct(F.array_compact("lines"))).alias("line"))
            .groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
        )
        for run in sum(self.levels, []):
            # An outer join, as Spark would move an anti-join below the count and send every single line.
            settled = self.spark.table(run).where(F.col("docs") >= self.min_docs).select("line", F.lit(True).alias("settled"))
            counts = counts.join(settled.hint("merge"), "line", "left").where("settled IS NULL").drop("settled")
        run, level = self._write(counts), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan:
                return
            run, self.levels[level] = self._write(self._merged(self.levels[level])), []
            level += 1

    def repeated(self) -> DataFrame:
        """(line, docs) of the lines found in at least ``min_docs`` documents; ``docs`` is the number when they were settled."""
        runs = sum(reversed(self.levels), [])
        return self._merged(runs).where(F.col("docs") >= self.min_docs)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (), min_docs: int = 10, min_chars: int = 1,
    batches: int = BATCHES,
) -> DataFrame:
    """Take out every line that at least ``min_docs`` documents have, in all of them.

    One row per document: the id, the ``keep`` columns, ``kept_text`` (the other
    lines, joined again), ``n_lines`` before and ``n_dropped``. Lines of fewer
    than ``min_chars`` characters without the blanks around them always stay.
    A null text counts as empty, which is one empty line. Each row is a
    document of its own, repeated rows and those without an id included.

    Documents are counted in ``batches`` shares, by hash of id and text.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "lines")
    text = F.col(text_col).cast("string")
    named = docs.select(
        F.xxhash64(F.col(id_col), text).alias("_a"), F.xxhash64(F.lit(1), F.col(id_col), text).alias("_b"),
        F.col(id_col).alias("_id"), text.alias("_text"), *(F.col(c).alias(f"_keep_{c}") for c in keep),
    )
    named.select("_a", "_b", line_hashes(F.col("_text"), min_chars).alias("lines"), F.pmod("_a", F.lit(batches)).alias("batch")).write.partitionBy(
        "batch"
    ).parquet(f"{folder}/hashes")
    hashes = spark.read.schema("_a long, _b long, lines array<string>, batch long").parquet(f"{folder}/hashes")
    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        runs.add(hashes.where(F.col("batch") == batch))
    runs.repeated().write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    # Very common lines would all meet in one task of a join. Few lines can be so common, so these are broadcast.
    places = repeated.agg(F.sum("docs")).first()[0] or 0
    common = F.broadcast(repeated.where(F.col("docs") * MOST_BROADCAST >= places).select("line"))
    rest = repeated.where(F.col("docs") * MOST_BROADCAST < places).select("line")
    found = hashes.select("_a", "_b", F.posexplode("lines").alias("place", "line")).where("line IS NOT NULL")
    dropped = found.join(common, "line", "left_semi").union(
        found.join(common, "line", "left_anti").join(rest.hint("merge"), "line", "left_semi")
    )
    dropped = dropped.groupBy("_a", "_b").agg(F.collect_set("place").alias("_dropped"))

    def kept(state: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(state.lines) - 1), F.coalesce(state.dropped, F.array().cast("array<int>")))
        text = F.array_join(F.transform(places, lambda i: F.get(state.lines, i)), "\n")
        return F.struct(text.alias("text"), F.size(state.lines).cast("long").alias("lines"), F.size(places).cast("long").alias("left"))

    cut = _with(F.struct(_lines(F.col("_text")).alias("lines"), F.col("_dropped").alias("dropped")), kept)
    return (
        named.join(dropped.hint("shuffle_hash"), ["_a", "_b"], "left")
        .select("_id", *(f"_keep_{c}" for c in keep), cut.alias("_cut"))
        .select(
            F.col("_id").alias(id_col), *(F.col(f"_keep_{c}").alias(c) for c in keep), F.col("_cut.text").alias("kept_text"),
            F.col("_cut.lines").alias("n_lines"), (F.col("_cut.lines") - F.col("_cut.left")).alias("n_dropped"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to those that ten or more documents have, and a digest of what stays."""
    cleaned = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
