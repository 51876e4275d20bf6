"""Mixing sources to target weights by systematic sampling.

Each document's expected number of copies is added up along its source, one
random offset is added, and a document is taken once for every whole number
that its share of the line crosses. So no count is off by more than one copy,
and with documents in order of size neighbours make up for each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.operators.running import running_totals
from lexipi.session import checkpoint_root
from lexipi.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """The size that each source should have in the mix: (source, source_size, target).

    ``sizes`` has ``source`` and ``size``. Sources in order of name, null
    last, take the weights in turn and divide ``share`` times the total size
    by them. A target stops at ``most`` times its source's size; what is left
    over is divided again among the rest, until no target is above.
    """
    checkpoint_root(sizes.sparkSession)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
        .withColumn("_last", F.col("source").isNull())
    )
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = running_totals(sources, [], ["_last", "source"], position="_place").withColumn("_weight", weight).checkpoint()
    full = F.col("source_size") * float(most)
    rate, before = 0.0, -1
    while True:
        # What one unit of weight gets while the sources that are full stay so.
        capped = F.col("_weight") * rate >= full
        total, fixed, free, count = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, full)), F.sum(F.when(~capped, F.col("_weight"))), F.count_if(capped)
        ).first()
        if count == before or not free:
            break
        rate, before = (share * total - (fixed or 0.0)) / free, count
    return sources.select("source", "source_size", F.least(full, F.col("_weight") * rate).alias("target"))


def sample_copies(docs: DataFrame, targets: DataFrame, order: Sequence[str], seed: int = 11) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``source`` and ``size``.

    A row's expected copies are its source's target over its source's size.
    Rows stand in descending order of size, then by ``order``. Of
    ``OFFSETS`` random offsets each source uses the one whose mix comes
    nearest to the target. Equal input and seed give equal copies.
    """
    placed = running_totals(docs.withColumn("_down", -F.col("size")), ["source"], ["_down", *order], position="_place").drop("_down")
    targets = targets.withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rated = placed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    def copies(offset: Column) -> Column:
        ends = F.floor(F.col("_place") * F.col("_rate") + offset)
        begins = F.floor((F.col("_place") - 1) * F.col("_rate") + offset)
        return F.least(ends - begins, F.ceil("_rate"))

    offsets = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col("source")), F.lit(1 << 30)) / float(1 << 30) for k in range(OFFSETS)]
    missed = rated.groupBy("source").agg(
        F.first("target").alias("_target"), *(F.sum(F.col("size") * copies(o)).alias(f"_taken{k}") for k, o in enumerate(offsets))
    )
    nearest = missed.select(
        F.col("source").alias("_source"),
        F.array_min(F.array(*(F.struct(F.abs(F.col(f"_taken{k}") - F.col("_target")), o.alias("offset")) for k, o in enumerate(offsets)))).offset.alias("_offset"),
    )
    return (
        rated.join(nearest, F.col("source").eqNullSafe(F.col("_source")))
        .select(*docs.columns, "source_size", "target", copies(F.col("_offset")).cast("int").alias("copies"))
    )


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: (id, source, size, the ``keep`` columns, source_size, target, copies).

    ``size`` counts words; a null or blank text has none. Documents without a
    source form one of their own. Repeated rows are sampled like any others.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("source"), words.alias("size"), *keep).checkpoint()
    targets = source_targets(sized)
    return sample_copies(sized, targets, ["_id"]).withColumnRenamed("_id", id_col)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    checkpoint_root(spark)
    mixed = mix_documents(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
