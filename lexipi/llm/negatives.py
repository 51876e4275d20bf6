"""Hard negatives for contrastive training: near rows of another label, per anchor and positive.

Each of an anchor's positives allows negatives up to its own score. These
upper limits split the scores into disjoint slots, one below each positive.
Every task keeps the best few rows of each slot, which merge into the best of
all rows, and a positive finds its negatives in its own slot and those below
it. So one scan answers all of an anchor's overlapping windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexipi.llm.best import BestRows
from lexipi.session import new_work_folder, ship_package

SCALE = 256
ANCHORS_PER_SCAN = 4096
_CELLS = 1 << 20
_NONE = np.iinfo(np.int64).min


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors as rows of ``width``, cut or filled with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(flat) == width * len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.zeros((len(lengths), width), np.int64)
    found[rows[places < width], places[places < width]] = flat[places < width]
    return found


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows; by doubles, which are faster, wherever these are exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _best_rows(rows: DataFrame, anchors: dict[str, np.ndarray], k: int, limits: np.ndarray | None) -> DataFrame:
    """The ``k`` best rows of each anchor and slot, as (anchor, slot, id, score) with the anchor's index.

    Without ``limits``, these are other rows of the anchor's label, all in
    slot 0. With them, they are rows of other labels, and ``limits`` has each
    anchor's scores from which slot 1, 2 and so on reach down.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, limits))
    slots = 1 if limits is None else limits.shape[1] + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, limits = shared.value
        count = len(anchors["id"])
        best = BestRows(count * slots, k)
        most = max(_CELLS // count, 1)
        step = min(64, most)  # few at first: until limits stand, every row counts as one of the best
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            vectors = _matrix(batch.column(2), anchors["vector"].shape[1])
            at = 0
            while at < len(ids):
                part = slice(at, at + step)
                scores = _products(anchors["vector"], vectors[part])
                same = anchors["label"][:, None] == labels[None, part]
                if limits is None:
                    slot = np.where(same & (anchors["id"][:, None] != ids[None, part]), 0, -1)
                else:
                    slot = (scores[:, :, None] <= limits[:, None, :]).sum(axis=2)
                    slot[same | (slot == 0)] = -1
                a, r = np.nonzero(slot >= 0)
                best.offer(a * slots + slot[a, r], scores[a, r], ids[part][r])
                at, step = at + step, min(2 * step, most)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.group // slots), pa.array(best.group % slots), pa.array(best.id), pa.array(best.score)],
            names=["anchor", "slot", "id", "score"],
        )

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(scan, "anchor long, slot long, id long, score long")
    return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, anchors_per_scan: int = ANCHORS_PER_SCAN,
) -> DataFrame:
    """For every anchor and positive, the best negatives whose score is near the positive's but not above it.

    Components are scaled by 256 and rounded down; a score is the inner
    product with the anchor, and equal scores are ranked by smaller id. An
    anchor's positives are its ``positives`` best other rows of its label. A
    negative has another label and a score between ``least_percent`` percent
    of the positive's and the positive's. Returns (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score).

    Rows without an id, label or vector, and those with a component that is
    null or not finite, take no part. Vectors of unequal length are compared
    as if the shorter one ended in zeros. Ids are whole numbers and should be
    unique: rows with an anchor's id are not its positives, and repeated rows
    count each time. An anchor without positives or negatives has no rows.

    ``anchors_per_scan`` bounds what each task holds; more anchors mean more
    scans of the rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    folder = new_work_folder(spark, "negatives")
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * SCALE).cast("long")).alias("vector"), is_anchor.alias("is_anchor"),
    )
    candidates = known.select("id", "label", "vector")
    chosen = known.where("is_anchor").select("id", "label", "vector")
    cuts = -(-chosen.count() // anchors_per_scan)
    paths = []
    for cut in range(cuts):
        # A share of the anchors by hash, of bounded size.
        block = chosen.where(F.pmod(F.xxhash64("id"), F.lit(cuts)) == cut).toArrow()
        if not block.num_rows:
            continue
        vectors = block["vector"].combine_chunks()
        anchors = {
            "id": block["id"].to_numpy(), "label": block["label"].to_numpy(),
            "vector": _matrix(vectors, max(vectors.value_lengths().to_pylist())),
        }
        liked = _best_rows(candidates, anchors, positives, None).select("anchor", "nth", "id", "score").toArrow()
        place = liked["anchor"].to_numpy(), liked["nth"].to_numpy() - 1
        limits = np.full((block.num_rows, positives), _NONE)
        limits[place] = liked["score"].to_numpy()
        found = _best_rows(candidates, anchors, negatives, limits)

        # From the highest slot down; a positive's negatives begin at its own slot.
        ranked = found.groupBy("anchor").agg(
            F.sort_array(F.collect_list(F.struct("slot", "nth", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")))).alias("ranked")
        )
        pairs = spark.createDataFrame(liked).join(ranked, "anchor")
        own = F.slice(F.filter("ranked", lambda n: n.slot >= F.col("nth")), 1, negatives)
        names = spark.createDataFrame(pa.table({"anchor": np.arange(block.num_rows), "anchor_id": anchors["id"]}))
        paths.append(f"{folder}/{cut}")
        (
            pairs.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.posexplode(own).alias("place", "n"))
            .where(F.col("positive_score") * least_percent <= F.col("n.negative_score") * 100)
            .join(F.broadcast(names), "anchor")
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "n.negative_id", "positive_score", "n.negative_score")
            .write.parquet(paths[-1])
        )
    if not paths:
        return spark.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    return spark.read.parquet(*paths)
