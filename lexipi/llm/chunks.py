"""Content-defined chunk fingerprints.

A gear hash over the last 32 bytes decides where a text is cut, so equal
passages are cut alike wherever they stand, and an edit changes only the
chunks it touches. Cutting is normalised: cuts are rare before the usual
length and frequent after it, which keeps lengths close together. A
fingerprint lists the distinct chunks as digest and length; the share of one
text's chunk bytes that another text also holds measures containment.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.session import ship_package
from lexipi.tables import read_table

SHORTEST, USUAL, LONGEST = 16, 48, 192
# Leading zero bits of the gear hash that allow a cut before and after the usual length.
STRICT_BITS, LOOSE_BITS = 7, 4
_GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last 32 bytes, each shifted by its age."""
    hashes = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        older = hashes[:-step] << np.uint32(step)
        hashes = hashes.copy()
        hashes[step:] += older
    return hashes


def chunks(text: str) -> dict[int, int]:
    """The distinct chunks of a text: 32-bit digest to length in bytes."""
    raw = text.encode("utf-8", "surrogatepass")
    n = len(raw)
    out: dict[int, int] = {}
    if not n:
        return out
    hashes = _gear_hashes(np.frombuffer(raw, np.uint8))
    loose_at = np.flatnonzero(hashes < (1 << (32 - LOOSE_BITS)))
    strict = (loose_at[hashes[loose_at] < (1 << (32 - STRICT_BITS))] + 1).tolist()
    loose = (loose_at + 1).tolist()
    strict.append(n)
    loose.append(n)
    digest = xxhash.xxh32_intdigest
    at = 0
    while at < n:
        cut = strict[min(bisect_left(strict, at + SHORTEST), len(strict) - 1)]
        if cut > at + USUAL:
            cut = min(loose[min(bisect_left(loose, at + USUAL), len(loose) - 1)], at + LONGEST)
        piece = raw[at:cut]
        out[digest(piece)] = len(piece)
        at = cut
    return out


def fingerprint(found: dict[int, int]) -> str:
    """Chunks as text, ten hexadecimal digits each (digest, length), in order of digest."""
    return "".join(f"{d:08x}{found[d]:02x}" for d in sorted(found))


def containment(found: dict[int, int], other: dict[int, int]) -> float:
    """The share of ``found``'s chunk bytes that ``other`` holds too; 1 for an empty text."""
    total = sum(found.values())
    return sum(found[d] for d in found.keys() & other.keys()) / total if total else 1.0


def _route_to_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal rows (_id, _text) into ranges of ids, each followed by the first rows of the next one.

    Adds ``_range`` and ``_after`` (true for the rows that only follow). The
    last range is followed by the first. Range limits are ids of the table,
    estimated from the id column alone.
    """
    key = F.coalesce("_id", F.lit(-(1 << 63)))
    steps = [i / ranges for i in range(1, ranges)]
    low, mid = docs.select(key.alias("k")).agg(
        F.min("k"), F.percentile_approx("k", steps or [0.5], F.lit(max(10_000, 20 * ranges)))
    ).first()
    limits = np.unique(np.array([low, *(mid or [])] if low is not None else [0], np.int64))

    @F.pandas_udf("array<struct<_range: int, _after: boolean>>")
    def places(ids):
        own = np.searchsorted(limits, ids.to_numpy(np.int64), side="right") - 1
        first = limits[own] == ids.to_numpy(np.int64)
        return pd.Series([
            [{"_range": r, "_after": False}] + [{"_range": (r - 1) % len(limits), "_after": True}] * f
            for r, f in zip(own.tolist(), first.tolist())
        ])

    return docs.withColumn("_place", F.explode(places(key))).select("_place.*", key.alias("_key"), "_id", "_text")


def compare_with_next(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None
) -> DataFrame:
    """Fingerprint every text, an edited form of it, and compare both with the text that follows.

    The edited form replaces the last half of the code points (rounded down)
    by as many from the start of the next document in order of id, or all of
    it if it is shorter; the first document follows the last. Returns the id,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: the share of the text's chunk bytes
    that the edited and the next text hold.

    A null text counts as empty; an empty text has an empty fingerprint and
    is contained in every text (1.0). Ids must be whole numbers; null ids come
    first. Rows with equal ids are ordered by text. ``ranges`` sets into how
    many pieces the ids are cut (default: four for each shuffle partition).
    """
    spark = docs.sparkSession
    ship_package(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that waits for the next text: (range, id, text, chunks)
        rows: list[tuple] = []

        def pack() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[id_col, *names])

        for batch in batches:
            for place, after, _, doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                if after and (last is None or last[0] != place):
                    continue
                found = chunks(text)
                if last is not None and last[0] == place:
                    _, its_id, own, held = last
                    half = len(own) // 2
                    edited = own[: len(own) - half] + text[:half]
                    new = chunks(edited)
                    rows.append((
                        its_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(held),
                        fingerprint(new), containment(held, new), containment(held, found),
                    ))
                last = None if after else (place, doc, text, found)
            yield pack()
            rows = []

    return (
        _route_to_ranges(source, ranges or 4 * partitions)
        .repartition(partitions, "_range")
        .sortWithinPartitions("_range", "_after", "_key", "_text")
        .mapInArrow(run, f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk fingerprints of all documents, each compared with an edited copy and with its successor."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))
