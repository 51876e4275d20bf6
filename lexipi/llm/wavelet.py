"""Token files that can be searched without decoding them: one wavelet matrix per shard.

A wavelet matrix keeps one bit of every token per plane, highest first. Below
each plane the tokens with a zero bit move to the front, those with a one bit
behind them, both in order. With counts of ones at regular steps, a token's
value, the number of times it occurs before a place, and the place of its
k-th occurrence each take one step per plane.

Shards are written as Parquet files of one row each, compressed with
Zstandard, so any store that Spark reaches can hold them and a reader can
fetch the list of documents without the planes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.llm.tokens import encoder, tokenizer_file
from lexipi.operators.running import running_totals
from lexipi.session import new_work_folder, ship_package
from lexipi.tables import read_table

SHARD_TOKENS = 1 << 21
_STEP = 512  # bits between two counts of ones
SHARD_SCHEMA = (
    "range int, shard int, n_tokens long, doc_ids binary, doc_tokens binary, "
    "zeros array<bigint>, planes array<binary>, ones array<binary>"
)


@dataclass
class WaveletMatrix:
    """Bit planes of a token sequence, highest bit first, with the number of zeros in each."""

    n: int
    zeros: list[int]
    planes: list[np.ndarray]  # packed bits, lowest first in each byte
    ones: list[np.ndarray]  # ones before every _STEP-th place

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Planes for as many bits as the largest token has, at least one."""
        bits = max(int(tokens.max()).bit_length(), 1) if len(tokens) else 1
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ones = [], [], []
        for shift in range(bits - 1, -1, -1):
            bit = (tokens >> shift).astype(np.uint8) & 1
            packed = np.packbits(bit, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (_STEP // 8)))
            counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, _STEP // 64).sum(axis=1)
            planes.append(packed)
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32))
            chosen = bit.view(bool)
            zeros.append(len(tokens) - int(ones[-1][-1]))
            tokens = np.concatenate([tokens[~chosen], tokens[chosen]])
        return cls(len(bit) if len(tokens) else 0, zeros, planes, ones)

    def _rank(self, plane: int, place: int) -> int:
        """Ones of a plane before a place."""
        block = place // _STEP
        raw = self.planes[plane][block * _STEP // 8 : -(-place // 8)]
        inside = int.from_bytes(raw.tobytes(), "little") & ((1 << (place - block * _STEP)) - 1)
        return int(self.ones[plane][block]) + inside.bit_count()

    def access(self, place: int) -> int:
        """The token at a place."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        token = 0
        for plane in range(len(self.planes)):
            bit = int(self.planes[plane][place >> 3]) >> (place & 7) & 1
            before = self._rank(plane, place)
            place = self.zeros[plane] + before if bit else place - before
            token = token << 1 | bit
        return token

    def _run(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            a, b = self._rank(plane, start), self._rank(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                start, end = self.zeros[plane] + a, self.zeros[plane] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before ``end`` (default: in all)."""
        start, stop = self._run(token, self.n if end is None else min(end, self.n))
        return stop - start

    def select(self, token: int, k: int) -> int:
        """The place of a token's k-th occurrence, counted from 0."""
        start, stop = self._run(token, self.n)
        if not 0 <= k < stop - start:
            raise IndexError(k)
        place = start + k
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            wanted = place - self.zeros[plane] if bit else place
            low, high = 0, self.n - 1  # the last place with ``wanted`` such bits before it
            while low < high:
                middle = (low + high + 1) // 2
                ones = self._rank(plane, middle)
                if (ones if bit else middle - ones) <= wanted:
                    low = middle
                else:
                    high = middle - 1
            place = low
        return place

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.n, np.uint32 if len(self.planes) > 16 else np.uint16)
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[plane], count=self.n, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[~bit] = values[: self.zeros[plane]]
            above[bit] = values[self.zeros[plane] :] | values.dtype.type(1 << (len(self.planes) - 1 - plane))
            values = above
        return values.astype(np.uint32)


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every text, append ``end_id``, and write all ids to a new folder in ascending order of id.

    A null text counts as empty and gives the end id alone. Rows with equal
    ids stand side by side in order of text; null ids come first. A shard
    closes once it has ``shard_tokens`` ids, so only a longer text makes a
    longer one.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        place, shard, held = TaskContext.get().partitionId(), 0, []

        def close() -> pa.RecordBatch:
            ids, lengths, tokens = (np.concatenate(x) for x in zip(*held))
            matrix = WaveletMatrix.build(tokens)
            row = {
                "range": place, "shard": shard, "n_tokens": len(tokens), "doc_ids": ids.tobytes(), "doc_tokens": lengths.tobytes(),
                "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes], "ones": [o.tobytes() for o in matrix.ones],
            }
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], names=list(row))

        for batch in batches:
            doc_ids = batch.column(0).fill_null(_NULL_ID).to_numpy(zero_copy_only=False)
            for first, ids, ends in encode(batch.column(1)):
                own = doc_ids[first : first + len(ends) - 1]
                held.append((own, np.diff(ends) + 1, np.insert(ids, ends[1:], end_id)))
                if sum(len(h[2]) for h in held) >= shard_tokens:
                    yield close()
                    shard, held = shard + 1, []
        if held:
            yield close()

    source = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    (
        source.repartitionByRange("_id", F.xxhash64("_text")).sortWithinPartitions("_id", "_text")
        .mapInArrow(run, SHARD_SCHEMA)
        .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder)
    )


_NULL_ID = -(1 << 63)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """What the shards of a folder hold, one row per document in no set order.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian
    unsigned 32-bit integers.
    """
    ship_package(spark)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    totals = running_totals(shards.select("range", "shard", "n_tokens"), [], ["range", "shard"], sums={"until": "n_tokens"})
    begins = totals.select("range", "shard", (F.col("until") - F.col("n_tokens")).alias("begin"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                place, shard, n, ids, lengths, zeros, planes = (batch.column(c)[row].as_py() for c in range(7))
                matrix = WaveletMatrix(n, zeros, [np.frombuffer(p, np.uint8) for p in planes], [])
                raw = memoryview(matrix.tokens()).cast("B")
                lengths = np.frombuffer(lengths, np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                ids = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place] * len(ids), pa.int32()), pa.array([shard] * len(ids), pa.int32()), pa.array(ids, mask=ids == _NULL_ID),
                     pa.array(ends[:-1], pa.int64()), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["range", "shard", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    documents = shards.drop("ones").mapInArrow(
        run, "range int, shard int, doc_id long, place long, n_tokens long, ids_crc32 long"
    )
    return documents.join(begins, ["range", "shard"]).select(
        "doc_id", (F.col("begin") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_shards(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the byte-level token ids of all documents as searchable shards, and read them back."""
    folder = new_work_folder(spark, "token-shards")
    write_token_shards(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return read_token_shards(spark, folder)
