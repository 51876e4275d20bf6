"""Packing documents into training sequences of fixed length.

Longest first, each piece goes to the open sequence that it leaves fullest. A
segment tree over the possible remaining capacities finds that sequence in
logarithmic time, however many are open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.llm.tokens import encoder, tokenizer_file
from lexipi.session import checkpoint_root, ship_package
from lexipi.tables import read_table

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 200_000


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length, and its offset there; no length may exceed ``size``.

    Equal lengths keep their order. Zero lengths fit any bin.
    """
    width = 1 << size.bit_length()
    tree = bytearray(2 * width)  # whether a bin with such a remaining capacity is open below a node
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        # The first open capacity at or above the length.
        node = width + length
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < width:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            capacity = node - width
            chosen = open_bins[capacity].pop()
            if not open_bins[capacity]:
                tree[node] = 0
                while node > 1 and not tree[node ^ 1]:
                    node >>= 1
                    tree[node] = 0
        else:
            capacity, chosen = size, used
            used += 1
        bins[item], offsets[item] = chosen, size - capacity
        left = capacity - length
        if not open_bins[left]:
            node = width + left
            while node and not tree[node]:
                tree[node] = 1
                node >>= 1
        open_bins[left].append(chosen)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and cut it every ``size`` ids.

    Returns (id, piece, start, length, ids_crc32). A null or empty text is one
    piece with the end id alone.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([end_id], np.uint32)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for first, ids, ends in encode(batch.column(1)):
                for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist()), first):
                    own = np.concatenate([ids[a:b], end])
                    for start in range(0, len(own), size):
                        part = own[start : start + size]
                        rows.append(i)
                        pieces.append(start // size)
                        starts.append(start)
                        lengths.append(len(part))
                        sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=[id_col, "piece", "start", "length", "ids_crc32"],
            )

    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``size``.

    Rows are dealt evenly into groups of about ``group_pieces`` that are
    packed apart. With so many pieces in each, dividing them costs about one
    part-filled sequence per group. Equal rows are packed like any others.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, round(pieces.count() / group_pieces))
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        # A fixed order makes reruns agree.
        rows = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in ["_group", *columns]]).combine_chunks()
        group = rows.column("_group").to_numpy()
        for part in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
            own = rows.slice(int(part[0]), len(part))
            bins, offsets = best_fit_decreasing(own.column("length").to_numpy(), size)
            own = own.select(columns).append_column("sequence_id", pa.array((int(group[part[0]]) << 40) + bins))
            yield from own.append_column("offset", pa.array(offsets)).to_batches()

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # Any columns of the row decide its group; a row says enough about itself to be dealt again alike.
    return (
        pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)).cast("int"))
        .repartition(groups, "_group")
        .mapInArrow(run, f"{kinds}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents cut into pieces of at most 4096 tokens and packed into sequences of that length."""
    return pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1, size=SEQUENCE_TOKENS))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few training sequences as best fit finds."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
