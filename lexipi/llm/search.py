"""Ranked search of whole texts for the terms of many items, without an index.

The distinct terms of all items form one Aho-Corasick automaton. Every term
stands between two spaces in it, and everything that is no part of a term
becomes a space in the texts, so only whole terms match. Two scans find the
result: the first counts in how many documents each term occurs, the second
scores each document for every item that its terms belong to. Each task keeps
the best documents of each item, and these are merged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexipi.llm.arrays import blocks
from lexipi.llm.best import BestRows
from lexipi.session import new_work_folder, ship_package
from lexipi.tables import read_table

# Terms are runs of ASCII letters and digits and of everything beyond ASCII. As these bytes are never part of a
# character's encoding, UTF-8 texts can be cut and matched byte by byte.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOLDED = np.full(256, 32, np.uint8)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _FOLDED[_low:_high] = np.arange(_low, _high)
_FOLDED[65:91] += 32
BLOCK_CHARACTERS = 1 << 22
_CELLS = 1 << 22


def item_terms(text: str | None) -> set[bytes]:
    """The distinct terms of a text as UTF-8, A-Z in lower case."""
    return {t.lower() for t in _TERM.findall((text or "").encode("utf-8", "replace"))}


@dataclass
class _Terms:
    """The terms of a block of items, and for each term the items that have it: ``items[first[t]:first[t + 1]]``."""

    names: list[bytes]
    first: np.ndarray
    items: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, name in enumerate(self.names):
            found.add_word(f" {name.decode('latin-1')} ", number)
        found.make_automaton()
        return found


def _index_items(texts: list[str | None]) -> _Terms:
    holders: dict[bytes, list[int]] = {}
    for item, text in enumerate(texts):
        for term in item_terms(text):
            holders.setdefault(term, []).append(item)
    names = sorted(holders)
    first = np.concatenate([[0], np.cumsum([len(holders[n]) for n in names])]).astype(np.int64)
    return _Terms(names, first, np.array([i for n in names for i in holders[n]], np.int64))


def _matches(automaton: ahocorasick.Automaton, terms: int, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first text's index, each text's number of terms, and (text, term, times) of all matches."""
    for start, data, bounds in blocks(texts):
        # A space after each text keeps neighbours apart.
        folded = np.insert(_FOLDED[data], bounds[1:-1], 32)
        bounds = bounds + np.arange(-1, len(bounds) - 1)
        bounds[0] = 0
        inside = np.concatenate([[False], folded != 32])
        begins = np.concatenate([[0], np.cumsum(inside[1:] & ~inside[:-1])])
        lengths = np.diff(begins[np.minimum(bounds, len(folded))])
        text = f" {folded.tobytes().decode('latin-1')} "
        if terms:
            ends = np.fromiter(automaton.iter(text), np.dtype((np.int64, 2)))
        else:
            ends = np.zeros((0, 2), np.int64)
        # A match ends on the space after its term, which is one further on in the padded text.
        owner = np.searchsorted(bounds[1:], ends[:, 0] - 1)
        pairs, times = np.unique(owner * max(terms, 1) + ends[:, 1], return_counts=True)
        yield start, lengths, pairs // max(terms, 1), pairs % max(terms, 1), times


def _count_terms(texts: DataFrame, terms: _Terms) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents that hold each of ``terms``."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = len(shared.value.names)
        automaton = shared.value.automaton()
        holding = np.zeros(known + 2, np.int64)
        for batch in batches:
            for _, lengths, _, term, _ in _matches(automaton, known, batch.column(0)):
                holding[:known] += np.bincount(term, minlength=known)[:known]
                holding[known] += np.count_nonzero(lengths)
                holding[known + 1] += lengths.sum()
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(holding[at])], names=["term", "n"])

    totals = np.zeros(len(terms.names) + 2, np.int64)
    for term, n in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).toLocalIterator():
        totals[term] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The ``k`` best documents for each text, as (item, rank, id, score) with the text's place in the list as item."""
    terms = _index_items(texts)
    documents, total, holding = _count_terms(docs.select("_text"), terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights))
    items = len(texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = shared.value
        automaton = terms.automaton()
        best = BestRows(items, k)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, lengths, text, term, times in _matches(automaton, len(terms.names), batch.column(1)):
                norm = np.array([10 + 90 * n * documents // total if total else 10 for n in lengths.tolist()], np.int64)
                worth = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[text]))
                step = max(_CELLS // items, 1)
                for low in range(0, len(lengths), step):
                    a, b = np.searchsorted(text, [low, low + step])
                    held = terms.first[term[a:b] + 1] - terms.first[term[a:b]]
                    skipped = np.cumsum(held) - held
                    at = np.arange(held.sum()) + np.repeat(terms.first[term[a:b]] - skipped, held)
                    cells = np.repeat((text[a:b] - low) * items, held) + terms.items[at]
                    # Sums stay below 2**53, so doubles hold them exactly.
                    scores = np.bincount(cells, np.repeat(worth[a:b], held)).astype(np.int64)
                    cell = np.flatnonzero(scores)
                    best.offer(cell % items, scores[cell], ids[start + low + cell // items])
        yield pa.RecordBatch.from_arrays([pa.array(best.group), pa.array(best.id), pa.array(best.score)], names=["item", "id", "score"])

    found = docs.where("_id IS NOT NULL").select("_id", "_text").mapInArrow(score, "item long, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", k: int = 10, block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """The ``k`` documents that match each item best: (item_id, rank, doc_id, score).

    An item's terms count once each. A term is worth more the fewer documents
    hold it, and the more often it occurs in a short text. Equal scores are
    ranked by ascending id, and documents that share no telling term with an
    item are not listed. Document ids are whole numbers. A document without an
    id counts in the statistics but cannot be listed; one with a null or empty
    text has no terms. Items with a null text or without terms have no rows,
    and repeated items have theirs repeatedly.

    Items go through the texts in blocks of about ``block_characters``, which
    bounds the automaton that every task holds, however many items there are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    items = items.select(F.col(item_col).alias("_item"), F.col(item_text_col).cast("string").alias("_text"))
    folder = new_work_folder(spark, "search")
    characters = items.agg(F.sum(F.length("_text"))).first()[0] or 0
    cuts = -(-characters // block_characters) or 1
    paths = []
    for cut in range(cuts):
        # A share of the items by hash, of bounded size.
        block = items.where(F.pmod(F.xxhash64("_item", "_text"), F.lit(cuts)) == cut).collect()
        if block:
            named = spark.createDataFrame([(i, row["_item"]) for i, row in enumerate(block)], f"item long, _item {items.schema['_item'].dataType.simpleString()}")
            found = _search_block(docs, [row["_text"] for row in block], k)
            paths.append(f"{folder}/{cut}")
            found.join(F.broadcast(named), "item").select(
                F.col("_item").alias(item_col), "rank", F.col("id").alias(id_col), "score"
            ).write.parquet(paths[-1])
    if not paths:
        return spark.createDataFrame([], f"`{item_col}` {items.schema['_item'].dataType.simpleString()}, rank int, `{id_col}` long, score long")
    return spark.read.parquet(*paths)


def best_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find those that leak it."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
