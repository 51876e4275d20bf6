"""Repetition coverage: how much of a text lies inside text it has said before.

Every window of n words gets a rolling hash; windows of one text with equal
hashes are repeats, and the characters of all words that such windows cover
are counted once. Long verbatim repeats show at every length, chance repeats
of short phrases only at the shortest, so longer windows get lower limits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.llm.arrays import blocks, words, windows
from lexipi.session import ship_package
from lexipi.tables import read_table

# Largest share of characters allowed inside repeated windows, by words in a window.
WINDOW_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive positions of ``first``."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def _measure_block(data: np.ndarray, bounds: np.ndarray, lengths: list[int]) -> dict[str, np.ndarray]:
    found = words(data, bounds)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    size = chars[found.end] - chars[found.start]
    n_words = np.diff(found.first)
    out = {"n_words": n_words, "word_chars": _per_text(size, found.first)}
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    out["n_symbols"] = symbols[bounds[1:]] - symbols[bounds[:-1]]

    n_lines = np.zeros(len(bounds) - 1, np.int64)
    line_chars = np.zeros(len(bounds) - 1, np.int64)
    raw = data.tobytes()
    for i in np.flatnonzero(n_words):
        seen = set()
        for line in raw[bounds[i] : bounds[i + 1]].split(b"\n"):
            if line in seen:
                n_lines[i] += 1
                line_chars[i] += sum(len(w.decode("utf-8", "replace")) for w in line.split())
            elif line and not line.isspace():
                seen.add(line)
    out |= {"n_dup_lines": n_lines, "dup_line_chars": line_chars}

    starts = None
    for n in sorted(lengths):
        hashes = windows(found.hash, n)
        # A repeated long window begins with a repeated shorter one.
        at = np.arange(len(hashes)) if starts is None else starts[starts < len(hashes)]
        at = at[found.text[at] == found.text[at + n - 1]] if len(at) else at
        keys = hashes[at] + found.text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        starts = at[_repeated(keys)]
        begins = np.zeros(len(found.hash) + n, np.int64)
        begins[starts + n] = 1
        running = np.cumsum(begins)
        covered = running[n:] > running[:-n] if len(found.hash) else np.zeros(0, bool)
        # covered[j]: a repeated window starts within the n words that end at j
        out[f"dup_words_{n}"] = _per_text(covered, found.first)
        out[f"dup_chars_{n}"] = _per_text(size * covered, found.first)
    return out


def measure(texts: pa.Array, lengths: list[int]) -> dict[str, np.ndarray]:
    """Repetition counts of each text of a column, as arrays in its order."""
    parts = [_measure_block(data, bounds, lengths) for _, data, bounds in blocks(texts)]
    if not parts:
        parts = [_measure_block(np.zeros(0, np.uint8), np.zeros(1, np.int64), lengths)]
    return {name: np.concatenate([p[name] for p in parts]).astype(np.int64) for name in parts[0]}


def repetition_coverage(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    limits: Mapping[int, float] = WINDOW_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """One row per document with its repetition counts and ``repetitive``.

    ``dup_words_<n>`` and ``dup_chars_<n>`` count the words and characters
    inside ``n``-word windows that occur twice or more in the text, the first
    occurrence included. ``n_dup_lines`` counts lines equal to an earlier
    line, lines without a word left out, and ``dup_line_chars`` the characters
    of their words. ``repetitive`` is true when a share of ``word_chars`` is
    above its limit. A null or empty text has zero counts and is not
    repetitive. Repeated rows and null ids give one row each.
    """
    ship_package(docs.sparkSession)
    lengths = sorted(limits)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars"]
    names += [f"dup_{what}_{n}" for n in lengths for what in ("words", "chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = measure(batch.column(1), lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(counts[name]) for name in names)], names=[id_col, *names]
            )

    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = source.schema[id_col].dataType.simpleString()
    counted = source.mapInArrow(run, f"`{id_col}` {kind}, " + ", ".join(f"{n} long" for n in names))
    over = F.col("dup_line_chars") > line_limit * F.col("word_chars")
    for n, limit in limits.items():
        over = over | (F.col(f"dup_chars_{n}") > limit * F.col("word_chars"))
    return counted.withColumn("repetitive", over)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether to keep it.

    ``base_failed`` marks texts under ten words or with more than a fifth of
    their words in repeated five-word windows; ``kept`` also needs the
    repetition limits to hold.
    """
    counted = repetition_coverage(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("dup_words_5") > 20 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.col("dup_words_5").alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & ~F.col("repetitive")).alias("kept"),
        *[f"dup_chars_{n}" for n in WINDOW_LIMITS if n != 5],
    )
