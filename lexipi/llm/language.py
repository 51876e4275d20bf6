"""Language identification from character n-grams.

Texts are lower-cased, everything but letters becomes a space, and runs of
one to three characters are hashed into a fixed number of features. Document
frequencies come from all training texts; the weights come from a bounded
sample of them, by logistic regression with an elastic-net penalty. A
temperature, chosen on sample rows that the fit did not see, turns scores
into probabilities that can be trusted as such.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.llm import ftrl
from lexipi.llm.arrays import blocks
from lexipi.llm.sampling import held_out, sample_per_class
from lexipi.session import ship_package
from lexipi.tables import read_table

FEATURE_BITS = 17
LENGTHS = (1, 2, 3)
UNDETERMINED = "und"
_TABLE_CODES = 0x32000  # beyond are only rare ideographs, flags and private characters
_lower: list[np.ndarray] = []


def _fold(code: int) -> int:
    """A code point's lower-case letter, or a space if it is no letter."""
    char = chr(code)
    low = char.lower() if char.isalpha() else " "
    return ord(low) if len(low) == 1 else code


def _lower_table() -> np.ndarray:
    if not _lower:
        _lower.append(np.array([_fold(code) for code in range(_TABLE_CODES)], np.uint32))
    return _lower[0]


def _letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The folded code points of a block of texts, and each text's bounds in them."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    folded = _lower_table()[np.minimum(points, _TABLE_CODES - 1)]
    beyond = np.flatnonzero(points >= _TABLE_CODES)
    if len(beyond):
        codes, at = np.unique(points[beyond], return_inverse=True)
        folded[beyond] = np.array([_fold(code) for code in codes.tolist()], np.uint32)[at]
    return folded, ends


def _features(letters: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The hashed feature of the n-gram that starts at each character."""
    count = max(len(letters) - n + 1, 0)
    h = np.full(count, n, np.uint32)
    for k in range(n):
        h = (h ^ letters[k : k + count]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    return (h * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)


def _counts(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's features and how often each occurs."""
    tally = np.zeros(1 << bits, np.int32)
    for _, data, bounds in blocks(texts):
        letters, ends = _letters(data, bounds)
        grams = [_features(letters, n, bits) for n in LENGTHS]
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            own = np.concatenate([g[a : max(b - n + 1, a)] for n, g in zip(LENGTHS, grams)])
            if len(own) < len(tally) // 64:
                yield np.unique(own, return_counts=True)
            else:
                tally[:] = np.bincount(own, minlength=len(tally))
                at = np.flatnonzero(tally)
                yield at, tally[at].copy()


@dataclass
class LanguageModel:
    """Class names and one weight per feature and class, inverse document frequencies and temperature included."""

    languages: list[str]
    weights: np.ndarray
    bits: int

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without a letter."""
        names: list[str] = []
        shares: list[np.ndarray] = []
        for _, data, bounds in blocks(texts, 1 << 20):
            letters, ends = _letters(data, bounds)
            scores = np.zeros((len(ends) - 1, len(self.languages)))
            total = np.zeros(len(ends) - 1)
            for n in LENGTHS:
                grams = _features(letters, n, self.bits)
                last = np.maximum(ends[1:] - n + 1, ends[:-1])
                total += last - ends[:-1]
                for c in range(len(self.languages)):
                    sums = np.concatenate([[0.0], np.cumsum(self.weights[c][grams], dtype=np.float64)])
                    scores[:, c] += sums[np.minimum(last, len(grams))] - sums[np.minimum(ends[:-1], len(grams))]
            found = np.concatenate([[0], np.cumsum(letters != 32)])
            known = (found[ends[1:]] > found[ends[:-1]]) & (len(self.languages) > 0)
            if len(self.languages):
                chance = ftrl.softmax(scores / np.maximum(total, 1)[:, None])
                best = chance.argmax(axis=1)
                names += [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                shares.append(np.where(known, chance.max(axis=1), 0.0))
            else:
                names += [UNDETERMINED] * len(known)
                shares.append(np.zeros(len(known)))
        return names, np.concatenate(shares) if shares else np.zeros(0)


def _document_frequencies(texts: DataFrame, bits: int) -> tuple[int, np.ndarray]:
    """The number of texts, and in how many each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(1 << bits, np.int64), 0
        seen = np.zeros(1 << bits, bool)
        for batch in batches:
            rows += batch.num_rows
            for _, data, bounds in blocks(batch.column(0)):
                letters, ends = _letters(data, bounds)
                grams = [_features(letters, n, bits) for n in LENGTHS]
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    for n, g in zip(LENGTHS, grams):
                        seen[g[a : max(b - n + 1, a)]] = True
                    at = np.flatnonzero(seen)
                    total[at] += 1
                    seen[at] = False
        if rows:
            parts = total.reshape(64, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(64), pa.int32()), pa.array([rows] * 64, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["part", "rows", "counts"],
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for part, rows, counts in zip(*(c.to_pylist() for c in batch.columns)):
                before = total.get(part, (0, 0))
                total[part] = before[0] + rows, before[1] + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([r for r, _ in total.values()], pa.int64()),
             pa.array([c.tobytes() for _, c in total.values()], pa.binary())],
            names=["part", "rows", "counts"],
        )

    kind = "part int, rows long, counts binary"
    table, rows = np.zeros((64, (1 << bits) // 64), np.int64), 0
    for part, rows, counts in texts.mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).collect():
        table[part] = np.frombuffer(counts, np.int64)
    return rows, table.ravel()


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 1500,
    bits: int = FEATURE_BITS,
) -> LanguageModel:
    """Fit a model to the texts of ``docs`` that have a language.

    Document frequencies cover every such text. The weights are fitted to at
    most ``rows_per_language`` texts of each language, chosen by hash of the
    id, a fifth of which only set the temperature. Without any labelled text
    the model knows no language and answers ``und``.
    """
    ship_package(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"), F.col(lang_col).alias("_lang"))
    named = named.where("_text IS NOT NULL AND _lang IS NOT NULL")
    rows, frequency = _document_frequencies(named.select("_text"), bits)
    inverse = np.log((1 + rows) / (1 + frequency)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_counts(batch.column(0), bits))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([at.astype(np.int32).tobytes() for at, _ in found], pa.binary()),
                 pa.array([n.astype(np.int32).tobytes() for _, n in found], pa.binary())],
                names=["lang", "at", "n"],
            )

    chosen = sample_per_class(named, "_id", "_lang", rows_per_language)
    # At most that many ids for each language, so they are sent to the texts and not the texts to them.
    sample = named.join(F.broadcast(chosen.select("_id").distinct()), "_id", "left_semi").select("_text", "_lang")
    got = sample.mapInArrow(features, "lang string, at binary, n binary").collect()
    got.sort(key=lambda r: (r["lang"], bytes(r["at"]), bytes(r["n"])))
    languages = sorted({r["lang"] for r in got})
    examples = []
    for r in got:
        at, n = np.frombuffer(r["at"], np.int32), np.frombuffer(r["n"], np.int32)
        if len(at):
            examples.append((at, _SCALE * n / n.sum() * inverse[at], languages.index(r["lang"])))
    fitted = [e for i, e in enumerate(examples) if i % 5 or len(examples) < 50]
    judged = [e for i, e in enumerate(examples) if i % 5 == 0]
    weights = ftrl.fit(fitted, 1 << bits, max(len(languages), 1))
    scores = np.array([values @ weights[at] for at, values, _ in judged]).reshape(len(judged), weights.shape[1])
    heat = ftrl.temperature(scores, np.array([label for *_, label in judged], int))
    return LanguageModel(languages, (_SCALE * inverse[:, None] * weights / heat).T.astype(np.float32), bits)


# Relative frequencies are small numbers; this brings them near one.
_SCALE = 10.0


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                      names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the predicted language and its probability, called ``names``, to the ``keep`` columns of every row.

    A text that is null or has no letter gets ``und`` and 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found, shares = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(shares, pa.float64())], names=["lang", "score"])

    # Called nondeterministic so that a filter on the result does not run it a second time.
    guess = F.arrow_udf(predict, "lang string, score double").asNondeterministic()
    found = docs.select(F.struct(*keep).alias("kept"), guess(F.col(text_col).cast("string")).alias("found"))
    return found.select("kept.*", F.col("found.lang").alias(names[0]), F.col("found.score").alias(names[1]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from a model fitted to three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
