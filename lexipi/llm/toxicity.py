"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters of other scripts that look like Latin ones
and digits that stand for letters become those letters, and everything else
that is no letter becomes a space. An Aho-Corasick automaton then finds all
terms of the lexicon and all exception phrases in one pass. Terms inside an
exception phrase do not count. The summed weights for each thousand words
give the score, through a logistic curve fitted to labelled rows.

A term of the lexicon is a whole word, written with a space after it, or a
stem: the beginning of a word, which also finds its inflections and compounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.llm import ftrl
from lexipi.llm.arrays import blocks
from lexipi.llm.sampling import held_out, sample_per_class
from lexipi.session import checkpoint_root, ship_package
from lexipi.tables import read_table

# Letters that look alike, and digits written for letters.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "к": "k", "м": "m", "т": "t",
    "н": "h", "в": "b", "і": "i", "ї": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w", "ɡ": "g",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
}
# Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "clown fish", "class clown", "pond scum", "sore loser",
    "stupid mistake", "the idiot by dostoevsky", "not stupid", "not an idiot", "not worthless",
)
# Shortest and longest stem that is learned.
STEM_LETTERS = (4, 8)
_CODES = 0x20000
_folds: list[np.ndarray] = []


def _fold_table() -> np.ndarray:
    if not _folds:
        table = np.full(_CODES, 32, np.uint32)
        for code in range(_CODES):
            low = chr(code).lower()
            low = LOOK_ALIKES.get(low, low)
            if 0xFF01 <= code <= 0xFF5E:  # full-width forms
                low = LOOK_ALIKES.get(chr(code - 0xFEE0).lower(), chr(code - 0xFEE0).lower())
            if len(low) == 1 and low.isalpha():
                table[code] = ord(low)
        _folds.append(table)
    return _folds[0]


def fold(texts: pa.Array) -> Iterator[str]:
    """Each text folded to letters and spaces, with a space at either end."""
    for _, data, bounds in blocks(texts):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        folded = _fold_table()[np.minimum(points, _CODES - 1)].tobytes().decode("utf-32-le")
        ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds].tolist()
        for a, b in zip(ends[:-1], ends[1:]):
            yield f" {folded[a:b]} "


@dataclass
class ToxicityModel:
    """Term weights, exception phrases and the curve from weight density to probability."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    offset: float = -4.0
    slope: float = 1.0
    _machine: object = field(default=None, repr=False)

    def _automaton(self) -> ahocorasick.Automaton:
        if self._machine is None:
            self._machine = ahocorasick.Automaton()
            for phrase in self.exceptions:
                self._machine.add_word(f" {phrase} ", (len(phrase) + 1, None))
            for term in self.weights:
                self._machine.add_word(f" {term}", (len(term), term))
            self._machine.make_automaton()
        return self._machine

    def found(self, folded: str) -> list[str]:
        """The terms that occur outside exception phrases, each as often as it does."""
        machine = self._automaton()
        if not len(machine):
            return []
        hits, safe = [], []
        for end, (size, term) in machine.iter(folded):
            (safe if term is None else hits).append((end - size, end, term))
        return [t for a, b, t in hits if not any(s <= a and b <= e for s, e, _ in safe)]

    def density(self, folded: str) -> float:
        """Summed weights of the terms found for each thousand words."""
        hits = self.found(folded)
        return 1000 * sum(self.weights[t] for t in hits) / len(folded.split()) if hits else 0.0

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.log1p(density))))


def _terms(folded: str) -> list[str]:
    """The distinct words of a text and the stems that they begin with."""
    found = set()
    for word in set(folded.split()):
        if len(word) > 2:
            found.add(word + " ")
            found.update(word[:k] for k in range(STEM_LETTERS[0], min(STEM_LETTERS[1], len(word) - 1) + 1))
    return sorted(found)


def _evidence(n_toxic: int, n_clean: int) -> Column:
    """Log-likelihood ratio of a term's share of toxic texts (``bad`` of ``bad + good``) being raised."""
    rate = n_toxic / (n_toxic + n_clean)
    both = F.col("bad") + F.col("good")
    clean = F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (both * (1 - rate)))).otherwise(0.0)
    return 2 * (F.col("bad") * F.log(F.col("bad") / (both * rate)) + clean)


def _unrelated(ranked: list[str]) -> list[str]:
    """The terms that neither begin a term ranked before them nor begin with one."""
    kept: set[str] = set()
    begun: set[str] = set()
    for term in ranked:
        starts = {term[:k] for k in range(1, len(term) + 1)}
        if term not in begun and not starts & kept:
            kept.add(term)
            begun |= starts
    return [t for t in ranked if t in kept]


def _fit_curve(density: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve over log1p(density), by damped Newton steps."""
    x = np.stack([np.ones(len(density)), np.log1p(density)], axis=1)
    w, ridge = np.zeros(2), np.diag([0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - toxic) + ridge @ w)
        w -= np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_class: int = 4000,
    candidates: int = 2000,
    least_evidence: float = 10.8,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> ToxicityModel:
    """Learn term weights from at most ``rows_per_class`` labelled texts of each class.

    The ``candidates`` words and stems with the most evidence (log-likelihood
    ratio, at least ``least_evidence``) enter a logistic regression whose
    penalty drops those that only accompany others; what is left with a
    positive weight forms the lexicon. Rows without a label or text take no part. With no toxic or
    no clean row the lexicon is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    chosen = sample_per_class(labels, id_col, label_col, rows_per_class).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")
    ).distinct()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                terms = pa.array([_terms(t) for t in fold(part.column(1))], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part.column(0), terms], names=["toxic", "terms"])

    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).where("_text IS NOT NULL")
    # The chosen ids are at most 2 * rows_per_class. Copies of a text count once.
    sample = source.join(F.broadcast(chosen), "_id").select(F.col("_toxic").alias("toxic"), F.col("_text").alias("text")).distinct().checkpoint()
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return ToxicityModel({}, exceptions)
    ranked = (
        sample.mapInArrow(split, "toxic int, terms array<string>")
        .select("toxic", F.explode("terms").alias("term")).groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where(f"bad >= 2 AND bad * {totals[0]} > good * {totals[1]}")
        .select("term", _evidence(totals[1], totals[0]).alias("evidence"))
        .where(F.col("evidence") >= least_evidence)
        .orderBy(F.desc("evidence"), F.length("term").desc(), "term").limit(candidates).collect()
    )
    terms = _unrelated([r["term"] for r in ranked])
    counter = ToxicityModel(dict.fromkeys(terms, 1.0), exceptions)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counter.found(text) for text in fold(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["toxic", "terms"])

    index = {t: i for i, t in enumerate(terms)}
    rows = []
    for toxic, found in sorted(sample.mapInArrow(occurrences, "toxic int, terms array<string>").collect()):
        at, n = np.unique([index[t] for t in found] + [len(terms)], return_counts=True)
        rows.append((at, np.log1p(n), toxic))
    fitted = ftrl.fit(rows, len(terms) + 1, 2, l1=2.0, l2=0.01)
    strength = fitted[:, 1] - fitted[:, 0]
    model = ToxicityModel({t: float(strength[i]) for t, i in index.items() if strength[i] > 0.1}, exceptions)

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.density(t) for t in fold(batch.column(1))], pa.float64())], names=["toxic", "density"]
            )

    seen = sample.mapInArrow(densities, "toxic int, density double").toPandas().sort_values(["toxic", "density"])
    model.offset, model.slope = _fit_curve(seen.density.to_numpy(), seen.toxic.to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score) per document, 0 to 1; a null or empty text scores as one without a hit."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            density = np.array([model.density(t) for t in fold(batch.column(1))], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(density))], names=[id_col, "score"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
