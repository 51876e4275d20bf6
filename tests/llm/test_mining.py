"""Search, line removal and hard negatives against brute force on made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexipi.llm.lines import LineRuns, drop_repeated_lines, line_hashes
from lexipi.llm.negatives import mine_hard_negatives
from lexipi.llm.search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BLANKS = " \t\n\v\f\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé字1") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    texts: list[str | None] = [
        "\n".join(" ".join(rng.choices(words, k=rng.choice([1, 3, 9]))) for _ in range(rng.randint(1, 8))) for _ in range(50)
    ]
    texts += ["Home | About\n" + t for t in texts[:12]] + ["x\n HOME | about\t\nx"] + texts[:2] + [None, "", "\n", "...", "İ É", "a-b_c\x00d"]
    return texts + ["word " * 200_000 + "end"]


def dropped_by_hand(texts: list[str | None], min_docs: int) -> list[tuple[str, int, int]]:
    def key(line: str) -> str:
        return lower(line.strip(BLANKS))

    docs = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    kept = [[x for x in (t or "").split("\n") if docs[key(x)] < min_docs] for t in texts]
    return [("\n".join(k), (t or "").count("\n") + 1, (t or "").count("\n") + 1 - len(k)) for t, k in zip(texts, kept)]


@pytest.mark.parametrize("batches", [1, 5])
def test_lines_of_many_documents_go(spark, batches):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 7 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, line long")
    got = drop_repeated_lines(docs, keep=("line",), min_docs=3, batches=batches).collect()
    want = dropped_by_hand(texts, 3)
    assert sorted((r.line, r.kept_text, r.n_lines, r.n_dropped) for r in got) == [(i, *w) for i, w in enumerate(want)]
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_one_text_of_very_many_lines(spark):
    text = "\n".join(f"{i % 70_000}" for i in range(140_000))
    docs = spark.createDataFrame([(1, text), (2, "5\n6\nown")], "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in drop_repeated_lines(docs, min_docs=2).collect()}
    assert got[1][:2] == (140_000, 4) and got[2] == (3, 2, "own")


def test_runs_are_merged_and_settled_lines_not_counted_again(spark):
    runs = LineRuns(spark, min_docs=3)
    for _ in range(4):
        texts = spark.createDataFrame([("a\nb",), ("a\nb\nb",), ("a",)], "text string")
        runs.add(texts.select(line_hashes(F.col("text")).alias("lines")))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    # a is settled by the first batch, b once two runs have been merged.
    assert sorted(r.docs for r in runs.repeated().collect()) == [3, 4]


def found_by_hand(texts, items, k):
    counts = {i: Counter(TERM.findall(lower(t or ""))) for i, t in texts}
    holding = Counter(term for c in counts.values() for term in c)
    n_docs, total = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    for item, text in items:
        scores = {}
        for i, c in counts.items():
            norm = 10 + 90 * sum(c.values()) * n_docs // total
            scores[i] = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                for t in set(TERM.findall(lower(text or ""))) if t in c
            )
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


@pytest.mark.parametrize("block", [1 << 22, 40])
def test_best_documents_for_each_item(spark, block):
    texts = list(enumerate(made_up_texts()))
    items = [(0, texts[0][1]), (1, texts[3][1]), (2, "Home"), (3, "about É home"), (4, None), (5, "..."), (6, "unseen")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, item_id string").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = search_documents(docs, asked, k=4, block_characters=block)
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in got.collect()) == sorted(found_by_hand(texts, items, 4))
    assert search_documents(docs.limit(0), asked).count() == 0
    assert search_documents(docs, asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


@pytest.mark.parametrize("anchors_per_scan", [4096, 3])
def test_hard_negatives(spark, anchors_per_scan):
    rng = random.Random(8)
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0.25, 0.5, 0.9]) for _ in range(3)]) for i in range(300)]
    rows += [(300 + i, 0, [0.5, 0.5, 0.5]) for i in range(40)]
    odd = [(400, None, [1.0, 1.0, 1.0]), (401, 1, None), (402, 1, [1.0, None, 1.0]), (403, 1, [1.0, float("nan"), 1.0]), (404, 2, [float("inf")] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").repartition(4)
    want = []
    whole = {i: [math.floor(256 * x) for x in v] for i, _, v in rows}
    for anchor, label, _ in rows:
        if anchor % 20:
            continue
        score = {i: sum(a * b for a, b in zip(whole[anchor], whole[i])) for i in whole}
        ranked = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for positive in [r[0] for r in ranked if r[1] == label and r[0] != anchor][:5]:
            near = [r[0] for r in ranked if r[1] != label and 80 * score[positive] <= 100 * score[r[0]] <= 100 * score[positive]]
            want += [(anchor, positive, rank, n, score[positive], score[n]) for rank, n in enumerate(near[:5], 1)]
    got = mine_hard_negatives(table, F.col("vec_id") % 20 == 0, anchors_per_scan=anchors_per_scan)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).columns == got.columns


def test_hard_negatives_of_vectors_of_unequal_length(spark):
    table = spark.createDataFrame([(0, 0, [1.0, 1.0]), (1, 0, [1.0, 1.0, 9.0]), (2, 1, [1.0, 0.75]), (3, 1, [])], "vec_id long, label int, embedding array<double>")
    got = mine_hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r.negative_id) for r in got] == [(1, 2)]
