"""Spellings, phrases, distinct words of periods, and error bars, against brute force."""

from __future__ import annotations

import math
import os
import random
import re
from collections import defaultdict

from conftest import duck, tables_dir
from lexipi.functions.tokens import TOKEN_PATTERN
from lexipi.plans.vocabulary import rolling_distinct_words_job, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_words_one_edit_apart(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé😀") for _ in range(rng.randint(3, 6))) for _ in range(250)} | {"aaaa", "aaaaa", "Word", "word", "word,", "x" * 30_000}
    counts = {w: rng.choice([1, 9, 10, 30]) for w in sorted(words)}
    want = set()
    for a, n in counts.items():
        for b, m in counts.items():
            if n >= 10 and min(len(a), len(b)) >= 4 and (-n, a) < (-m, b) and one_edit(a, b):
                want.add((a, b, n, m))
    got = [tuple(r) for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, cnt long")).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_spelling_keys_are_not_broadcast(spark, scratch):
    spark.range(20_000).selectExpr("concat('word', id) AS word", "id AS cnt").write.parquet(f"{scratch}/counts")
    found = spelling_variants(spark.read.parquet(f"{scratch}/counts"))
    assert found.count() > 0
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def phrases_by_hand(lines: dict[int, str], least: int) -> set[tuple[str, int, int]]:
    holding: dict[tuple, set] = defaultdict(set)
    for i, line in lines.items():
        words = re.findall(TOKEN_PATTERN, line)
        for a in range(len(words)):
            for b in range(a + 2, len(words) + 1):
                holding[tuple(words[a:b])].add(i)
    count = {p: len(s) for p, s in holding.items() if len(s) >= least}
    covered = {(part, n) for p, n in count.items() for part in (p[1:], p[:-1])}
    return {(" ".join(p), len(p), n) for p, n in count.items() if (p, n) not in covered}


def test_distinct_words_of_periods_within_five_percent(spark):
    folder = tables_dir("sf0.001")
    want = duck(folder).execute(r"""
        WITH w AS (SELECT DISTINCT written_ts::DATE AS day, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines),
        d AS (SELECT DISTINCT written_ts::DATE AS day FROM text_lines)
        SELECT d.day, count(DISTINCT word) FILTER (w.day > d.day - 7), count(DISTINCT word)
        FROM d LEFT JOIN w ON w.day BETWEEN d.day - 27 AND d.day GROUP BY d.day
    """).fetchall()
    got = {r[0]: r[1:] for r in rolling_distinct_words_job(spark, folder).collect()}
    assert len(got) == len(want)
    for day, *exact in want:
        assert all(abs(g - e) <= 0.05 * e for g, e in zip(got[day], exact)), day
