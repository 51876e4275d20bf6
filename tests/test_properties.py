"""Property tests: counts against a direct Python model, expansion against closed forms."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lexipi.operators.text import sum_by_key, word_count

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Separators, near-separators (vertical tab, no-break space) and ordinary characters.
ALPHABET = st.sampled_from([" ", "\t", "\n", "\r", "\f", "\x0b", "\u00a0", "a", "b", ",", "é", "～", "😀"])
LINES = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), max_size=12)


def model_counts(lines):
    tokens = [t for line in lines if line is not None for t in re.split(r"[ \t\n\r\f]+", line) if t]
    return Counter(tokens)


@SETTINGS
@given(lines=LINES, parts=st.integers(1, 4))
def test_word_count_matches_model(spark, lines, parts):
    df = spark.createDataFrame([(line,) for line in lines], "line string").repartition(parts)
    got = {r.word: r.cnt for r in word_count(df).collect()}
    assert got == dict(model_counts(lines))


@SETTINGS
@given(lines=LINES, split=st.integers(0, 12))
def test_merged_partial_counts_equal_a_direct_count(spark, lines, split):
    first = spark.createDataFrame([(line,) for line in lines[:split]], "line string")
    second = spark.createDataFrame([(line,) for line in lines[split:]], "line string")
    merged = sum_by_key(word_count(first).unionByName(word_count(second)), ["word"], "cnt")
    assert {r.word: r.cnt for r in merged.collect()} == dict(model_counts(lines))
