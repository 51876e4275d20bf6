"""Tokens, stop words, counts, ordering and top words on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexipi.functions.tokens import parse_stop_config
from lexipi.operators.ranking import most_frequent, rank_all, sort_by_key, top_k_per_group
from lexipi.operators.text import drop_stopwords, sum_by_key, tokenize, word_count
from lexipi.plans.words import file_parts

LOREM = ["Lorem ipsum dolor sit amet,", "  sit\tamet  sit ", "", "lorem Lorem dolor, amet\famet", None]
LOREM_COUNTS = {"Lorem": 2, "amet": 3, "amet,": 1, "dolor": 1, "dolor,": 1, "ipsum": 1, "lorem": 1, "sit": 3}


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, line string")


def test_lorem_counts(spark):
    counts = dict(word_count(lines(spark, LOREM)).collect())
    assert counts == LOREM_COUNTS
    assert sum(counts.values()) == 13


def test_top_word_wins_tie_by_smallest_word(spark):
    top = most_frequent(word_count(lines(spark, LOREM))).collect()
    assert [(r.word, r.cnt) for r in top] == [("amet", 3)]


@pytest.mark.parametrize(
    "text,n",
    [("  a  b ", 2), ("a\tb\fc\rd\ne", 5), ("a\u000bb", 1), ("a b", 1), ("a　b", 1), ("", 0), (None, 0)],
)
def test_separators(spark, text, n):
    assert tokenize(lines(spark, [text]), keep=[]).count() == n


def test_tokens_never_empty_or_hold_separators(spark):
    rows = tokenize(lines(spark, LOREM + ["\t\f\r\n ", " x "]), keep=[]).collect()
    assert all(r.word and not any(c in r.word for c in " \t\n\r\f") for r in rows)


def test_code_point_order(spark):
    df = spark.createDataFrame([(w, 1) for w in ["a", "Z", "é", "😀", "～", "B"]], "word string, cnt long")
    assert [r.word for r in sort_by_key(df).collect()] == ["B", "Z", "a", "é", "～", "😀"]


def test_stop_words_as_string_list_and_frame(spark):
    df = lines(spark, LOREM)
    as_string = dict(word_count(df, stop_words="Lorem,ipsum,dolor").collect())
    as_list = dict(word_count(df, stop_words=["Lorem", None, "ipsum", "dolor", ""]).collect())
    frame = spark.createDataFrame([("Lorem",), ("ipsum",), (None,), ("dolor",)], "word string")
    as_frame = dict(word_count(df, stop_words=frame).collect())
    assert as_string == as_list == as_frame
    assert sum(as_string.values()) == 9
    assert "lorem" in as_string and "dolor," in as_string


def test_empty_stop_list_removes_nothing(spark):
    df = lines(spark, LOREM)
    assert dict(word_count(df, stop_words=[]).collect()) == LOREM_COUNTS
    empty = spark.createDataFrame([], "word string")
    assert dict(word_count(df, stop_words=empty).collect()) == LOREM_COUNTS


def test_stop_filter_keeps_columns_and_is_exact(spark):
    tokens = tokenize(lines(spark, ["the The THE the, the. café café"]), keep=["line_id"])
    kept = drop_stopwords(tokens, spark.createDataFrame([("the",), ("café",)], "word string"))
    assert kept.columns == ["line_id", "word"]
    assert sorted(r.word for r in kept.collect()) == sorted(["The", "THE", "the,", "the.", "café"])


def test_parse_stop_config():
    assert parse_stop_config("the,of,and") == ["the", "of", "and"]
    assert parse_stop_config(" the of  and ") == ["the", "of", "and"]
    assert parse_stop_config(" the ,of\tand, ,a ") == ["the", "of", "and", "a"]
    assert parse_stop_config("") == [] and parse_stop_config(None) == []


def test_merging_counts(spark):
    df = spark.createDataFrame([("w", 1), ("w", 2), ("w", 4), ("w", 1), ("big", 2147483647), ("big", 1)], "word string, cnt long")
    assert dict(sum_by_key(df, ["word"]).collect()) == {"w": 8, "big": 2147483648}
    empty = spark.createDataFrame([], "word string, cnt long")
    assert sum_by_key(empty, ["word"]).count() == 0
    assert most_frequent(empty).count() == 0


def test_counts_do_not_depend_on_partitioning(spark):
    df = lines(spark, LOREM * 7)
    one = dict(word_count(df.repartition(1)).collect())
    many = dict(word_count(df.repartition(5)).collect())
    assert one == many


def _brute_rank(rows):
    return {w: i + 1 for i, (w, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}


def test_rank_all_matches_brute_force(spark):
    rows = [(f"w{i % 37}-{i}", (i * 7919) % 13) for i in range(500)] + [("é", 5), ("B", 5), ("a", 5)]
    df = spark.createDataFrame(rows, "word string, cnt long")
    got = {r.word: r.rnk for r in rank_all(df, partitions=6).collect()}
    assert got == _brute_rank(rows)


def test_top_k_per_group(spark):
    rows = [("s", f"w{i}", i % 4) for i in range(40)] + [(None, "x", 1), (None, "a", 1), ("t", "only", 9)]
    df = spark.createDataFrame(rows, "source string, word string, cnt long")
    got = {(r.source, r.rnk): (r.word, r.cnt) for r in top_k_per_group(df, ["source"], 3).collect()}
    assert got[("t", 1)] == ("only", 9) and ("t", 2) not in got
    assert got[(None, 1)] == ("a", 1) and got[(None, 2)] == ("x", 1)
    want = sorted([(w, c) for s, w, c in rows if s == "s"], key=lambda r: (-r[1], r[0]))[:3]
    assert [got[("s", k)] for k in (1, 2, 3)] == want


def test_most_frequent_per_group(spark):
    df = spark.createDataFrame([("f", "b", 2), ("f", "a", 2), ("g", "z", 1)], "file string, word string, cnt long")
    got = {r.file: (r.word, r.cnt) for r in most_frequent(df, by=["file"]).collect()}
    assert got == {"f": ("a", 2), "g": ("z", 1)}


def test_word_count_plan_has_one_shuffle_and_no_python(spark):
    plan = word_count(lines(spark, LOREM))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "BatchEval" not in plan


def test_most_frequent_plan_has_no_sort(spark):
    plan = most_frequent(word_count(lines(spark, LOREM)))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan and "TakeOrdered" not in plan


def test_null_words_are_counted_nowhere(spark):
    df = lines(spark, [None, None])
    assert word_count(df).count() == 0
    assert word_count(df).where(F.col("word").isNull()).count() == 0


def test_lines_counted_by_file_come_in_parts_of_bounded_size(spark):
    # One partition, as of a table stored as one large row group; one file holds half of the text.
    rows = [("large" if i % 2 else f"small-{i % 97}", (i // 2) * 2_000, f"{i:07d}" + "x" * 1_993) for i in range(16_000)]
    lines = spark.createDataFrame(rows, "file_path string, byte_offset long, line string").coalesce(1)
    parts = file_parts(lines, part_bytes=1 << 20)
    sizes = [n for (n,) in parts.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("line"))).select("sum(octet_length(line))").collect()]
    assert len(sizes) > 8 and max(sizes) < 8 << 20 and sum(sizes) == 32_000_000
    assert sorted(map(tuple, parts.collect())) == sorted((f, line) for f, _, line in rows)
