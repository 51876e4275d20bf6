"""Tokens, stop words and word counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexipi.functions.tokens import parse_stop_config, split_stop_config, token_array

StopWords = str | Sequence[str | None] | DataFrame | None


def tokenize(df: DataFrame, text: str = "line", word: str = "word", keep: Sequence[str] | None = None) -> DataFrame:
    """One row per token occurrence of ``text``, carrying the ``keep`` columns.

    Empty, blank and null text give no rows; a token is never empty.
    """
    cols = list(keep) if keep is not None else [c for c in df.columns if c != text]
    return df.select(*cols, F.explode(token_array(F.col(text))).alias(word))


def stop_words_of_config(stop_lists: DataFrame, list_name: str, raw: str = "raw_value") -> DataFrame:
    """Stop words of one named configuration string, as a ``word`` column."""
    return (
        stop_lists.where(F.col("list_name") == F.lit(list_name))
        .select(F.explode(split_stop_config(F.col(raw))).alias("word"))
        .distinct()
    )


def stop_words_of_array(stop_lists: DataFrame, list_name: str, words: str = "words") -> DataFrame:
    """Stop words of one named list given as an array, nulls and empties ignored."""
    return (
        stop_lists.where(F.col("list_name") == F.lit(list_name))
        .select(F.explode(F.col(words)).alias("word"))
        .where(F.col("word").isNotNull() & (F.col("word") != F.lit("")))
        .distinct()
    )


def _literal_stop_list(stop_words: str | Iterable[str | None]) -> list[str]:
    if isinstance(stop_words, str):
        return parse_stop_config(stop_words)
    return list(dict.fromkeys(w for w in stop_words if w))


def drop_stopwords(df: DataFrame, stop_words: StopWords, word: str = "word") -> DataFrame:
    """Drop rows whose ``word`` equals a stop word exactly (case-sensitive).

    ``stop_words`` may be a configuration string (split at commas and the
    token separators), a list (nulls and empty strings ignored) or a
    DataFrame with a ``word`` column, which is anti-joined.
    """
    if stop_words is None:
        return df
    if isinstance(stop_words, DataFrame):
        stop = stop_words.select(F.col("word").alias(word))
        return df.join(stop, on=word, how="left_anti").select(*df.columns)
    words = _literal_stop_list(stop_words)
    if not words:
        return df
    return df.where(~F.col(word).isin(words))


def count_words(tokens: DataFrame, word: str = "word", by: Sequence[str] = (), count: str = "cnt") -> DataFrame:
    """Occurrences per (by..., word) of a token table, as BIGINT."""
    return tokens.groupBy(*by, word).agg(F.count(F.lit(1)).alias(count))


def word_count(
    df: DataFrame,
    text: str = "line",
    stop_words: StopWords = None,
    by: Sequence[str] = (),
    word: str = "word",
    count: str = "cnt",
) -> DataFrame:
    """Tokenize ``text`` and count each distinct word, optionally per ``by`` group.

    The aggregate is partial then final, so a frequent word is combined in
    every task before the shuffle and never gathers in one place. A stop list
    given as a DataFrame is taken from the counts, so each of its words is
    joined once and not once per occurrence.
    """
    tokens = tokenize(df, text=text, word=word, keep=list(by))
    if isinstance(stop_words, DataFrame):
        return drop_stopwords(count_words(tokens, word=word, by=by, count=count), stop_words, word=word)
    return count_words(drop_stopwords(tokens, stop_words, word=word), word=word, by=by, count=count)


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str = "cnt", out: str | None = None) -> DataFrame:
    """Merge counted rows by key, adding values as exact 64-bit integers."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(out or value))


def with_stop_flag(df: DataFrame, stop_words: DataFrame, word: str = "word", flag: str = "is_stop") -> DataFrame:
    """Add a boolean ``flag``: the row's word is in ``stop_words``."""
    stop = (
        stop_words.select(F.col("word").alias(word))
        .where(F.col(word).isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    joined = df.join(stop, on=word, how="left").select(*df.columns, flag)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
