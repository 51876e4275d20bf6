"""Approximate word statistics in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str = "word", rsd: float = 0.005, out: str = "n_words_est") -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values (relative std. error ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd=rsd).cast("long").alias(out))


def approx_frequent(
    tokens: DataFrame, support: float = 0.001, error: float = 0.0001, col: str = "word"
) -> DataFrame:
    """Words whose count may reach ``support`` of all tokens, with estimated counts.

    A frequent-items sketch keeps a bounded number of words per task; only
    the sketches are shuffled. Estimates are never below the true count and
    at most ``error * total`` above it, so every word with count >=
    support * total is listed and none below (support - error) * total.
    """
    # The sketch's error is 3.5 over the size of its table, a power of two.
    tracked = 1 << math.ceil(math.log2(3.5 / error))
    most = math.ceil(1 / (support - error)) + 1
    found = tokens.select(F.col(col).alias("word")).agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count("word").alias("total")
    )
    return (
        found.select("total", F.explode("top").alias("word"))
        .where(F.col("word.count") >= support * F.col("total"))
        .select("word.item", F.col("word.count").cast("long").alias("est_cnt"))
        .withColumnRenamed("item", "word")
    )
