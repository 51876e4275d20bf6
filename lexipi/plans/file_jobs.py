"""Jobs that read and write files: word counts as ``word<TAB>cnt`` text folders.

Output folders must not exist beforehand; every job writes to a new folder
and reads its result back, so the returned rows are what a downstream
reader of the folder sees.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexipi.operators.ranking import most_frequent
from lexipi.operators.text import StopWords, stop_words_of_config, sum_by_key, word_count
from lexipi.plans.words import DEFAULT_STOP_LIST, word_counts
from lexipi.session import new_work_folder
from lexipi.sources.text_files import read_counts, read_lines, write_kv_text
from lexipi.tables import read_table


log = logging.getLogger(__name__)


@dataclass
class WordCountResult:
    """Where the counts went, the counts as read back, and the top word."""

    output: str
    counts: DataFrame
    top_word: str | None
    top_count: int | None


def run_word_count_job(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    stop_words: StopWords = None,
    single_file: bool = False,
) -> WordCountResult:
    """Count every token of the text files under ``inputs``; write sorted word<TAB>cnt lines.

    Fails before any work if ``output`` exists. The most frequent word
    (smallest on a tie) is taken from the written counts, logged and returned.
    """
    counts = word_count(read_lines(spark, inputs), text="line", stop_words=stop_words)
    write_kv_text(counts, output, key="word", value="cnt", single_file=single_file, sort=True)
    written = read_counts(spark, output)
    top = most_frequent(written).collect()
    if top:
        log.info("most frequent word of %s: %s (%d times)", output, top[0]["word"], top[0]["cnt"])
    return WordCountResult(
        output=output,
        counts=written,
        top_word=top[0]["word"] if top else None,
        top_count=top[0]["cnt"] if top else None,
    )


def kv_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of ``text_lines`` written as sorted word<TAB>cnt lines and read back."""
    out = new_work_folder(spark, "word-counts")
    write_kv_text(word_counts(spark, tables_dir), out, key="word", value="cnt", sort=True)
    return read_counts(spark, out)


def word_count_stopwords_job(
    spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_STOP_LIST
) -> DataFrame:
    """Word count of ``text_lines`` without the words of a configured stop list.

    The stop list is parsed once from its configuration string, the counts
    are written as sorted word<TAB>cnt lines to a new folder and read back.
    """
    stop = stop_words_of_config(read_table(spark, tables_dir, "stop_lists"), list_name)
    counts = word_count(read_table(spark, tables_dir, "text_lines").select("line"), text="line", stop_words=stop)
    out = new_work_folder(spark, "word-counts-without-stop-words")
    write_kv_text(counts, out, key="word", value="cnt", sort=True)
    return read_counts(spark, out)


def merge_count_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Add up the counts of several word<TAB>cnt folders into one total per word.

    Every folder given is read; a line without a tab or with a count that is
    not an integer fails the job.
    """
    return sum_by_key(read_counts(spark, list(folders)), ["word"], "cnt")
