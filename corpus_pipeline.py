"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns what the next one works
on; ``run`` writes every stage's result before the next starts, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.llm.jaccard import near_duplicate_components
from lexipi.llm.language import UNDETERMINED, identify_language, train_language_model
from lexipi.llm.mixing import mix_documents
from lexipi.llm.packing import pack_documents
from lexipi.llm.credentials import find_secrets, redact
from lexipi.session import new_work_folder
from lexipi.tables import read_table

LEAST_CONFIDENCE = 0.5


def _whole_rows(docs: DataFrame, *needed: Column | str) -> DataFrame:
    """Each row as one column ``row``, beside those that a stage works on, so that no added name can clash with the table's."""
    return docs.select(F.struct(*docs.columns).alias("row"), *needed)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays in doubt.

    If no document has a language to learn from, every one with a letter stays.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = identify_language(_whole_rows(docs, "text"), model, keep=("row",))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CONFIDENCE)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Groups share eight tenths of their five-word shingles. Documents are told
    apart by id and text, so different texts under one id all count. Those
    without an id come last in their group.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text"))
    told = _whole_rows(docs, "text", name.alias("name"))
    groups = near_duplicate_components(told, id_col="name", n=5, share="0.8")
    kept = groups.where("name <=> component_id").select("name").distinct()
    return told.join(kept, "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; null and empty texts stay as they are."""
    found = find_secrets(_whole_rows(docs, "text"), keep=("row",))
    clean = found.select("row", redact(F.col("row.text"), F.col("secrets")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType)}
    return clean.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares.

    Null and blank texts have no words, so they change no share; they are
    taken or left as any others.
    """
    # Rows are numbered and written, as ids can be missing or repeated.
    folder = new_work_folder(spark, "mixing")
    _whole_rows(docs, F.monotonically_increasing_id().alias("number")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    copies = mix_documents(rows.select("number", "row.text", "row.source"), id_col="number").where("copies > 0").select("number", "copies")
    return rows.join(copies, "number").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences; a null text counts as empty."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written below the checkpoint folder."""
    folder = new_work_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
