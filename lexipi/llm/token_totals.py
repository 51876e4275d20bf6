"""Token totals kept current from changes instead of recounts.

A change carries the tokens a document had and has now. Inserts, deletes and
recounts all become signed numbers per source, language and tokenizer
version, so totals are plain sums over batches of changes in any order. A
batch is committed once under its number; committing it again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lexipi.llm.tokens import encoder
from lexipi.plans.incremental import VersionedStore
from lexipi.session import ship_package

KEYS = ("source", "lang", "tokenizer")
TOTALS = ("documents", "tokens")


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id", "source", "lang")) -> DataFrame:
    """Add ``n_tokens`` to the ``keep`` columns; a null or empty text has none."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(ends) for _, _, ends in encoder(tokenizer).encode(batch.column(0))]
            total = np.concatenate(counts) if counts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(total, pa.int64())], names=[*keep, "n_tokens"])

    source = docs.select(F.col(text_col).cast("string").alias("_text"), *keep)
    kinds = "".join(f"`{c}` {source.schema[i + 1].dataType.simpleString()}, " for i, c in enumerate(keep))
    return source.mapInArrow(run, kinds + "n_tokens long")


class TokenTotals(VersionedStore):
    """Totals of documents and tokens by source, language and tokenizer version, stored in one folder.

    Every batch adds its signed changes to the last totals, which are as few
    as the groups, and is recorded with them. Before that record is written the
    batch has no effect, so one that was stopped can be sent again.
    """

    commit_schema = StructType([StructField("run", LongType()), StructField("totals_path", StringType()), StructField("batch", LongType())])

    def commit(self, changes: DataFrame, batch: int) -> bool:
        """Apply a batch of changes unless one of this number is committed already; returns whether it was applied.

        Columns: ``source``, ``lang``, ``tokenizer``, ``old_tokens`` (null for
        an insert) and ``new_tokens`` (null for a delete). A row with both is a
        recount; one with neither changes nothing. A document that moves to
        another source, language or tokenizer is a delete and an insert. Each
        row counts, repeated ones too. Null keys form groups of their own.
        """
        if not self.commits().where(F.col("batch") == batch).isEmpty():
            return False
        exists = F.col("new_tokens").isNotNull().cast("long") - F.col("old_tokens").isNotNull().cast("long")
        gained = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
        signed = changes.select(*KEYS, exists.alias("documents"), gained.cast("long").alias("tokens"))
        pending = self._next()
        self.read().union(signed).groupBy(*KEYS).agg(*(F.sum(n).alias(n) for n in TOTALS)).write.parquet(pending.totals_path)
        self.spark.createDataFrame([(pending.run, pending.totals_path, batch)], self.commit_schema).coalesce(1).write.parquet(pending.commit_path)
        return True

    def read(self) -> DataFrame:
        """Current totals; groups whose documents are all gone are left out."""
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], ", ".join([f"{k} string" for k in KEYS] + [f"{n} long" for n in TOTALS]))
        return self.spark.read.parquet(last["totals_path"]).where("documents != 0 OR tokens != 0")
