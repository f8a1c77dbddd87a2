"""Keeping stored counts up to date as training lines land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.operators.model import CountModel
from catbayes.plans.common import labelled
from catbayes.sources.batches import BatchTable
from catbayes.sources.storage import run_folder

KEY = ["kind", "pos", "value", "label"]
CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def summed(rows: DataFrame) -> DataFrame:
    """Counts added up by key; what adds up to nothing has no row."""
    return rows.groupBy(*KEY).agg(F.sum("n").alias("n")).where("n <> 0")


class CountStore(BatchTable):
    """Class and feature counts (``kind, pos, value, label, n``) that batches
    add to, or take from with negative counts."""

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 16):
        super().__init__(spark, path, "kind string, pos int, value string, label string, n bigint",
                         summed, compact_after)

    def merge(self, batch: str, delta: DataFrame) -> DataFrame:
        self.add(batch, delta)
        return self.current()

    def model(self) -> CountModel:
        return CountModel.from_count_rows(self.current())


def upsert_model_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the counts of the training lines landed before 2026-07-01, then
    merge the counts of the lines landed since into the store by key; a
    second merge of the same batch is a no-op.  Returns the stored table."""
    out = out_dir or run_folder(spark, "upsert_model_counts")
    lines = labelled(spark, tables_dir, "train_lines", ("landed_at",))
    cutoff = F.lit(CUTOFF).cast("timestamp")
    store = CountStore(spark, f"{out}/store")
    store.merge("before-2026-07-01", CountModel.fit(lines.where(F.col("landed_at") < cutoff)).count_rows())
    delta = CountModel.fit(lines.where(F.col("landed_at") >= cutoff)).count_rows()
    store.merge("from-2026-07-01", delta)
    return store.merge("from-2026-07-01", delta)
