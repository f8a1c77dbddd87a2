"""Counts maintained over training lines read as a stream.

Landed line files (Parquet with ``line_id, src, landed_at, value``) are parsed
batch by batch; lines that cannot be parsed are set aside and the counts of the
others go into a stored table, each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.functions.columns import utc_date
from catbayes.operators import counting
from catbayes.operators.parse import parse_labelled
from catbayes.plans.incremental import CountStore
from catbayes.sources.batches import BatchTable
from catbayes.streaming.landing import process_landed

LINE_SCHEMA = "line_id bigint, src string, landed_at timestamp, value string"


def stream_training_counts(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                           quarantine_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Count the line files under ``landing_dir`` that have not been counted
    yet and return the stored counts ``kind, pos, value, label, n``."""
    store = CountStore(spark, store_dir)

    def count(batch: DataFrame, name: str) -> None:
        parsed = parse_labelled(batch, keep=["line_id"])
        parsed.where(~F.col("accepted")).select("line_id").write.mode("overwrite").parquet(f"{quarantine_dir}/{name}")
        store.add(name, counting.count_rows(parsed.where("accepted")))

    process_landed(spark, LINE_SCHEMA, landing_dir, checkpoint_dir, count, files_per_batch)
    return store.current()


def stream_daily_class_counts(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                              files_per_batch: int = 100) -> DataFrame:
    """Lines per UTC day of landing and class, ``landing_day, label, n``;
    lines that arrive late are added to their day."""
    keys = ["landing_day", "label"]
    store = BatchTable(spark, store_dir, "landing_day date, label string, n bigint",
                       lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n")))

    def count(batch: DataFrame, name: str) -> None:
        lines = parse_labelled(batch, keep=["landed_at"]).where("accepted")
        store.add(name, lines.groupBy(utc_date("landed_at").alias("landing_day"), "label")
                  .agg(F.count(F.lit(1)).alias("n")))

    process_landed(spark, LINE_SCHEMA, landing_dir, checkpoint_dir, count, files_per_batch)
    return store.current()
