"""Globally shuffled shards by a two-pass external shuffle.

Pass one scatters the records over buckets by a seeded hash; a bucket is small
enough to be held in memory.  Pass two draws a Fisher-Yates permutation of
each bucket.  The permuted buckets, one after the other, are a random order of
all records; it is cut into shards whose row counts differ by one at most, and
every shard is written as files of its own with the row's place in ``slot``.

Records are scattered by the hash of their key and text, so the same input
gives the same shards however its files are split or its tasks repeated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.sources.storage import run_folder

BUCKET_BYTES = 24 << 20
N_SHARDS = 24


def write_shuffled_shards(docs: DataFrame, path: str, n_shards: int = N_SHARDS, seed: int = 17,
                          bucket_bytes: int = BUCKET_BYTES, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Write all rows of ``docs`` to ``path`` in ``n_shards`` shuffled shards
    and return them as read back: ``record`` (the row), ``shard``, ``slot``.

    Nulls in key or text are values like any other.  Shards beyond the number
    of rows stay empty; an empty table gives no rows."""
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    n_buckets = max(1, math.ceil(total / bucket_bytes))
    mark = F.xxhash64(F.lit(seed), key, text)
    scattered = docs.select(F.pmod(mark, F.lit(n_buckets)).alias("bucket"), mark.alias("mark"),
                            F.struct(*docs.columns).alias("record"))

    sizes = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("bucket_start"),
                          F.sum("n").over(Window.partitionBy()).alias("n_rows"))

    permuted = (scattered.repartition(n_buckets, "bucket")
                .groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("mark", "record"))).alias("rows"))
                .sortWithinPartitions("bucket")
                .select("bucket", F.shuffle("rows", F.lit(seed)).alias("rows"))
                .select("bucket", F.posexplode("rows").alias("place", "row")))
    position = F.col("bucket_start") + F.col("place")
    shard = F.floor(((position + 1) * n_shards - 1) / F.col("n_rows"))
    first = F.floor(F.col("shard") * F.col("n_rows") / n_shards)
    (permuted.join(F.broadcast(starts), "bucket")  # one small row for each bucket
     .withColumn("shard", shard.cast("int"))
     .select("shard", (position - first).alias("slot"), "row.record")
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    schema = spark.createDataFrame([], scattered.select("record").schema).withColumns(
        {"slot": F.lit(0).cast("long"), "shard": F.lit(0)}).schema
    return spark.read.schema(schema).parquet(path)


def shuffled_shard_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shuffle all documents into 24 shards of equal row counts and list, as
    read back from the shards, where each document went."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    shards = write_shuffled_shards(docs, f"{out_dir or run_folder(spark, 'shuffled-shards')}/shards")
    text = F.coalesce("record.text", F.lit(""))
    return shards.select(
        "record.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
