"""Reading landed files as a stream, batch by batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def landed_stream(spark: SparkSession, schema: str, landing_dir: str, files_per_batch: int) -> DataFrame:
    """The Parquet files under ``landing_dir``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing_dir))


def run_batches(rows: DataFrame, checkpoint_dir: str, each: Callable[[DataFrame, str], None]) -> None:
    """Call ``each`` with every batch of a stream and a name for it, until all
    files present are processed.

    The checkpoint records what was read, so the next call goes on from there.
    A batch that broke off comes again under its old name; ``each`` must then
    replace or skip what it wrote."""
    (rows.writeStream.foreachBatch(lambda batch, number: each(batch, f"batch-{number}"))
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())


def process_landed(spark: SparkSession, schema: str, landing_dir: str, checkpoint_dir: str,
                   each: Callable[[DataFrame, str], None], files_per_batch: int = 100) -> None:
    run_batches(landed_stream(spark, schema, landing_dir, files_per_batch), checkpoint_dir, each)
