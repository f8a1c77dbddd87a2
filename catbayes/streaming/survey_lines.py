"""Preparing raw comma lines as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catbayes.operators.parse import split_last_comma
from catbayes.streaming.landing import landed_stream
from catbayes.streaming.training_counts import LINE_SCHEMA


def stream_prepare_survey_lines(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                files_per_batch: int = 100) -> DataFrame:
    """Cut the survey lines that landed since the last call at their last
    comma and return all prepared so far: ``line_id, body, label``.

    Spark's file sink appends to ``out_dir`` and records each batch once, so a
    restart neither drops nor repeats lines.  Lines that can't be cut are kept
    there too, apart, under ``accepted=false``."""
    lines = landed_stream(spark, LINE_SCHEMA, landing_dir, files_per_batch)
    prepared = split_last_comma(lines, keep=["line_id"])
    (prepared.writeStream.format("parquet").partitionBy("accepted").option("path", out_dir)
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())
    return (spark.read.schema("line_id bigint, body string, label string, accepted boolean").parquet(out_dir)
            .where("accepted").drop("accepted"))
