"""Jobs over the raw comma-separated survey export.

``prepare_comma_records`` cuts each line at its last comma into a body and a
label; the body then becomes a single feature unless it holds tabs.  ``survey_fields_holdout_tally`` splits
the body at every comma instead, giving one feature per answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.operators.evaluation import verdict_counts
from catbayes.operators.model import CountModel
from catbayes.operators.parse import accepted_lines, parse_labelled, split_body_fields, split_last_comma
from catbayes.plans.common import classify, verdict_text
from catbayes.sources.lines import read_table
from catbayes.sources.storage import run_folder


def prepared_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, accepted, body, label`` for every survey line."""
    return split_last_comma(read_table(spark, tables_dir, "survey_lines"), keep=["line_id"])


def prepare_comma_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted survey lines as ``line_id, body, label``; written as
    ``body<TAB>label`` lines, with rejected lines kept apart."""
    out = out_dir or run_folder(spark, "prepare_comma_records")
    prepared = prepared_records(spark, tables_dir)
    prepared.write.parquet(f"{out}/prepared")
    result = spark.read.parquet(f"{out}/prepared")
    result.where(~F.col("accepted")).select("line_id").write.parquet(f"{out}/rejected")
    accepted = result.where("accepted").select("line_id", "body", "label")
    accepted.select(F.concat_ws("\t", "body", "label").alias("value")).write.text(f"{out}/lines")
    return accepted


def _is_test(line_id: str = "line_id"):
    return F.col(line_id) % 5 == 0


def survey_holdout_tally(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole chain of jobs: split labels off at the last
    comma, train on the lines whose ``line_id % 5 != 0``, classify the rest
    and tally the verdicts.  Prepared lines, the model, the verdicts and the
    tally are all written."""
    out = out_dir or run_folder(spark, "survey_holdout_tally")
    prepared = prepared_records(spark, tables_dir).where("accepted")
    text = prepared.select("line_id", F.concat_ws("\t", "body", "label").alias("value"))
    text.write.parquet(f"{out}/prepared")
    rows = accepted_lines(parse_labelled(spark.read.parquet(f"{out}/prepared"), keep=["line_id"]))
    model = CountModel.fit(rows.where(~_is_test())).save(f"{out}/model")
    verdicts = classify(None, rows.where(_is_test()), model=model)
    verdicts.write.parquet(f"{out}/verdicts")
    saved = spark.read.parquet(f"{out}/verdicts")
    verdict_text(saved).write.text(f"{out}/verdict_lines")
    verdict_counts(saved).write.parquet(f"{out}/tally")
    return spark.read.parquet(f"{out}/tally")


def survey_fields_holdout_tally(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Like :func:`survey_holdout_tally`, but the body is split at every comma
    into one feature per answer (untrimmed).  Lines whose body has no
    non-empty field are quarantined."""
    out = out_dir or run_folder(spark, "survey_fields_holdout_tally")
    rows = split_body_fields(prepared_records(spark, tables_dir))
    rows.where(~F.col("accepted")).select("line_id").write.parquet(f"{out}/quarantine")
    good = rows.where("accepted").select("line_id", "features", "label")
    verdicts = classify(good.where(~_is_test()), good.where(_is_test()))
    return verdict_counts(verdicts)
