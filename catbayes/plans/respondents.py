"""Jobs over typed respondent records: the latest-revision snapshot, models
trained on labelled respondents (overall and per site), predictions for the
unlabelled ones and monthly mixes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.functions.columns import utc_month_start
from catbayes.operators import counting
from catbayes.operators.evaluation import accuracy, attach_predictions, mark_correct
from catbayes.operators.model import CountModel
from catbayes.operators.scoring import best_class
from catbayes.sources.batches import BatchTable
from catbayes.sources.lines import read_table
from catbayes.sources.storage import run_folder

# The twelve answers in attribute-position order 0..11.
ANSWERS = ["age", "sector", "schooling", "marital", "occupation", "household", "gender",
           "weekly_hours", "region", "tenure_years", "commute", "home"]

RESPONDENT_COLUMNS = ["respondent_id", "revision", "site", "surveyed_at", "ingested_at", *ANSWERS,
                      "income_band", "notes"]

_TYPES = {"respondent_id": "bigint", "surveyed_at": "timestamp", "ingested_at": "timestamp",
          **dict.fromkeys(["revision", "age", "weekly_hours", "tenure_years"], "int")}
RESPONDENT_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in RESPONDENT_COLUMNS)


def latest_revisions(deliveries: DataFrame) -> DataFrame:
    """One row per respondent: the delivery with the highest revision.

    Rows with the same (respondent, revision) are identical, so the maximum
    of a (revision, row) struct is well defined whatever the arrival order;
    it aggregates map-side, so a respondent delivered many times costs no
    more than one delivered once."""
    others = [c for c in RESPONDENT_COLUMNS if c not in ("respondent_id", "revision")]
    latest = deliveries.groupBy("respondent_id").agg(
        F.max(F.struct("revision", *others)).alias("_row"))
    return latest.select("respondent_id", *[F.col(f"_row.{c}").alias(c) for c in ["revision", *others]])


def respondent_snapshot(spark: SparkSession, path: str) -> BatchTable:
    """The stored newest revision of every respondent.  Deliveries are merged
    into it in batches; a lower revision that arrives late changes nothing."""
    return BatchTable(spark, path, RESPONDENT_SCHEMA, latest_revisions)


def answer_vector(df: DataFrame) -> DataFrame:
    """``features``: the twelve answers as text at positions 0..11, integers
    in decimal; an unanswered (null) question stays null and is skipped by
    counting and scoring."""
    return df.withColumn("features", F.array(*[F.col(c).cast("string") for c in ANSWERS]))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_revisions(read_table(spark, tables_dir, "respondents"))


def labelled_respondents(latest: DataFrame) -> DataFrame:
    return (answer_vector(latest.where(F.col("income_band").isNotNull()))
            .withColumn("label", F.col("income_band")))


def latest_respondent_revisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the deliveries into the snapshot stored under ``out_dir`` and
    return it.  Each call merges what was ingested since the last one."""
    stored = respondent_snapshot(spark, f"{out_dir or run_folder(spark, 'latest_respondent_revisions')}/snapshot")
    deliveries = read_table(spark, tables_dir, "respondents")
    merge_deliveries(stored, deliveries)
    return stored.current()


def merge_deliveries(stored: BatchTable, deliveries: DataFrame) -> None:
    """Merge those of ``deliveries`` that are newer than what is stored, or
    that the snapshot has not seen: per respondent only the newest counts, and
    only if its revision is higher than the stored one."""
    newest = latest_revisions(deliveries)
    known = stored.current().select("respondent_id", F.col("revision").alias("known"))
    higher = newest.join(known, "respondent_id", "left").where("known IS NULL OR revision > known").drop("known")
    stored.add(uuid.uuid4().hex, higher)


def fit_from_respondents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model of the labelled latest revisions, saved as tables."""
    out = out_dir or run_folder(spark, "fit_from_respondents")
    model = CountModel.fit(labelled_respondents(snapshot(spark, tables_dir))).save(f"{out}/model")
    return model.table()


def _predict(model: CountModel, rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    pri, lik = model.scoring_tables()
    preds = best_class(counting.distinct_vectors(rows, by), pri, lik, by)
    return attach_predictions(rows, preds, by)


def unlabelled_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = snapshot(spark, tables_dir)
    model = CountModel.fit(labelled_respondents(latest))
    unlabelled = answer_vector(latest.where(F.col("income_band").isNull()))
    return _predict(model, unlabelled)


def score_unlabelled_respondents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted income band of every respondent whose latest revision has
    no label, written to a table keyed by respondent."""
    out = out_dir or run_folder(spark, "score_unlabelled_respondents")
    unlabelled_predictions(spark, tables_dir).select("respondent_id", "prediction") \
        .write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def accuracy_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold out labelled respondents with ``respondent_id % 5 = 0``, train on
    the rest and report held-out accuracy per collecting site."""
    rows = labelled_respondents(snapshot(spark, tables_dir))
    held = F.col("respondent_id") % 5 == 0
    model = CountModel.fit(rows.where(~held))
    verdicts = mark_correct(_predict(model, rows.where(held)), label="income_band")
    return accuracy(verdicts, ["site"]).select("site", "n", "correct", "accuracy")


def monthly_label_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class mix of labelled respondents per UTC survey month."""
    rows = snapshot(spark, tables_dir).where(F.col("income_band").isNotNull())
    per = (rows.withColumn("month_start", utc_month_start("surveyed_at"))
           .groupBy("month_start", "income_band").agg(F.count(F.lit(1)).alias("n")))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("month_start")))


def respondent_prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class mix of unlabelled respondents per UTC survey month."""
    preds = unlabelled_predictions(spark, tables_dir)
    per = (preds.withColumn("month_start", utc_month_start("surveyed_at"))
           .groupBy("month_start", "prediction").agg(F.count(F.lit(1)).alias("n")))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("month_start")))


def per_site_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One model per collecting site, all trained in the same pass with the
    site as a model key; saved partitioned by site.  A site holding a tenth
    of all rows is no problem: counts are combined map-side."""
    out = out_dir or run_folder(spark, "per_site_models")
    model = CountModel.fit(labelled_respondents(snapshot(spark, tables_dir)), by=["site"])
    table = model.table()
    table.write.partitionBy("site").parquet(f"{out}/models")
    return spark.read.schema(table.schema).parquet(f"{out}/models").select("site", "pos", "value", "label", "n", "p", "prior")
