"""Jobs over respondent deliveries that stream in.

Deliveries land as Parquet files.  A respondent may be delivered again with a
higher revision, which corrects answers or adds the label, and deliveries may
be repeated or arrive out of order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.functions.columns import utc_date
from catbayes.operators import counting
from catbayes.operators.model import CountModel
from catbayes.operators.scoring import best_class
from catbayes.plans.incremental import CountStore, summed
from catbayes.plans.respondents import RESPONDENT_SCHEMA, answer_vector
from catbayes.sources.batches import BatchTable
from catbayes.sources.storage import written
from catbayes.streaming.landing import process_landed

ANSWERS_SCHEMA = "respondent_id bigint, revision int, features array<string>, label string"
REVISION = ["respondent_id", "revision"]


def highest_revisions(rows: DataFrame) -> DataFrame:
    """``respondent_id, revision, features, label`` of each respondent's
    highest revision; rows with the same revision are copies."""
    newest = rows.groupBy("respondent_id").agg(F.max(F.struct("revision", "features", "label")).alias("r"))
    return newest.select("respondent_id", "r.*")


def stream_respondent_model(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                            files_per_batch: int = 100) -> CountModel:
    """Keep the model of all labelled respondents current, each with the
    highest revision received so far.

    When a higher revision arrives, the answers it replaces leave the counts:
    the batch adds the new answers' counts and takes away the old ones', which
    the stored answers tell.  Lower revisions and repeats change nothing, so
    neither the order of arrival nor a restart matters."""
    counts = CountStore(spark, f"{store_dir}/counts")
    answers = BatchTable(spark, f"{store_dir}/answers", ANSWERS_SCHEMA, highest_revisions)

    def update(batch: DataFrame, name: str) -> None:
        if answers.has(name):
            return
        rows = answer_vector(batch).withColumnRenamed("income_band", "label")
        arrived = highest_revisions(rows.select("respondent_id", "revision", "features", "label"))
        known = answers.current().join(arrived.select("respondent_id"), "respondent_id", "semi").select(
            "respondent_id", F.struct("revision", "features", "label").alias("old"))
        # Written first: it is read for the new counts, the old ones and the answers.
        changed = written(arrived.join(known, "respondent_id", "left").where("old IS NULL OR revision > old.revision"),
                          f"{store_dir}/changed/{name}", mode="overwrite")
        # The answers are stored last: until then a repeated batch finds the
        # same old ones, and the counts take each batch once.
        added = counting.count_rows(changed.where("label IS NOT NULL"))
        taken = counting.count_rows(changed.where("old.label IS NOT NULL").select("old.*"))
        counts.add(name, summed(added.unionByName(taken.withColumn("n", -F.col("n")))))
        answers.add(name, changed.drop("old"))

    process_landed(spark, RESPONDENT_SCHEMA, landing_dir, checkpoint_dir, update, files_per_batch)
    return counts.model()


def seen_revisions(spark: SparkSession, out_dir: str) -> BatchTable:
    """The revisions that earlier batches brought.  They are stored rather than
    held in the stream's state, which would keep all of them in memory."""
    return BatchTable(spark, f"{out_dir}/seen", "respondent_id bigint, revision int", lambda rows: rows)


def unseen(batch: DataFrame, seen: BatchTable) -> DataFrame:
    """The deliveries of a batch that no earlier one brought, each once:
    copies may come at any time."""
    # One value for each key is faster than one for each column.
    others = F.struct(*(c for c in batch.columns if c not in REVISION))
    new = batch.join(seen.current(), REVISION, "left_anti").groupBy(*REVISION).agg(F.first(others).alias("_row"))
    return new.select(*REVISION, "_row.*")


def scored(rows: DataFrame, model: CountModel, keep: Sequence[str]) -> DataFrame:
    """``keep...`` and the model's ``prediction`` for each row.

    Few respondents give the same twelve answers, so rows are scored one by
    one: joining predictions back to rows would cost more than it saves."""
    return best_class(answer_vector(rows), *model.scoring_tables(), keep=keep).select(*keep, "prediction")


def stream_score_respondents(spark: SparkSession, model: CountModel, landing_dir: str, out_dir: str,
                             checkpoint_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Predict the class of every delivery: ``respondent_id, revision,
    prediction``.  Repeats are dropped."""
    seen = seen_revisions(spark, out_dir)

    def score(batch: DataFrame, name: str) -> None:
        if seen.has(name):
            return
        rows = written(unseen(batch, seen), f"{out_dir}/deliveries/{name}", mode="overwrite")
        scored(rows, model, REVISION).write.mode("overwrite").parquet(f"{out_dir}/predictions/{name}")
        seen.add(name, rows)  # last: until then a repeated batch finds the same deliveries new

    process_landed(spark, RESPONDENT_SCHEMA, landing_dir, checkpoint_dir, score, files_per_batch)
    return (spark.read.schema("respondent_id bigint, revision int, prediction string")
            .option("recursiveFileLookup", "true").parquet(f"{out_dir}/predictions"))


def stream_daily_accuracy(spark: SparkSession, model: CountModel, landing_dir: str, out_dir: str,
                          checkpoint_dir: str, hours_late: int = 48, files_per_batch: int = 100) -> DataFrame:
    """Share of correct predictions by UTC day of the survey: ``survey_day, n,
    correct, late``.

    Deliveries ingested more than ``hours_late`` after the survey are not
    scored; they are counted in ``late`` and kept under ``out_dir/late``.  The
    others count once per respondent and revision if they have a label."""
    days = BatchTable(
        spark, f"{out_dir}/days", "survey_day date, n bigint, correct bigint, late bigint",
        lambda rows: rows.groupBy("survey_day").agg(*(F.sum(c).alias(c) for c in ("n", "correct", "late"))))
    seen = seen_revisions(spark, out_dir)
    delay = F.unix_micros("ingested_at") - F.unix_micros("surveyed_at")

    def tally(batch: DataFrame, name: str) -> None:
        if seen.has(name):
            return
        new = unseen(batch, seen).withColumn("late", delay > hours_late * 3_600_000_000)
        rows = written(new.withColumn("survey_day", utc_date("surveyed_at")), f"{out_dir}/batches/{name}",
                       mode="overwrite")
        rows.where("late").drop("survey_day").write.mode("overwrite").parquet(f"{out_dir}/late/{name}")
        labelled = scored(rows.where("NOT late AND income_band IS NOT NULL"), model, ["survey_day", "income_band"])
        correct = F.count_if(F.col("prediction") == F.col("income_band"))
        none = F.lit(0).cast("long")
        on_time = labelled.groupBy("survey_day").agg(F.count("*").alias("n"), correct.alias("correct"), none.alias("late"))
        late = rows.where("late").groupBy("survey_day").agg(
            none.alias("n"), none.alias("correct"), F.count("*").alias("late"))
        days.add(name, on_time.unionByName(late))
        seen.add(name, rows)  # last: until then a repeated batch finds the same deliveries new

    process_landed(spark, RESPONDENT_SCHEMA, landing_dir, checkpoint_dir, tally, files_per_batch)
    return days.current()
