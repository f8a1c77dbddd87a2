"""Why the model predicts what it does, how sure it is, and how far today's
answers are from those it learned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.functions.columns import utc_month_start
from catbayes.operators import counting
from catbayes.operators.evaluation import accuracy
from catbayes.operators.model import CountModel
from catbayes.operators.scoring import all_class_scores
from catbayes.plans.common import labelled
from catbayes.plans.respondents import answer_vector, snapshot
from catbayes.sources.storage import run_folder, written


def best_two(scores: DataFrame) -> DataFrame:
    """``features, prediction, score, rival, total`` from the scores of all
    classes: the two highest above 0, equal ones by label, and the sum."""
    positive = F.when(F.col("score") > 0, F.struct((-F.col("score")).alias("negative"), "label"))
    ranked = scores.groupBy("features").agg(
        F.array_sort(F.collect_list(positive)).alias("r"), F.sum("score").alias("total"))
    return ranked.select("features", F.get("r", 0)["label"].alias("prediction"),
                         (-F.get("r", 0)["negative"]).alias("score"), F.get("r", 1)["label"].alias("rival"), "total")


def calibration(counted: DataFrame, model: CountModel) -> DataFrame:
    """``band, n, correct, accuracy, mean_confidence`` for counted vectors
    (features, label, n), in ten bands of the prediction's posterior."""
    best = best_two(all_class_scores(counting.distinct_vectors(counted), *model.scoring_tables()))
    confidence = F.col("score") / F.col("total")
    rows = (counted.join(best.where("prediction IS NOT NULL"), "features")
            .select("n", (F.col("prediction") == F.col("label")).alias("correct"), confidence.alias("confidence"))
            .withColumn("band", F.least(F.floor(F.col("confidence") * 10), F.lit(9)).cast("int")))
    means = rows.groupBy("band").agg((F.sum(F.col("confidence") * F.col("n")) / F.sum("n")).alias("mean_confidence"))
    return accuracy(rows, ["band"], weight="n").join(means, "band")


def calibration_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stated confidence against the share of correct test lines."""
    out = out_dir or run_folder(spark, "calibration_report")
    test = written(counting.counted_vectors(labelled(spark, tables_dir, "test_lines", ())), f"{out}/vectors")
    return written(calibration(test, CountModel.fit(labelled(spark, tables_dir, "train_lines", ()))), f"{out}/report")


def explanations(vectors: DataFrame, model: CountModel) -> DataFrame:
    """``features, pos, value, prediction, rival, weight``: by how much, in
    logarithms, each value speaks for the prediction and against the class
    that comes second.  Vectors without a rival are left out."""
    priors, likelihoods = model.scoring_tables()
    best = best_two(all_class_scores(vectors, priors, likelihoods)).where("rival IS NOT NULL")
    cells = (best.select("features", "prediction", "rival", F.posexplode("features").alias("pos", "value"))
             .where("value IS NOT NULL"))
    for role in ("prediction", "rival"):
        of_class = likelihoods.select("pos", "value", F.col("label").alias(role), F.ln("p").alias(f"{role}_log"))
        cells = cells.join(of_class, ["pos", "value", role], "left")  # an unseen value counts as 1
    weight = F.coalesce("prediction_log", F.lit(0.0)) - F.coalesce("rival_log", F.lit(0.0))
    return cells.select("features", "pos", "value", "prediction", "rival", weight.alias("weight"))


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every answer of the test vectors contributes to its prediction."""
    vectors = counting.distinct_vectors(labelled(spark, tables_dir, "test_lines", ()))
    return explanations(vectors, CountModel.fit(labelled(spark, tables_dir, "train_lines", ())))


def answer_drift(answers: DataFrame, learned: DataFrame) -> DataFrame:
    """``month_start, pos, n, distance, unseen_share`` from answers
    (month_start, features) and training counts (pos, value, n).

    The distance is half the sum of all differences between shares.  Values
    that a month lacks add their whole training share, which is 1 less that of
    the values it has."""
    at_pos = learned.groupBy("pos").agg(F.sum("n").alias("learned_at_pos"))
    shares = learned.join(at_pos, "pos").select("pos", "value", (F.col("n") / F.col("learned_at_pos")).alias("learned"))
    counts = (answers.select("month_start", F.posexplode("features").alias("pos", "value"))
              .where("value IS NOT NULL").groupBy("month_start", "pos", "value").agg(F.count("*").alias("n")))
    totals = counts.groupBy("month_start", "pos").agg(F.sum("n").alias("total"))
    share, before = F.col("n") / F.col("total"), F.coalesce("learned", F.lit(0.0))
    found = counts.join(totals, ["month_start", "pos"]).join(shares, ["pos", "value"], "left").groupBy(
        "month_start", "pos").agg(
            F.sum("n").alias("n"), F.sum(F.abs(share - before)).alias("apart"), F.sum(before).alias("shared"),
            (F.sum(F.when(F.col("learned").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("unseen_share"))
    distance = F.when(F.col("learned_at_pos").isNotNull(), (F.col("apart") + 1 - F.col("shared")) / 2)
    return found.join(at_pos, "pos", "left").select("month_start", "pos", "n", distance.alias("distance"), "unseen_share")


def answer_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the answers of each survey month are from the training lines."""
    answers = answer_vector(snapshot(spark, tables_dir)).select(
        utc_month_start("surveyed_at").alias("month_start"), "features")
    counts = counting.feature_counts(labelled(spark, tables_dir, "train_lines", ()))
    return answer_drift(answers, counts.groupBy("pos", "value").agg(F.sum("n").alias("n")))
