"""Holdout evaluation jobs: classify the test lines with the model of the
training lines and report verdicts, tallies, accuracies and per-class
measures, plus the scoring variants (other denominators, unseen values as
zero, additive smoothing, log space) and the position-free model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.operators import counting
from catbayes.operators.evaluation import (
    accuracy,
    confusion,
    label_agreement,
    mark_correct,
    precision_recall,
    verdict_counts,
)
from catbayes.operators.model import CountModel
from catbayes.operators.scoring import all_class_scores, best_class, class_score_arrays, smoothed_best_class
from catbayes.plans.common import classify_counted, holdout_verdicts, labelled, verdict_text
from catbayes.plans.training import pooled_model
from catbayes.sources.lines import read_table
from catbayes.sources.storage import run_folder, written
from catbayes.functions.columns import split_fields, utc_date


def classify_test_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``line_id, prediction, correct`` for every accepted test line; the
    verdicts are also written as ``features<TAB>true|false`` lines."""
    out = out_dir or run_folder(spark, "classify_test_lines")
    verdicts = holdout_verdicts(spark, tables_dir)
    verdicts.write.parquet(f"{out}/verdicts")
    result = spark.read.parquet(f"{out}/verdicts")
    verdict_text(result).write.text(f"{out}/verdict_lines")
    return result.select("line_id", "prediction", "correct")


def evaluate_holdout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tally of held-out verdicts, ``correct, n``, also written as
    ``verdict<TAB>n`` lines."""
    out = out_dir or run_folder(spark, "evaluate_holdout")
    model = CountModel.fit(labelled(spark, tables_dir, "train_lines", ()))
    test = written(counting.counted_vectors(labelled(spark, tables_dir, "test_lines", ())), f"{out}/test_vectors")
    verdict_counts(classify_counted(test, model), weight="n").write.parquet(f"{out}/tally")
    result = spark.read.parquet(f"{out}/tally")
    result.select(F.concat_ws("\t", F.when(F.col("correct"), "true").otherwise("false"),
                              F.col("n").cast("string")).alias("value")).write.text(f"{out}/tally_lines")
    return result


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, correct, accuracy`` over accepted test lines."""
    return accuracy(holdout_verdicts(spark, tables_dir))


def accuracy_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy per UTC day on which the test lines landed."""
    verdicts = holdout_verdicts(spark, tables_dir, keep=("line_id", "landed_at"))
    return accuracy(verdicts.withColumn("landing_day", utc_date("landed_at")), ["landing_day"])


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion(holdout_verdicts(spark, tables_dir))


def class_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return precision_recall(holdout_verdicts(spark, tables_dir))


def _train_and_test_vectors(spark: SparkSession, tables_dir: str):
    model = CountModel.fit(labelled(spark, tables_dir, "train_lines", ()))
    vectors = counting.distinct_vectors(labelled(spark, tables_dir, "test_lines", ()))
    return model, vectors


def predict_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction of every distinct held-out vector, labels unused."""
    model, vectors = _train_and_test_vectors(spark, tables_dir)
    pri, lik = model.scoring_tables()
    return best_class(vectors, pri, lik).select("features", "prediction")


def class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnormalised score of every class for every distinct held-out vector."""
    model, vectors = _train_and_test_vectors(spark, tables_dir)
    pri, lik = model.scoring_tables()
    return all_class_scores(vectors, pri, lik)


def normalise_scores(scores: DataFrame, keys: list[str]) -> DataFrame:
    """``posterior`` = score / the sum of the vector's scores, null when that
    sum is 0.  The sum is a window over one vector's classes."""
    total = F.sum("score").over(Window.partitionBy(*keys))
    return scores.withColumn("posterior", F.when(total > 0, F.col("score") / total))


def posterior_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class scores of each distinct held-out vector normalised to sum to 1."""
    return normalise_scores(class_scores(spark, tables_dir), ["features"]).select(
        "features", "label", "posterior")


def log_space_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions from summed log probabilities, which cannot underflow:
    ``features, prediction, log_score``."""
    model, vectors = _train_and_test_vectors(spark, tables_dir)
    pri, lik = model.scoring_tables()
    return best_class(vectors, pri, lik, log_space=True).select(
        "features", "prediction", F.col("score").alias("log_score"))


def evaluate_class_rows_denominator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tally with likelihoods n(j,v,c) / n(c)."""
    return verdict_counts(holdout_verdicts(spark, tables_dir, denominator="class_rows"))


def evaluate_unseen_as_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tally where a value never seen with a class rules the class out."""
    return verdict_counts(holdout_verdicts(spark, tables_dir, unseen="zero"))


def evaluate_laplace_smoothed(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Tally with additively smoothed likelihoods, compared in log space."""
    train = labelled(spark, tables_dir, "train_lines", ())
    test = labelled(spark, tables_dir, "test_lines", ("line_id",))
    model = CountModel.fit(train)
    preds = smoothed_best_class(counting.distinct_vectors(test), model, [alpha])
    rows = test.join(preds.select("features", "prediction"), "features", "left")
    return verdict_counts(mark_correct(rows))


def suspicious_training_labels(spark: SparkSession, tables_dir: str, threshold: float = 0.05) -> DataFrame:
    """Training lines whose own label gets a posterior below ``threshold``
    under the model trained on all lines -- candidates for label errors."""
    train = written(labelled(spark, tables_dir, "train_lines", ("line_id",)),
                    f"{run_folder(spark, 'suspicious_training_labels')}/lines")
    pri, lik = CountModel.fit(train).scoring_tables()
    scores = class_score_arrays(counting.distinct_vectors(train), pri, lik)
    total = F.aggregate("scores", F.lit(0.0), lambda acc, c: acc + c["score"])
    positive = F.filter("scores", lambda c: c["score"] > 0)
    best = F.array_min(F.transform(positive, lambda c: F.struct((-c["score"]).alias("neg"), c["label"].alias("label"))))
    unlikely = (scores.select("features", best["label"].alias("prediction"), total.alias("total"), F.inline("scores"))
                .withColumn("posterior", F.when(F.col("total") > 0, F.col("score") / F.col("total")))
                .where(F.col("posterior") < threshold))
    return train.join(unlikely, ["features", "label"]).select("line_id", "label", "prediction", "posterior")


def score_pooled_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify test lines with the position-free model: ``line_id,
    prediction, correct``.  Features are scored in line order, so the
    feature's index stands in for the position."""
    train = labelled(spark, tables_dir, "train_lines", ())
    test = labelled(spark, tables_dir, "test_lines", ("line_id",))
    pooled = pooled_model(train)
    pri = pooled.where(F.col("kind") == "class").select("label", F.col("p").alias("prior"))
    value_p = pooled.where(F.col("kind") == "value").select("value", "label", "p")
    vectors = counting.distinct_vectors(test)
    # A position-free likelihood applies at every position where its value occurs.
    cells = vectors.select(F.posexplode("features").alias("pos", "value")).distinct()
    lik = cells.join(value_p, "value").select("pos", "value", "label", "p")
    preds = best_class(vectors, pri, lik)
    return mark_correct(test.join(preds.select("features", "prediction"), "features", "left")).select(
        "line_id", "prediction", "correct")


def tally_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count verdict lines by their last field, exact text: ``verdict, n``."""
    fields = split_fields("value")
    lines = read_table(spark, tables_dir, "verdict_lines").select(fields.alias("f"))
    return (lines.where(F.size("f") >= 2).select(F.element_at("f", -1).alias("verdict"))
            .groupBy("verdict").agg(F.count(F.lit(1)).alias("n")))


def verify_label_agreement(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pool predicted and true labelled lines; per distinct vector, whether
    exactly one label text occurs with it."""
    out = out_dir or run_folder(spark, "verify_label_agreement")
    predicted = labelled(spark, tables_dir, "prediction_lines", ())
    actual = labelled(spark, tables_dir, "test_lines", ())
    label_agreement(predicted.unionByName(actual)).write.parquet(f"{out}/agreement")
    result = spark.read.parquet(f"{out}/agreement")
    result.select(F.concat(F.array_join("features", "\t"), F.lit("\t"),
                           F.when(F.col("agree"), "true").otherwise("false")).alias("value")) \
        .write.text(f"{out}/agreement_lines")
    return result
