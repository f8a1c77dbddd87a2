"""Verdicts, tallies and agreement measures over predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_predictions(rows: DataFrame, predictions: DataFrame, by: Sequence[str] = (),
                       vec: str = "features") -> DataFrame:
    """Fan each distinct vector's prediction out to all its rows, keeping
    repeated rows.  A hot vector is split by Spark's skew-join handling or
    avoided entirely when the predictions are small enough to broadcast."""
    return rows.join(predictions.select(*by, vec, "prediction"), [*by, vec], "left")


def mark_correct(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``correct``: prediction equals the label; false when there is none."""
    return df.withColumn("correct", F.coalesce(F.col(prediction) == F.col(label), F.lit(False)))


def verdict_counts(df: DataFrame, by: Sequence[str] = (), col: str = "correct",
                   weight: str | None = None) -> DataFrame:
    """``by..., correct, n``: one row per verdict that occurs.  ``weight``
    names a column telling how many rows each row stands for."""
    return df.groupBy(*by, col).agg((F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("n"))


def accuracy(df: DataFrame, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """``by..., n, correct, accuracy`` from rows carrying ``correct``."""
    times = F.lit(1).cast("long") if weight is None else F.col(weight)
    right = F.sum(F.when(F.col("correct"), times).otherwise(0))
    agg = df.groupBy(*by).agg(F.coalesce(F.sum(times), F.lit(0)).alias("n"),
                              F.coalesce(right, F.lit(0)).alias("correct"))
    return agg.withColumn("accuracy", F.try_divide(F.col("correct"), F.col("n")).cast("double"))


def confusion(df: DataFrame) -> DataFrame:
    return df.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def precision_recall(df: DataFrame) -> DataFrame:
    """Per class tp, fp, fn and the derived ratios from (label, prediction)
    rows.  Each row adds one to the true class and, when the prediction
    differs, one to the predicted class."""
    as_label = df.select(F.col("label").alias("cls"),
                         (F.col("prediction") == F.col("label")).alias("hit"),
                         F.lit(1).alias("is_label"))
    as_pred = (df.where(F.col("prediction").isNotNull())
               .select(F.col("prediction").alias("cls"),
                       (F.col("prediction") == F.col("label")).alias("hit"),
                       F.lit(0).alias("is_label")))
    hit = F.coalesce(F.col("hit"), F.lit(False))
    agg = as_label.unionByName(as_pred).groupBy("cls").agg(
        F.count(F.when(hit & (F.col("is_label") == 1), 1)).alias("tp"),
        F.count(F.when(~hit & (F.col("is_label") == 0), 1)).alias("fp"),
        F.count(F.when(~hit & (F.col("is_label") == 1), 1)).alias("fn"))
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double")
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double")
    out = agg.select(F.col("cls").alias("label"), "tp", "fp", "fn",
                     precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def label_agreement(labelled: DataFrame, vec: str = "features") -> DataFrame:
    """``features, agree``: true when a vector occurs with exactly one
    distinct label text.  Two-level aggregation: distinct (vector, label)
    pairs first, combined map-side, so a hot vector costs nothing extra."""
    pairs = labelled.select(vec, "label").distinct()
    return pairs.groupBy(vec).agg((F.count(F.lit(1)) == 1).alias("agree"))
