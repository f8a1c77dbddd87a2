"""Counting labelled rows: the sufficient statistics of the model.

All counts are plain ``groupBy(...).count()`` aggregations, so Spark combines
them map-side before the shuffle: a key that holds a third of all rows costs
one partial count per task, not a hot reducer.

An optional ``by`` list keeps several independent count tables in one
DataFrame (one per fold, site or model version), so a family of models is
trained in a single pass instead of a driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells(labelled: DataFrame, by: Sequence[str] = (), vec: str = "features",
          extra: Sequence[str] = ("label",)) -> DataFrame:
    """One row per non-null feature: ``by..., extra..., pos, value``.

    ``pos`` is the 0-based position in the vector; null features (unanswered
    questions) are skipped while the later positions keep their numbers."""
    return (labelled
            .select(*by, *extra, F.posexplode(vec).alias("pos", "value"))
            .where(F.col("value").isNotNull()))


def class_counts(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per class: ``by..., label, n``."""
    return labelled.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n"))


def feature_counts(labelled: DataFrame, by: Sequence[str] = (), vec: str = "features") -> DataFrame:
    """The sparse contingency table ``by..., pos, value, label, n``.

    Combinations that never occur have no row; equal values at different
    positions are counted apart."""
    return (cells(labelled, by, vec)
            .groupBy(*by, "pos", "value", "label")
            .agg(F.count(F.lit(1)).alias("n")))


def counted_vectors(labelled: DataFrame, by: Sequence[str] = (), vec: str = "features") -> DataFrame:
    """``by..., features, label, n``: equal rows once, with their number.

    Written once, this small table stands in for the rows: models, vectors to
    score and tallies all follow from it."""
    return labelled.groupBy(*by, vec, "label").agg(F.count(F.lit(1)).alias("n"))


def count_rows(labelled: DataFrame, by: Sequence[str] = (), vec: str = "features",
               weight: str | None = None) -> DataFrame:
    """Class and feature counts in one aggregation:
    ``by..., kind, pos, value, label, n``.  ``weight`` names a column telling
    how many rows each row stands for.

    Every row is exploded into its non-null cells plus one class cell, so a
    single scan and a single shuffle produce both tables; kind is
    ``'class'`` (pos and value null) or ``'value'``."""
    class_cell = F.array(F.lit(None).cast("string"))
    times = F.lit(1).cast("long") if weight is None else F.col(weight)
    exploded = (labelled
                .select(*by, "label", times.alias("_times"),
                        F.posexplode(F.concat(class_cell, vec)).alias("pos", "value"))
                .where((F.col("pos") == 0) | F.col("value").isNotNull()))
    counts = exploded.groupBy(*by, "pos", "value", "label").agg(F.sum("_times").alias("n"))
    is_class = F.col("pos") == 0
    return counts.select(*by, F.when(is_class, "class").otherwise("value").alias("kind"),
                         F.when(~is_class, F.col("pos") - 1).alias("pos"), "value", "label", "n")


def pooled_pairs(labelled: DataFrame, vec: str = "features") -> DataFrame:
    """One row per feature occurrence, position dropped: ``value, label``.

    Repeats within a row are kept."""
    return (labelled.select("label", F.explode(vec).alias("value"))
            .where(F.col("value").isNotNull())
            .select("value", "label"))


def pooled_counts(labelled: DataFrame, vec: str = "features") -> DataFrame:
    """``value, label, n``: occurrences of a value with a class at any position."""
    return pooled_pairs(labelled, vec).groupBy("value", "label").agg(F.count(F.lit(1)).alias("n"))


def vector_counts(labelled: DataFrame, by: Sequence[str] = (), vec: str = "features") -> DataFrame:
    """``by..., features, n, labels``: how often each vector occurs and with
    how many distinct label texts."""
    per_label = labelled.groupBy(*by, vec, "label").agg(F.count(F.lit(1)).alias("n"))
    return per_label.groupBy(*by, vec).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("labels"))


def distinct_vectors(labelled: DataFrame, by: Sequence[str] = (), vec: str = "features") -> DataFrame:
    """Each distinct feature vector once, so it is scored once."""
    return labelled.select(*by, vec).distinct()
