"""The categorical naive Bayes model, kept as counts.

A model is two count tables -- rows per class and the sparse
(position, value, class) contingency table.  Priors and likelihoods are
derived from them lazily, which is what makes models mergeable: adding the
counts of two training sets key by key gives exactly the model of their union.

The default likelihood divides ``n(pos, value, class)`` by ``S(class)``, the
number of features on that class's rows over *all* positions.  On rectangular
data this is the textbook estimate divided by the row width; it only cancels
when every class matches equally many positions, so it changes predictions and
is kept on purpose.  ``denominator="class_rows"`` gives the textbook
``n(pos, value, class) / n(class)``.

Every table may carry ``by`` columns that name independent models (folds,
sites, versions); all formulas are then applied per ``by`` group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.operators import counting
from catbayes.sources.storage import run_folder, written


def _share(df: DataFrame, by: Sequence[str], num: str = "n") -> DataFrame:
    """``num`` divided by its sum over each ``by`` group of the (small)
    class table -- one row per class, so the window holds a handful of rows."""
    total = F.sum(num).over(Window.partitionBy(*by)) if by else F.sum(num).over(Window.partitionBy())
    return df.withColumn("prior", F.col(num) / total)


@dataclass(frozen=True)
class CountModel:
    classes: DataFrame            # by..., label, n
    features: DataFrame           # by..., pos, value, label, n
    by: tuple[str, ...] = field(default=())

    # -- construction -----------------------------------------------------
    @classmethod
    def fit(cls, labelled: DataFrame, by: Sequence[str] = (), vec: str = "features",
            weight: str | None = None) -> "CountModel":
        """Count a labelled DataFrame (``features array<string>``, ``label``);
        each row counts as often as its ``weight`` says, else once.

        Class and feature counts come from one scan and one aggregation: each
        row contributes its cells plus one class cell (position -1).  That
        count table is written at once, and everything derived from the model
        starts from the written copy, so the rows are never counted again."""
        by = tuple(by)
        folder = run_folder(labelled.sparkSession, "model-counts")
        return cls.from_count_rows(written(counting.count_rows(labelled, by, vec, weight), f"{folder}/counts"), by)

    def merge(self, other: "CountModel") -> "CountModel":
        """Add the counts of two models key by key."""
        keys_c = [*self.by, "label"]
        keys_f = [*self.by, "pos", "value", "label"]
        classes = self.classes.unionByName(other.classes).groupBy(*keys_c).agg(F.sum("n").alias("n"))
        features = self.features.unionByName(other.features).groupBy(*keys_f).agg(F.sum("n").alias("n"))
        return CountModel(classes, features, self.by)

    # -- derived tables ---------------------------------------------------
    def priors(self) -> DataFrame:
        """``by..., label, n, prior`` with prior = n(c) / N, unsmoothed."""
        return _share(self.classes, self.by)

    def feature_totals(self) -> DataFrame:
        """``by..., label, S``: features counted on each class's rows."""
        return self.features.groupBy(*self.by, "label").agg(F.sum("n").alias("S"))

    def likelihoods(self, denominator: str = "features") -> DataFrame:
        """``by..., pos, value, label, n, p``.

        The denominator table has one row per class and is joined by key;
        Spark broadcasts it when its measured size allows."""
        if denominator == "features":
            den = self.feature_totals().withColumnRenamed("S", "_den")
        elif denominator == "class_rows":
            den = self.classes.withColumnRenamed("n", "_den")
        else:
            raise ValueError(f"unknown denominator {denominator!r}")
        return (self.features.join(den, [*self.by, "label"], "left")
                .select(*self.by, "pos", "value", "label", "n",
                        (F.col("n") / F.col("_den")).alias("p")))

    def table(self, denominator: str = "features") -> DataFrame:
        """The probability table: ``by..., pos, value, label, n, p, prior``,
        one row per (pos, value, label) that occurs."""
        pri = self.priors().select(*self.by, "label", "prior")
        return self.likelihoods(denominator).join(pri, [*self.by, "label"], "left")

    def scoring_tables(self, denominator: str = "features") -> tuple[DataFrame, DataFrame]:
        """``(priors, likelihoods)`` in the shape the scorers take."""
        pri = self.priors().select(*self.by, "label", "prior")
        lik = self.likelihoods(denominator).select(*self.by, "pos", "value", "label", "p")
        return pri, lik

    def count_rows(self) -> DataFrame:
        """Both count tables in one: ``by..., kind, pos, value, label, n`` with
        kind ``'class'`` (pos and value null) or ``'value'``."""
        cls_rows = self.classes.select(
            *self.by, F.lit("class").alias("kind"), F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast("string").alias("value"), "label", "n")
        val_rows = self.features.select(*self.by, F.lit("value").alias("kind"), "pos", "value", "label", "n")
        return cls_rows.unionByName(val_rows)

    @classmethod
    def from_count_rows(cls, rows: DataFrame, by: Sequence[str] = ()) -> "CountModel":
        by = tuple(by)
        classes = rows.where(F.col("kind") == "class").select(*by, "label", "n")
        features = rows.where(F.col("kind") == "value").select(*by, "pos", "value", "label", "n")
        return cls(classes, features, by)

    # -- storage ----------------------------------------------------------
    def save(self, path: str, mode: str = "errorifexists") -> "CountModel":
        """Write the counts (one table of class and value rows), priors and
        likelihoods as Parquet tables under ``path`` and return the model
        read back from them.  The counts are written first and the derived
        tables computed from the written counts, so the training data is
        scanned once.  An existing model is replaced only with
        ``mode="overwrite"``."""
        self.count_rows().write.mode(mode).parquet(f"{path}/counts")
        saved = CountModel.load(self.classes.sparkSession, path, self.by)
        saved.priors().write.mode(mode).parquet(f"{path}/priors")
        saved.likelihoods().write.mode(mode).parquet(f"{path}/likelihoods")
        return saved

    @classmethod
    def load(cls, spark: SparkSession, path: str, by: Sequence[str] = ()) -> "CountModel":
        return cls.from_count_rows(spark.read.parquet(f"{path}/counts"), by)


@dataclass(frozen=True)
class ProbabilityTable:
    """Models given by their priors and likelihoods alone, as rows of
    ``by..., kind, pos, value, label, p``; they can score but not be merged."""

    rows: DataFrame
    by: tuple[str, ...] = field(default=())

    def scoring_tables(self, denominator: str = "features") -> tuple[DataFrame, DataFrame]:
        return (self.rows.where("kind = 'class'").select(*self.by, "label", F.col("p").alias("prior")),
                self.rows.where("kind = 'value'").select(*self.by, "pos", "value", "label", "p"))


def probability_rows(model: CountModel) -> DataFrame:
    """The probability table in the two-kind layout of the text files:
    ``by..., kind, pos, value, label, n, p``, where class rows carry the
    prior and value rows the likelihood."""
    by = model.by
    pri = model.priors().select(
        *by, F.lit("class").alias("kind"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("value"), "label", "n", F.col("prior").alias("p"))
    lik = model.likelihoods().select(*by, F.lit("value").alias("kind"), "pos", "value", "label", "n", "p")
    return pri.unionByName(lik)
