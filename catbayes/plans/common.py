"""Shared steps of the jobs: loading and parsing line tables, training the
model and classifying held-out lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.operators import counting
from catbayes.operators.evaluation import attach_predictions, mark_correct
from catbayes.operators.model import CountModel, ProbabilityTable
from catbayes.operators.parse import accepted_lines, parse_labelled
from catbayes.operators.scoring import best_class
from catbayes.sources.lines import read_table

LINE_COLUMNS = ["line_id", "src", "landed_at"]


def parsed_lines(spark: SparkSession, tables_dir: str, name: str,
                 keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """All rows of a labelled-line table with ``accepted, features, label``."""
    return parse_labelled(read_table(spark, tables_dir, name), keep=list(keep))


def labelled(spark: SparkSession, tables_dir: str, name: str,
             keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Accepted rows of a labelled-line table: ``keep..., features, label``."""
    return accepted_lines(parsed_lines(spark, tables_dir, name, keep))


def classify(train: DataFrame, test: DataFrame, by: Sequence[str] = (),
             denominator: str = "features", unseen: str = "skip",
             model: CountModel | None = None) -> DataFrame:
    """Test rows with ``prediction`` and ``correct`` added.

    Each distinct test vector is scored once and the prediction is joined
    back to every row carrying it."""
    model = CountModel.fit(train, by) if model is None else model
    pri, lik = model.scoring_tables(denominator)
    vectors = counting.distinct_vectors(test, by)
    preds = best_class(vectors, pri, lik, by, unseen=unseen)
    return mark_correct(attach_predictions(test, preds, by))


def classify_counted(counted: DataFrame, model: CountModel | ProbabilityTable, denominator: str = "features") -> DataFrame:
    """``by..., features, label, n`` (see ``counting.counted_vectors``) with
    ``prediction`` and ``correct`` added.  Each vector carries its labels along,
    so that predictions need not be joined back."""
    key = [*model.by, "features"]
    rows = F.collect_list(F.struct(*(c for c in counted.columns if c not in key))).alias("_rows")
    found = best_class(counted.groupBy(*key).agg(rows), *model.scoring_tables(denominator), model.by, keep=["_rows"])
    return mark_correct(found.select(*key, "prediction", F.inline("_rows")).select(*counted.columns, "prediction"))


def holdout_verdicts(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ("line_id",),
                     denominator: str = "features", unseen: str = "skip") -> DataFrame:
    """Accepted test lines classified by the model of the training lines."""
    train = labelled(spark, tables_dir, "train_lines", ())
    test = labelled(spark, tables_dir, "test_lines", keep)
    return classify(train, test, denominator=denominator, unseen=unseen)


def verdict_text(df: DataFrame) -> DataFrame:
    """``features<TAB>true|false`` lines, as the scoring job writes them."""
    return df.select(F.concat(F.array_join("features", "\t"), F.lit("\t"),
                              F.when(F.col("correct"), "true").otherwise("false")).alias("value"))
