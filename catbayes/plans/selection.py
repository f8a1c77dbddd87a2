"""Model selection: k-fold cross-validation, choosing the smoothing strength
and greedy attribute selection.

All folds are trained in one pass: the lines are counted once per fold and
the model of fold k is the total minus fold k's counts, computed on the
(small) count tables rather than by re-reading the lines k times.  Scoring
then runs once for all folds with the fold as model key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.operators import counting
from catbayes.operators.evaluation import accuracy, mark_correct
from catbayes.operators.model import CountModel
from catbayes.operators.scoring import smoothed_predictions
from catbayes.plans.common import classify_counted, labelled
from catbayes.sources.storage import run_folder, written

FOLDS = (0, 1, 2, 3, 4)
ALPHAS = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0)


def leave_fold_out(per_fold: CountModel, folds: Sequence[int], fold: str = "fold") -> CountModel:
    """The model of every fold k trained on all other folds.

    Each count row of fold f is sent to the models of the other folds, so the
    work is proportional to the count tables, not to the lines."""
    others = F.filter(F.array(*[F.lit(k) for k in folds]), lambda k: k != F.col(fold))
    rest = [c for c in per_fold.by if c != fold]

    def spread(df: DataFrame, keys: list[str]) -> DataFrame:
        return (df.select(F.explode(others).alias(fold), *rest, *keys, "n")
                .groupBy(fold, *rest, *keys).agg(F.sum("n").alias("n")))

    return CountModel(spread(per_fold.classes, ["label"]),
                      spread(per_fold.features, ["pos", "value", "label"]),
                      per_fold.by)


def folded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = labelled(spark, tables_dir, "train_lines", ("line_id",))
    return lines.withColumn("fold", (F.col("line_id") % len(FOLDS)).cast("int"))


def cross_validated_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy: fold = ``line_id % 5``.

    The lines are read once; equal vectors of a fold are counted and scored
    together."""
    vectors = written(counting.counted_vectors(folded_lines(spark, tables_dir), ["fold"]),
                      f"{run_folder(spark, 'cross-validation')}/vectors")
    models = leave_fold_out(CountModel.fit(vectors, ["fold"], weight="n"), FOLDS)
    verdicts = classify_counted(vectors, models)
    return accuracy(verdicts, ["fold"], weight="n").select("fold", "n", "correct", "accuracy")


def tune_smoothing_alpha(spark: SparkSession, tables_dir: str, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Cross-validated accuracy of additive smoothing for each strength;
    ``chosen`` marks the best, ties to the smaller strength.  All folds and
    strengths are scored in one pass."""
    vectors = written(counting.counted_vectors(folded_lines(spark, tables_dir), ["fold"]),
                      f"{run_folder(spark, 'smoothing')}/vectors")
    models = leave_fold_out(CountModel.fit(vectors, ["fold"], weight="n"), FOLDS)
    found = smoothed_predictions(counting.distinct_vectors(vectors, ["fold"]), models, alphas)
    rows = vectors.join(found, ["fold", "features"]).select("label", "n", F.inline("predictions"))
    per_alpha = accuracy(mark_correct(rows), ["alpha"], weight="n")
    best = Window.orderBy(F.desc("accuracy"), F.asc("alpha"))
    return per_alpha.select("alpha", "n", "correct", "accuracy",
                            (F.row_number().over(best) == 1).alias("chosen"))


def _masked(features: str, keep_positions: F.Column) -> F.Column:
    """The vector with positions outside ``keep_positions`` set to null (they
    then count nowhere and score nothing)."""
    return F.transform(F.col(features), lambda v, i: F.when(F.array_contains(keep_positions, i), v))


def greedy_attribute_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward selection of attribute positions by holdout accuracy
    (holdout: ``line_id % 5 = 0``).

    Each step evaluates every remaining position at once: the candidate is a
    model key, the training counts of the chosen positions plus the
    candidate form its model, and the holdout vectors are masked to the same
    positions.  Equal masked vectors are scored once, and while few positions
    are chosen there are few different ones.  The loop runs one Spark job per step and stops when no
    candidate raises accuracy strictly."""
    lines = labelled(spark, tables_dir, "train_lines", ("line_id",))
    held = F.col("line_id") % 5 == 0
    train, test = lines.where(~held), lines.where(held)
    counts = CountModel.fit(train)
    held_out = written(counting.counted_vectors(test), f"{run_folder(spark, 'attribute-selection')}/vectors")
    classes = counts.classes
    features = counts.features
    positions = sorted(r[0] for r in features.select("pos").distinct().collect())

    def evaluate(chosen: list[int], candidates: list[int]) -> list[tuple[int, float]]:
        cand = F.explode(F.array(*[F.lit(c) for c in candidates])).alias("cand")
        keep = F.array_union(F.array(*[F.lit(p) for p in chosen]).cast("array<int>"),
                             F.array(F.col("cand")))
        cls = classes.select(cand, "label", "n")
        feats = (features.select(cand, "pos", "value", "label", "n")
                 .where(F.array_contains(keep, F.col("pos"))))
        model = CountModel(cls, feats, ("cand",))
        masked = held_out.select("label", "n", "features", cand).withColumn("features", _masked("features", keep))
        vectors = written(masked.groupBy("cand", "features", "label").agg(F.sum("n").alias("n")),
                          f"{run_folder(spark, 'attribute-selection')}/masked")
        acc = accuracy(classify_counted(vectors, model), ["cand"], weight="n")
        return sorted(((r["cand"], r["accuracy"]) for r in acc.collect()), key=lambda t: (-t[1], t[0]))

    # With nothing chosen every vector is fully masked: priors alone decide.
    current = evaluate([], [-1])[0][1]
    chosen: list[int] = []
    steps = []
    while len(chosen) < len(positions):
        remaining = [p for p in positions if p not in chosen]
        best_pos, best_acc = evaluate(chosen, remaining)[0]
        if not best_acc > current:
            break
        chosen.append(best_pos)
        current = best_acc
        steps.append((len(chosen), best_pos, best_acc))
    return spark.createDataFrame(steps, "step int, pos int, accuracy double")
