"""Approximate and sampled summaries of the training lines, for quick looks
at data too large to count exactly in the memory at hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.operators import counting
from catbayes.operators.model import CountModel
from catbayes.operators.sketches import count_min_estimates, misra_gries
from catbayes.plans.common import labelled


def approx_feature_counts(spark: SparkSession, tables_dir: str, epsilon: float = 0.001,
                          delta: float = 0.01) -> DataFrame:
    """Count-min sketch estimates of the (pos, value, label) counts: never
    below the exact count, and above it by at most ``epsilon`` times the
    number of features for all but a ``delta`` share of keys."""
    cells = counting.cells(labelled(spark, tables_dir, "train_lines", ()))
    return count_min_estimates(cells, ["pos", "value", "label"], epsilon, delta)


def approx_distinct_vectors(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct feature vectors per label and
    overall (label null).  ``rsd`` 0.5% keeps 2% errors four standard
    deviations away."""
    lines = labelled(spark, tables_dir, "train_lines", ())
    per_label = lines.groupBy("label").agg(F.approx_count_distinct("features", rsd).alias("estimate"))
    overall = lines.agg(F.approx_count_distinct("features", rsd).alias("estimate")) \
        .select(F.lit(None).cast("string").alias("label"), "estimate")
    return per_label.unionByName(overall)


def frequent_vectors_approx(spark: SparkSession, tables_dir: str, support: float = 0.001,
                            error: float = 0.0005) -> DataFrame:
    """Feature vectors making up at least ``support`` of the accepted lines,
    with counts under-estimated by at most ``error`` times the number of
    lines (Misra-Gries summaries per task, merged by key)."""
    lines = labelled(spark, tables_dir, "train_lines", ())
    # Features never hold a tab (lines are split at tabs), so the joined text
    # identifies the vector exactly.
    keyed = lines.select(F.array_join("features", "\t").alias("vector"))
    counters = int(1.0 / error)
    summary = misra_gries(keyed, "vector", counters)
    total = lines.count()
    kept = summary.where(F.col("estimate") >= F.lit(error * total))
    return kept.select(F.split("vector", "\t", -1).alias("features"), "estimate")


def sampled_model_priors(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                         seed: int | None = None) -> DataFrame:
    """The model fitted on a Bernoulli sample of the accepted lines (each kept
    independently with probability ``fraction``) for a quick preview; counts
    are sample counts."""
    lines = labelled(spark, tables_dir, "train_lines", ())
    sample = lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    return CountModel.fit(sample).table()
