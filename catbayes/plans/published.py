"""Jobs over published probability tables: parse each version from its text
lines, score held-out lines with every version, tally them and compare
consecutive versions key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.operators import counting
from catbayes.operators.evaluation import mark_correct, verdict_counts
from catbayes.operators.scoring import best_class
from catbayes.plans.common import labelled
from catbayes.sources.count_lines import parse_probability_lines
from catbayes.sources.lines import read_table
from catbayes.sources.storage import run_folder

KEY = ["kind", "pos", "value", "label"]


def published_rows(lines: DataFrame) -> DataFrame:
    """``model, kind, pos, value, label, p`` from probability-table lines.

    A key given twice keeps the line with the larger ``line_no`` (the max of
    a (line_no, p) struct per key, combined map-side)."""
    parsed = parse_probability_lines(lines).where("accepted")
    latest = parsed.groupBy("model", *KEY).agg(F.max(F.struct("line_no", "p")).alias("_last"))
    return latest.select("model", *KEY, F.col("_last.p").alias("p"))


def load_published_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every published version's priors and likelihoods; the number of
    ignored lines per version is written as a report."""
    out = out_dir or run_folder(spark, "load_published_model")
    lines = read_table(spark, tables_dir, "model_lines")
    (parse_probability_lines(lines).groupBy("model")
     .agg(F.count(F.when(~F.col("accepted"), 1)).alias("ignored"))
     .write.parquet(f"{out}/ignored_report"))
    return published_rows(lines)


def published_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted test lines classified by each published version:
    ``model, line_id, features, label, prediction, correct``."""
    rows = published_rows(read_table(spark, tables_dir, "model_lines"))
    priors = rows.where(F.col("kind") == "class").select("model", "label", F.col("p").alias("prior"))
    likelihoods = rows.where(F.col("kind") == "value").select("model", "pos", "value", "label", "p")
    test = labelled(spark, tables_dir, "test_lines", ("line_id",))
    versions = rows.agg(F.collect_set("model").alias("models"))  # one row for all vectors
    vectors = (counting.distinct_vectors(test).join(F.broadcast(versions))
               .withColumn("model", F.explode("models")).drop("models"))
    preds = best_class(vectors, priors, likelihoods, by=["model"])
    # Each version's predictions are joined back to the test lines on the vector.
    return mark_correct(test.join(preds.select("model", "features", "prediction"), "features"))


def score_with_published_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``model, line_id, prediction, correct``; verdict lines are written per
    version."""
    out = out_dir or run_folder(spark, "score_with_published_model")
    verdicts = published_verdicts(spark, tables_dir)
    verdicts.write.partitionBy("model").parquet(f"{out}/verdicts")
    result = spark.read.schema(verdicts.schema).parquet(f"{out}/verdicts")
    (result.select("model", F.concat(F.array_join("features", "\t"), F.lit("\t"),
                                     F.when(F.col("correct"), "true").otherwise("false")).alias("value"))
     .write.partitionBy("model").text(f"{out}/verdict_lines"))
    return result.select("model", "line_id", "prediction", "correct")


def evaluate_published_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verdict_counts(published_verdicts(spark, tables_dir), ["model"])


def model_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive versions (in name order) compared key by key: one row per
    key present in either, with the earlier and the later probability."""
    rows = published_rows(read_table(spark, tables_dir, "model_lines"))
    versions = rows.select("model").distinct()
    pairs = versions.select(F.col("model").alias("from_model"),
                            F.lead("model").over(Window.orderBy("model")).alias("to_model")) \
        .where(F.col("to_model").isNotNull())
    old = rows.join(pairs, rows["model"] == pairs["from_model"]).select(
        "from_model", "to_model", *KEY, F.col("p").alias("old_p"), F.lit(None).cast("double").alias("new_p"))
    new = rows.join(pairs, rows["model"] == pairs["to_model"]).select(
        "from_model", "to_model", *KEY, F.lit(None).cast("double").alias("old_p"), F.col("p").alias("new_p"))
    return (old.unionByName(new)
            .groupBy("from_model", "to_model", *KEY)
            .agg(F.max("old_p").alias("old_p"), F.max("new_p").alias("new_p")))
