"""Choosing which model to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.operators import counting
from catbayes.operators.model import CountModel, ProbabilityTable, probability_rows
from catbayes.plans.common import classify_counted, labelled
from catbayes.plans.published import published_rows
from catbayes.plans.text_folders import write_model_lines
from catbayes.sources.lines import read_table
from catbayes.sources.storage import run_folder, written

COLUMNS = ["candidate", "kind", "pos", "value", "label", "p"]


def compare_models(new: CountModel, published_lines: DataFrame, test: DataFrame, out_dir: str) -> DataFrame:
    """Classify ``test`` (features, label) with a new model and with every
    model named in ``published_lines`` (model, line_no, value), and publish the
    one with the most correct lines under ``out_dir/published``.

    Returns ``model, n, correct, accuracy, only_this, only_new, chosen``; the
    new model's name is null.  ``only_this`` counts the lines that a model gets
    right and the new one wrong, ``only_new`` the reverse."""
    # Names are marked, so that the new model has a key that no name can take.
    key = F.concat(F.lit("="), "model").alias("candidate")
    rows = written(published_rows(published_lines).select(key, *COLUMNS[1:]).unionByName(
        probability_rows(new).withColumn("candidate", F.lit("")).select(COLUMNS)), f"{out_dir}/candidates")
    named = published_lines.select("model", key).distinct().unionByName(
        published_lines.sparkSession.createDataFrame([(None, "")], "model string, candidate string"))

    counted = counting.counted_vectors(test)
    candidates = named.agg(F.collect_set("candidate").alias("candidates"))  # one row for all vectors
    each = written(counted.join(F.broadcast(candidates)).withColumn("candidate", F.explode("candidates"))
                   .drop("candidates"), f"{out_dir}/vectors")
    verdicts = written(classify_counted(each, ProbabilityTable(rows, ("candidate",))), f"{out_dir}/verdicts")
    of_new = verdicts.where("candidate = ''").select("features", "label", F.col("correct").alias("new"))

    def lines(condition: str) -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    tally = verdicts.join(of_new, ["features", "label"]).groupBy("candidate").agg(
        lines("true").alias("n"), lines("correct").alias("correct"), lines("correct AND NOT new").alias("only_this"),
        lines("new AND NOT correct").alias("only_new"))
    best = Window.orderBy(F.desc("correct"), F.col("model").isNotNull(), F.desc("model"))
    result = written(
        named.join(tally, "candidate", "left").fillna(0, ["n", "correct", "only_this", "only_new"])
        .withColumn("accuracy", F.try_divide("correct", "n").cast("double"))
        .withColumn("chosen", F.row_number().over(best) == 1), f"{out_dir}/comparison")  # one row for each model
    chosen = result.where("chosen").select("candidate")
    write_model_lines(rows.join(chosen, "candidate", "semi"), "p", f"{out_dir}/published")
    return result.select("model", "n", "correct", "accuracy", "only_this", "only_new", "chosen")


def promote_best_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the model of the training lines with the published ones on the
    test lines and publish the best."""
    return compare_models(CountModel.fit(labelled(spark, tables_dir, "train_lines", ())),
                          read_table(spark, tables_dir, "model_lines"),
                          labelled(spark, tables_dir, "test_lines", ()),
                          out_dir or run_folder(spark, "promote_best_model"))
