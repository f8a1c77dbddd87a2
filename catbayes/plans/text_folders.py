"""Training and evaluating from folders of text files.

Every step reads text and leaves text: labelled lines become count lines, these
a probability table, and the table scores the test lines.  So a run can be
inspected, or taken up by other programs, after each step.

A line ends at a line feed, a carriage return or both together, whatever file
it is in; how lines are dealt over files and folders makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.functions.columns import ATTR_PREFIX, CLASS_TAG, TAB, split_fields, utc_month_start
from catbayes.operators import counting
from catbayes.operators.model import CountModel, ProbabilityTable, probability_rows
from catbayes.operators.parse import parse_labelled
from catbayes.plans.common import classify_counted
from catbayes.sources.count_lines import parse_count_lines, parse_probability_lines
from catbayes.sources.lines import read_table, read_text_lines, write_tsv
from catbayes.sources.storage import run_folder, written


def counted_text(spark: SparkSession, paths: str | list[str], out_dir: str) -> DataFrame:
    """The labelled lines of all text files under ``paths``, equal ones once:
    ``features, label, n``.  Lines that cannot be parsed are written to
    ``out_dir/rejected`` with their file."""
    parsed = parse_labelled(read_text_lines(spark, paths).withColumn("line", F.col("value")))
    kept = [F.when(~F.col("accepted"), F.col(c)).alias(c) for c in ("file", "line")]
    counted = written(parsed.select(*kept, "accepted", "features", "label")
                      .groupBy("accepted", "file", "line", "features", "label").agg(F.count("*").alias("n")),
                      f"{out_dir}/counted")
    counted.where("NOT accepted").select("file", "line", "n").write.parquet(f"{out_dir}/rejected")
    return counted.where("accepted").select("features", "label", "n")


def write_model_lines(rows: DataFrame, number: str, path: str) -> None:
    """Class lines ``CLASS, label, number`` and value lines ``value, attr<pos>,
    label, number``, each kind in a folder of its own."""
    write_tsv(rows.where("kind = 'class'"), [F.lit(CLASS_TAG), "label", number], f"{path}/classes",
              refused_path=f"{path}-refused/classes")
    write_tsv(rows.where("kind = 'value'"), ["value", F.concat(F.lit(ATTR_PREFIX), "pos"), "label", number],
              f"{path}/values", refused_path=f"{path}-refused/values")


def read_text_model(spark: SparkSession, path: str) -> CountModel:
    """The model of count lines written by :func:`write_model_lines`."""
    return CountModel.from_count_rows(parse_count_lines(read_text_lines(spark, path), ()).where("accepted"))


def read_probability_lines(spark: SparkSession, path: str) -> ProbabilityTable:
    return ProbabilityTable(parse_probability_lines(read_text_lines(spark, path), ()).where("accepted"))


def evaluate_text(spark: SparkSession, train: str | list[str], test: str | list[str], out_dir: str) -> DataFrame:
    """Train on the text files under ``train``, classify those under ``test``
    and tally the verdicts: ``correct, n``.

    Under ``out_dir`` it leaves count lines, the probability table, one
    verdict line for each test line and the tally, all as text."""
    counts = counting.count_rows(counted_text(spark, train, f"{out_dir}/train"), weight="n")
    write_model_lines(written(counts, f"{out_dir}/train/counts"), "n", f"{out_dir}/counts")
    model = read_text_model(spark, f"{out_dir}/counts")
    write_model_lines(probability_rows(model), "p", f"{out_dir}/probabilities")
    verdicts = classify_counted(counted_text(spark, test, f"{out_dir}/test"),
                                read_probability_lines(spark, f"{out_dir}/probabilities"))

    verdict = F.when(F.col("correct"), "true").otherwise("false")
    line = F.concat(F.array_join("features", TAB), F.lit(TAB), verdict)
    (verdicts.select(F.explode(F.sequence(F.lit(1).cast("long"), "n")), line.alias("value")).select("value")
     .write.text(f"{out_dir}/verdicts"))
    tally = spark.read.text(f"{out_dir}/verdicts").groupBy(
        F.element_at(split_fields("value"), -1).alias("verdict")).agg(F.count("*").alias("n"))
    write_tsv(tally, ["verdict", "n"], f"{out_dir}/tally")
    fields = spark.read.text(f"{out_dir}/tally").select(split_fields("value").alias("f"))
    return fields.select((F.get("f", 0) == "true").alias("correct"), F.get("f", 1).cast("long").alias("n"))


def evaluate_text_folders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training and test lines as text files, a folder for each
    month of landing, and evaluate from these files alone."""
    out = out_dir or run_folder(spark, "evaluate_text_folders")
    for name in ("train_lines", "test_lines"):
        (read_table(spark, tables_dir, name).select("value", utc_month_start("landed_at").alias("landed"))
         .write.partitionBy("landed").text(f"{out}/{name}"))
    return evaluate_text(spark, f"{out}/train_lines", f"{out}/test_lines", f"{out}/run")
