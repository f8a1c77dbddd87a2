"""Data-quality and attribute profiling jobs over the landed line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.functions.columns import split_fields
from catbayes.operators import counting
from catbayes.operators.parse import parse_labelled, split_last_comma
from catbayes.plans.common import labelled
from catbayes.sources.count_lines import parse_count_lines
from catbayes.sources.lines import read_table
from catbayes.sources.storage import run_folder


def attribute_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position of the accepted training lines: lines with a feature
    there, distinct values, ``'?'`` markers, empty values and the most
    common value (ties to the smallest)."""
    cells = counting.cells(labelled(spark, tables_dir, "train_lines", ()), extra=())
    per_value = cells.groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("pos").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value") == "?", F.col("n"))), F.lit(0)).alias("marked"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("empty_values"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"))
    return prof.select("pos", "lines", "distinct_values", F.col("marked").cast("bigint").alias("marked"),
                       F.col("empty_values").cast("bigint").alias("empty_values"),
                       F.col("top.value").alias("top_value"), (-F.col("top.neg")).alias("top_n"))


def unseen_test_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position of the accepted test lines: lines, lines whose value
    never occurs at that position in training, and distinct such values."""
    seen = (counting.cells(labelled(spark, tables_dir, "train_lines", ()), extra=())
            .select("pos", "value").distinct().withColumn("seen", F.lit(True)))
    test = (counting.cells(labelled(spark, tables_dir, "test_lines", ()), extra=())
            .groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n")))
    joined = test.join(seen, ["pos", "value"], "left")
    unseen = F.col("seen").isNull()
    return joined.groupBy("pos").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(unseen, F.col("n"))), F.lit(0)).cast("bigint").alias("unseen_lines"),
        F.count(F.when(unseen, 1)).alias("unseen_values"))


def informative_values(spark: SparkSession, tables_dir: str, top: int = 10,
                       min_support: int = 100) -> DataFrame:
    """Per class, the ``top`` (pos, value) pairs seen at least
    ``min_support`` times whose occurrences fall most in that class.

    Ranked in two stages -- first within (label, pos), then among the few
    survivors per label -- so no window ever holds a label's whole
    candidate list."""
    fc = counting.feature_counts(labelled(spark, tables_dir, "train_lines", ()))
    m = fc.groupBy("pos", "value").agg(F.sum("n").alias("m")).where(F.col("m") >= min_support)
    cand = fc.join(m, ["pos", "value"]).withColumn("share", F.col("n") / F.col("m"))
    order = [F.desc("share"), F.asc("pos"), F.asc("value")]
    stage1 = cand.withColumn("_r", F.row_number().over(Window.partitionBy("label", "pos").orderBy(*order))) \
        .where(F.col("_r") <= top)
    ranked = stage1.withColumn("rank_no", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
    return ranked.where(F.col("rank_no") <= top).select("label", "rank_no", "pos", "value", "share", "n")


def attribute_mutual_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual information (natural log) between each position's value and
    the class, over the lines that have a feature at that position."""
    return mutual_information(counting.feature_counts(labelled(spark, tables_dir, "train_lines", ())))


def mutual_information(fc: DataFrame) -> DataFrame:
    """``pos, lines, mi`` from counts ``pos, value, label, n``.  Products of
    counts exceed 64-bit integers, so they are taken in floating point."""
    nv = fc.groupBy("pos", "value").agg(F.sum("n").alias("nv"))
    nc = fc.groupBy("pos", "label").agg(F.sum("n").alias("nc"))
    total = fc.groupBy("pos").agg(F.sum("n").alias("M"))
    joined = fc.join(nv, ["pos", "value"]).join(nc, ["pos", "label"]).join(total, "pos")
    term = (F.col("n") / F.col("M")) * F.ln(
        F.col("n").cast("double") * F.col("M") / (F.col("nv").cast("double") * F.col("nc")))
    return joined.groupBy("pos").agg(F.first("M").alias("lines"), F.sum(term).alias("mi"))


def _verdict_rule(df: DataFrame) -> DataFrame:
    return df.select("line_id", (F.size(split_fields("value")) >= 2).alias("accepted"))


def reject_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines read and rejected per input table under its validation rule;
    the rejected lines' identifiers are written to a quarantine per table."""
    out = out_dir or run_folder(spark, "reject_report")
    checks = {
        "train_lines": parse_labelled(read_table(spark, tables_dir, "train_lines"), keep=["line_id"]),
        "test_lines": parse_labelled(read_table(spark, tables_dir, "test_lines"), keep=["line_id"]),
        "prediction_lines": parse_labelled(read_table(spark, tables_dir, "prediction_lines"), keep=["line_id"]),
        "survey_lines": split_last_comma(read_table(spark, tables_dir, "survey_lines"), keep=["line_id"]),
        "count_shards": parse_count_lines(read_table(spark, tables_dir, "count_shards")),
        "verdict_lines": _verdict_rule(read_table(spark, tables_dir, "verdict_lines")),
    }
    report = None
    for source, df in checks.items():
        ids = ["shard", "line_no"] if source == "count_shards" else ["line_id"]
        df.where(~F.col("accepted")).select(*ids).write.parquet(f"{out}/quarantine/{source}")
        part = df.agg(F.count(F.lit(1)).alias("lines"),
                      F.count(F.when(~F.col("accepted"), 1)).alias("rejected")) \
            .select(F.lit(source).alias("source"), "lines", "rejected")
        report = part if report is None else report.unionByName(part)
    return report


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated line texts per landed table: lines, distinct texts, texts
    occurring more than once and extra copies."""
    report = None
    for source in ("train_lines", "test_lines", "survey_lines"):
        per_text = read_table(spark, tables_dir, source).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        part = per_text.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
                            F.count(F.lit(1)).alias("distinct_texts"),
                            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_texts")) \
            .select(F.lit(source).alias("source"), "lines", "distinct_texts", "repeated_texts",
                    (F.col("lines") - F.col("distinct_texts")).alias("extra_copies"))
        report = part if report is None else report.unionByName(part)
    return report
