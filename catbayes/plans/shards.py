"""Jobs over count shards: count files written by earlier counting runs at
many sites and days.  They are merged into one count table, checked for
internal consistency, turned into a probability table and combined with the
counts of the current training lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.operators.model import CountModel
from catbayes.plans.common import labelled, parsed_lines
from catbayes.sources.count_lines import parse_count_lines
from catbayes.sources.lines import read_table, writable, write_tsv
from catbayes.functions.columns import ATTR_PREFIX, CLASS_TAG
from catbayes.sources.storage import run_folder

KEY = ["kind", "pos", "value", "label"]


def parsed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_count_lines(read_table(spark, tables_dir, "count_shards"))


def merged_counts(parsed: DataFrame) -> DataFrame:
    """``kind, pos, value, label, n``: accepted count lines summed per key
    over all shards.  Partial aggregation keeps hot keys and big sites cheap."""
    return parsed.where("accepted").groupBy(*KEY).agg(F.sum("n").alias("n"))


def probability_table(counts: DataFrame) -> DataFrame:
    """``kind, pos, value, label, n, p`` from merged count rows.

    Class rows: p = n / the sum over class rows.  Value rows: p = n / S(label),
    S being the label's value-row total over all positions.  A label with
    value rows but no class row keeps its value rows, and the other way
    round."""
    classes = counts.where(F.col("kind") == "class")
    values = counts.where(F.col("kind") == "value")
    class_p = classes.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy()))
    totals = values.groupBy("label").agg(F.sum("n").alias("_S"))
    value_p = values.join(totals, "label").withColumn("p", F.col("n") / F.col("_S")).drop("_S")
    return class_p.unionByName(value_p.select(*class_p.columns))


def write_count_text(counts: DataFrame, path: str) -> None:
    """Counts back in the count-file layout, refusing unwritable keys."""
    line_cols = [F.when(F.col("kind") == "class", F.lit(CLASS_TAG)).otherwise(F.col("value")),
                 F.when(F.col("kind") == "class", F.col("label"))
                 .otherwise(F.concat(F.lit(ATTR_PREFIX), F.col("pos"))),
                 F.when(F.col("kind") == "class", F.col("n").cast("string")).otherwise(F.col("label")),
                 F.when(F.col("kind") == "value", F.col("n").cast("string"))]
    ok = writable(["label"]) & ((F.col("kind") == "class") | writable(["value"]))
    counts.where(ok).select(F.concat_ws("\t", *line_cols).alias("value")).write.text(path)


def merge_count_shards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Union every count line of every shard, parse class and feature lines
    and sum counts of equal keys.  Rejected lines are quarantined with shard
    and line number; merged counts are written as a table and as text."""
    out = out_dir or run_folder(spark, "merge_count_shards")
    parsed = parsed_shards(spark, tables_dir)
    parsed.where(~F.col("accepted")).select("shard", "line_no").write.parquet(f"{out}/quarantine")
    merged_counts(parsed).write.parquet(f"{out}/merged")
    result = spark.read.parquet(f"{out}/merged")
    write_count_text(result, f"{out}/merged_text")
    return result


def build_probability_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Priors and per-position likelihoods from the merged shard counts,
    written as a table and as probability-table text lines."""
    out = out_dir or run_folder(spark, "build_probability_table")
    probability_table(merged_counts(parsed_shards(spark, tables_dir))).write.parquet(f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    write_probability_text(result, f"{out}/text")
    return result


def write_probability_text(table: DataFrame, path: str) -> None:
    line = F.when(F.col("kind") == "class",
                  F.concat_ws("\t", F.lit(CLASS_TAG), "label", F.col("p").cast("string"))) \
        .otherwise(F.concat_ws("\t", "value", F.concat(F.lit(ATTR_PREFIX), F.col("pos")), "label",
                               F.col("p").cast("string")))
    ok = writable(["label"]) & ((F.col("kind") == "class") | writable(["value"]))
    table.where(ok).select(line.alias("value")).write.text(path)


def shard_consistency(parsed: DataFrame) -> DataFrame:
    """``shard, rejected, classes, consistent`` per shard.

    Within a shard (equal keys summed), every label with a class count must
    have feature counts summing exactly to it at every position the shard
    uses, no feature line may carry a label without a class count, and no
    line may be rejected.  Everything is aggregated per shard, label and
    position -- a few rows per shard -- before the checks are joined."""
    rejected = parsed.groupBy("shard").agg(F.count(F.when(~F.col("accepted"), 1)).alias("rejected"))
    ok = parsed.where("accepted")
    class_n = (ok.where(F.col("kind") == "class").groupBy("shard", "label")
               .agg(F.sum("n").alias("class_n")))
    pos_sums = (ok.where(F.col("kind") == "value").groupBy("shard", "label", "pos")
                .agg(F.sum("n").alias("pos_n")))
    positions = pos_sums.groupBy("shard").agg(F.count_distinct("pos").alias("positions"))
    checked = (pos_sums.join(class_n, ["shard", "label"], "full")
               .groupBy("shard", "label")
               .agg(F.first("class_n", ignorenulls=True).alias("class_n"),
                    F.count("pos").alias("label_positions"),
                    F.count(F.when(F.col("pos").isNotNull()
                                   & (F.col("class_n").isNull() | (F.col("pos_n") != F.col("class_n"))),
                                   1)).alias("bad_sums")))
    per_shard = (checked.join(positions, "shard", "left")
                 .groupBy("shard")
                 .agg(F.count(F.when(F.col("class_n").isNotNull(), 1)).alias("classes"),
                      F.count(F.when(
                          (F.col("bad_sums") > 0)
                          | (F.col("class_n").isNotNull() & (F.col("class_n") != 0)
                             & (F.col("label_positions") != F.coalesce("positions", F.lit(0)))),
                          1)).alias("problems")))
    return (rejected.join(per_shard, "shard", "left")
            .select("shard", "rejected", F.coalesce("classes", F.lit(0)).cast("bigint").alias("classes"),
                    ((F.col("rejected") == 0) & (F.coalesce("problems", F.lit(0)) == 0)).alias("consistent")))


def count_shard_consistency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every shard before merging and merge only the consistent ones;
    the held-back shards are listed apart."""
    out = out_dir or run_folder(spark, "count_shard_consistency")
    parsed = parsed_shards(spark, tables_dir)
    shard_consistency(parsed).write.parquet(f"{out}/checks")
    checks = spark.read.parquet(f"{out}/checks")
    checks.where(~F.col("consistent")).select("shard").write.parquet(f"{out}/held_back")
    good = parsed.join(checks.where("consistent").select("shard"), "shard", "left_semi")
    merged_counts(good).write.parquet(f"{out}/merged_consistent")
    return checks


def site_class_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's class mix from the class lines of the shards its runs
    wrote: ``site, label, n, share``; the site is the second part of the
    shard path."""
    parsed = parsed_shards(spark, tables_dir).where(F.col("kind") == "class")
    per = (parsed.withColumn("site", F.get(F.split("shard", "/", -1), 1))
           .groupBy("site", "label").agg(F.sum("n").alias("n")))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("site")))


def fit_shards_plus_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One model from the historical shard counts plus the counts of the
    current training lines, added key by key.  Rejected count and training
    lines are quarantined; the combined counts and the model are saved."""
    out = out_dir or run_folder(spark, "fit_shards_plus_lines")
    shards = parsed_shards(spark, tables_dir)
    shards.where(~F.col("accepted")).select("shard", "line_no").write.parquet(f"{out}/quarantine_counts")
    lines = parsed_lines(spark, tables_dir, "train_lines")
    lines.where(~F.col("accepted")).select("line_id").write.parquet(f"{out}/quarantine_lines")
    line_counts = CountModel.fit(labelled(spark, tables_dir, "train_lines", ())).count_rows()
    combined = (merged_counts(shards).unionByName(line_counts)
                .groupBy(*KEY).agg(F.sum("n").alias("n")))
    combined.write.parquet(f"{out}/combined_counts")
    counts = spark.read.parquet(f"{out}/combined_counts")
    probability_table(counts).write.parquet(f"{out}/model")
    return spark.read.parquet(f"{out}/model")
