"""Training jobs over the landed training lines: parsing, counting, fitting,
saving, exporting and merging models.

Every job takes the folder holding the tables and, optionally, a folder for
its written outputs (by default a fresh folder under the session's checkpoint
directory), and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.functions.columns import ATTR_PREFIX, CLASS_TAG
from catbayes.operators import counting
from catbayes.operators.model import CountModel, probability_rows
from catbayes.operators.parse import accepted_lines, rejected_lines
from catbayes.plans.common import labelled, parsed_lines
from catbayes.sources.lines import writable, write_tsv
from catbayes.sources.storage import run_folder


def parse_labelled_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every training line as ``line_id, accepted, features, label``; lines
    that cannot be parsed are quarantined with their ``line_id``."""
    out = out_dir or run_folder(spark, "parse_labelled_lines")
    parsed = parsed_lines(spark, tables_dir, "train_lines")
    parsed.write.parquet(f"{out}/parsed")
    result = spark.read.parquet(f"{out}/parsed")
    rejected_lines(result).write.parquet(f"{out}/quarantine")
    return result


def count_classes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted training lines per class label, ``label, n``; also written as
    ``CLASS<TAB>label<TAB>n`` lines."""
    out = out_dir or run_folder(spark, "count_classes")
    counting.class_counts(labelled(spark, tables_dir, "train_lines", ())).write.parquet(f"{out}/class_counts")
    result = spark.read.parquet(f"{out}/class_counts")
    write_tsv(result, [F.lit(CLASS_TAG), "label", "n"], f"{out}/text", refused_path=f"{out}/refused")
    return result


def count_attribute_values(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sparse contingency table ``pos, value, label, n``; also written as
    ``value<TAB>attr<pos><TAB>label<TAB>n`` lines."""
    out = out_dir or run_folder(spark, "count_attribute_values")
    counting.feature_counts(labelled(spark, tables_dir, "train_lines", ())).write.parquet(f"{out}/feature_counts")
    result = spark.read.parquet(f"{out}/feature_counts")
    write_tsv(result, ["value", F.concat(F.lit(ATTR_PREFIX), F.col("pos")), "label", "n"],
              f"{out}/text", refused_path=f"{out}/refused")
    return result


def fit_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the training lines: ``pos, value, label, n, p, prior``.

    Counts, priors and likelihoods are saved as tables so the model can be
    scored, merged or trained further."""
    out = out_dir or run_folder(spark, "fit_model")
    model = CountModel.fit(labelled(spark, tables_dir, "train_lines", ())).save(f"{out}/model")
    return model.table()


def training_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lines, accepted, rejected`` of the training lines, in one pass."""
    parsed = parsed_lines(spark, tables_dir, "train_lines", ())
    return parsed.agg(F.count(F.lit(1)).alias("lines"),
                      F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
                      F.count(F.when(~F.col("accepted"), 1)).alias("rejected"))


def training_vector_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct training vector: lines, distinct labels and whether they
    agree."""
    vc = counting.vector_counts(labelled(spark, tables_dir, "train_lines", ()))
    return vc.select("features", "n", "labels", (F.col("labels") == 1).alias("agree"))


def pooled_model(lines: DataFrame) -> DataFrame:
    """The position-free model ``kind, value, label, n, p``.

    Class rows (kind ``'class'``, value null) carry n(c) and the prior
    n(c)/N; value rows carry n(v, c) -- occurrences of v at any position on
    class-c lines -- and n(v, c)/n(c), the mean occurrences per line, which
    can exceed 1.  A value spelled ``CLASS`` is an ordinary value."""
    classes = counting.class_counts(lines)
    pri = CountModel(classes, classes.limit(0), ()).priors()
    class_rows = pri.select(F.lit("class").alias("kind"), F.lit(None).cast("string").alias("value"),
                            "label", "n", F.col("prior").alias("p"))
    pooled = counting.pooled_counts(lines)
    value_rows = (pooled.join(classes.withColumnRenamed("n", "n_c"), "label", "left")
                  .select(F.lit("value").alias("kind"), "value", "label", "n",
                          F.coalesce(F.try_divide(F.col("n"), F.col("n_c")), F.lit(0.0)).cast("double").alias("p")))
    return class_rows.unionByName(value_rows)


def train_pooled_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the position-free model and write its class list, one
    label per line."""
    out = out_dir or run_folder(spark, "train_pooled_model")
    pooled_model(labelled(spark, tables_dir, "train_lines", ())).write.parquet(f"{out}/pooled_model")
    result = spark.read.parquet(f"{out}/pooled_model")
    classes = result.where(F.col("kind") == "class")
    classes.where(writable(["label"])).select("label").write.text(f"{out}/class_list")
    return result


def export_training_stages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed lines, the exploded value-label pairs and the pooled
    counts for inspection; return the row count of each stage."""
    out = out_dir or run_folder(spark, "export_training_stages")
    lines = labelled(spark, tables_dir, "train_lines", ("line_id",))
    lines.write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    counting.pooled_pairs(parsed).write.parquet(f"{out}/pairs")
    counting.pooled_counts(parsed).write.parquet(f"{out}/pooled")
    stages = [(name, spark.read.parquet(f"{out}/{name}")) for name in ("parsed", "pairs", "pooled")]
    result = None
    for name, df in stages:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        result = part if result is None else result.unionByName(part)
    return result


def sorted_count_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature counts as ``value<TAB>attr<pos><TAB>label<TAB>n`` lines in key
    order (pos, then value and label in byte order), numbered from 1.

    The order is a global range-partitioned sort; line numbers are the rank
    in that order, computed from per-partition offsets rather than a single
    window, so no task ever holds all lines."""
    out = out_dir or run_folder(spark, "sorted_count_lines")
    counts = counting.feature_counts(labelled(spark, tables_dir, "train_lines", ()))
    ok = writable(["value", "label"])
    counts.where(~ok).write.parquet(f"{out}/refused")
    lines = counts.where(ok).select(
        "pos", "value", "label",
        F.concat_ws("\t", "value", F.concat(F.lit(ATTR_PREFIX), F.col("pos")), "label",
                    F.col("n").cast("string")).alias("line"))
    numbered = number_in_order(lines, ["pos", "value", "label"], f"{out}/ranged")
    numbered.write.parquet(f"{out}/numbered")
    result = spark.read.parquet(f"{out}/numbered")
    result.orderBy("line_no").select("line").write.text(f"{out}/text")
    return result.select("line_no", "line")


def number_in_order(df: DataFrame, order_cols: list[str], scratch: str) -> DataFrame:
    """Add ``line_no`` = 1-based rank in ``order_cols`` order (keys unique).

    Rows are range-partitioned and written once to ``scratch`` with their
    partition number, so the numbering below reads a fixed copy even if
    tasks are retried.  Each partition's offset is the row count of the
    partitions before it (a table of one row per partition) and the rank is
    the offset plus the row's place inside its own partition."""
    spark = df.sparkSession
    (df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id())
     .write.parquet(scratch))
    staged = spark.read.parquet(scratch)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    return (staged.withColumn("_local", local)
            .join(offsets, "_part")
            .select((F.col("_offset") + F.col("_local")).cast("bigint").alias("line_no"), *df.columns))


def save_and_reload_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the trained model with its counts, read it back from storage and
    return it.  Saving over an existing model is refused unless
    ``mode="overwrite"`` is passed to :meth:`CountModel.save`."""
    out = out_dir or run_folder(spark, "save_and_reload_model")
    path = f"{out}/model"
    CountModel.fit(labelled(spark, tables_dir, "train_lines", ())).save(path)
    pri = spark.read.parquet(f"{path}/priors").select("label", "prior")
    lik = spark.read.parquet(f"{path}/likelihoods")
    return lik.join(pri, "label", "left").select("pos", "value", "label", "n", "p", "prior")


def merge_half_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the even and odd ``line_id`` halves apart, save both, merge their
    counts and return (and save) the merged model, which equals the model of
    all lines."""
    out = out_dir or run_folder(spark, "merge_half_models")
    lines = labelled(spark, tables_dir, "train_lines", ("line_id",))
    even = CountModel.fit(lines.where(F.col("line_id") % 2 == 0)).save(f"{out}/even")
    odd = CountModel.fit(lines.where(F.col("line_id") % 2 != 0)).save(f"{out}/odd")
    merged = even.merge(odd).save(f"{out}/merged")
    return merged.table()


def export_model_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trained model as probability-table lines: ``CLASS<TAB>label<TAB>prior``
    and ``value<TAB>attr<pos><TAB>label<TAB>p``.  Numbers are written in
    Java's shortest round-trip form, so they read back as the same doubles.
    Keys holding a tab or line break are reported, not written."""
    out = out_dir or run_folder(spark, "export_model_text")
    model = CountModel.fit(labelled(spark, tables_dir, "train_lines", ())).save(f"{out}/model")
    rows = probability_rows(model)
    ok = writable(["label"]) & (F.col("value").isNull() | writable(["value"]))
    rows.where(~ok).write.parquet(f"{out}/refused")
    line = F.when(
        F.col("kind") == "class",
        F.concat_ws("\t", F.lit(CLASS_TAG), "label", F.col("p").cast("string")),
    ).otherwise(F.concat_ws("\t", "value", F.concat(F.lit(ATTR_PREFIX), F.col("pos")), "label",
                            F.col("p").cast("string")))
    rows.where(ok).select(line.alias("line")).write.text(f"{out}/text")
    return spark.read.text(f"{out}/text").withColumnRenamed("value", "line")
