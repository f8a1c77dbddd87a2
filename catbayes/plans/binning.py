"""Cutting numeric answers into ranges that separate the classes.

A group of values is split where the labels on both sides are most uniform, as
long as that tells more than describing the cut costs (the minimum description
length rule of Fayyad and Irani); the parts are then treated alike.  All groups
of all attributes are split in the same pass, so there is one pass for each
level of splits, over counts of distinct values only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.plans.respondents import labelled_respondents, snapshot
from catbayes.sources.storage import run_folder, written

NUMERIC = ["age", "weekly_hours", "tenure_years"]
TIE = 1e-12
GROUP = ["attribute", "start"]


def _n_log_n(n: Column) -> Column:
    n = n.cast("double")
    return F.when(n > 0, n * F.log2(n)).otherwise(0.0)


def best_cuts(cells: DataFrame) -> DataFrame:
    """``attribute, start, cut`` for the groups worth splitting, from
    ``attribute, start, value, label, n`` (counts of the values of each group).

    N times the entropy of N rows is N log N less the sum of n log n over the
    labels.  Going up the values, that sum changes for one label at a time, so
    running totals give the entropies on both sides of every possible cut."""
    group = [F.col(c) for c in GROUP]
    of_label = Window.partitionBy(*group, "label")
    upto = of_label.orderBy("value")
    below, total = F.sum("n").over(upto), F.sum("n").over(of_label)
    steps = cells.select(
        *GROUP, "value", "n",
        (_n_log_n(below) - _n_log_n(below - F.col("n"))).alias("s1"),
        (_n_log_n(total - below) - _n_log_n(total - below + F.col("n"))).alias("s2"),
        (below == F.col("n")).cast("int").alias("k1"), (below == total).cast("int").alias("k2"))
    values = steps.groupBy(*GROUP, "value").agg(*(F.sum(c).alias(c) for c in ("n", "s1", "s2", "k1", "k2")))
    whole, earlier = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1)
    sums = values.select(
        *GROUP, F.col("value").alias("cut"), F.sum("n").over(whole).alias("N"), F.sum("k1").over(whole).alias("k"),
        F.sum("s1").over(whole).alias("s"), F.sum("n").over(earlier).alias("N1"),
        F.sum("k1").over(earlier).alias("k1"), F.sum("s1").over(earlier).alias("s1"),
        F.sum("k2").over(earlier).alias("gone"), F.sum("s2").over(earlier).alias("less")).where("N1 IS NOT NULL")
    n, n1, k, k1 = (F.col(c) for c in ("N", "N1", "k", "k1"))
    k2 = k - F.col("gone")
    h = (_n_log_n(n) - F.col("s")) / n
    h1 = (_n_log_n(n1) - F.col("s1")) / n1
    h2 = (_n_log_n(n - n1) - F.col("s") - F.col("less")) / (n - n1)
    after = (n1 * h1 + (n - n1) * h2) / n
    cost = (F.log2(n - 1) + F.log2(F.pow(F.lit(3.0), k) - 2) - k * h + k1 * h1 + k2 * h2) / n
    scored = sums.select(*GROUP, "cut", after.alias("after"), (h - after > cost).alias("worth"))
    least = F.min("after").over(whole)
    return (scored.withColumn("least", least).where(F.col("after") < F.col("least") + TIE)
            .groupBy(*GROUP).agg(F.min_by("worth", "cut").alias("worth"), F.min("cut").alias("cut"))
            .where("worth").drop("worth"))


def bins(values: DataFrame, out_dir: str) -> DataFrame:
    """``attribute, bin_no, from_value, to_value, n`` from (attribute, value,
    label); the first bin has no lower end, the last no upper one."""
    counts = values.where("value IS NOT NULL").groupBy("attribute", "value", "label").agg(F.count("*").alias("n"))
    # A group is named by the value that begins it, the first one by null.
    groups = counts.withColumn("start", F.lit(None).cast("int"))
    done, level = None, 0
    while True:
        groups = written(groups, f"{out_dir}/level-{level}")
        cuts = written(best_cuts(groups), f"{out_dir}/cuts-{level}")
        same = (groups["attribute"] == cuts["attribute"]) & groups["start"].eqNullSafe(cuts["start"])
        whole = groups.join(cuts, same, "anti").groupBy(*GROUP).agg(F.sum("n").alias("n"))
        done = whole if done is None else done.unionByName(whole)
        if cuts.isEmpty():
            break
        begins = F.when(groups["value"] >= cuts["cut"], cuts["cut"]).otherwise(groups["start"])
        groups = groups.join(cuts, same).select(groups["attribute"], groups["value"], "label", "n", begins.alias("start"))
        level += 1
    in_order = Window.partitionBy("attribute").orderBy(F.asc_nulls_first("start"))
    return done.select("attribute", F.row_number().over(in_order).alias("bin_no"), F.col("start").alias("from_value"),
                       F.lead("start").over(in_order).alias("to_value"), "n")


def bin_numeric_answers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranges of age, weekly hours and tenure that tell the income bands of
    labelled respondents apart best."""
    rows = labelled_respondents(snapshot(spark, tables_dir))
    each = F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in NUMERIC))
    return bins(rows.select("label", F.inline(each)), out_dir or run_folder(spark, "bin_numeric_answers"))
