"""How much the answers to two questions depend on each other within a class.

The model multiplies the answers' likelihoods as if they were independent given
the class; where they are not, it counts the same evidence twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.operators import counting
from catbayes.plans.common import labelled
from catbayes.sources.storage import run_folder, written

PAIR = ["pos_a", "pos_b"]


def pair_counts(counted: DataFrame) -> DataFrame:
    """``pos_a, pos_b, a, b, label, n`` for every two positions at which a row
    of (features, label, n) has values, the lower position first."""
    cells = F.filter(F.transform("features", lambda v, i: F.struct(i.alias("pos"), v.alias("value"))),
                     lambda c: c["value"].isNotNull())
    first = counted.select("label", "n", cells.alias("cells")).select(
        "label", "n", "cells", F.explode("cells").alias("first"))
    pairs = first.select("label", "n", "first", F.explode("cells").alias("second")).where("second.pos > first.pos")
    return (pairs.groupBy(F.col("first.pos").alias("pos_a"), F.col("second.pos").alias("pos_b"),
                          F.col("first.value").alias("a"), F.col("second.value").alias("b"), "label")
            .agg(F.sum("n").alias("n")))


def dependence(pairs: DataFrame) -> DataFrame:
    """``pos_a, pos_b, lines, dependence``: the mutual information of two
    answers given the class, in natural logarithms, from written pair counts.

    It is the sum of n ln n over the counts of (a, b, class) and of classes,
    less that over (a, class) and (b, class), divided by the number of lines;
    so each margin is summed apart and nothing is joined back."""
    def part(keys: list[str], sign: int, lines: bool = False) -> DataFrame:
        n = F.col("n").cast("double")
        return (pairs.groupBy(*PAIR, *keys, "label").agg(F.sum("n").alias("n"))
                .groupBy(*PAIR).agg((sign * F.sum(n * F.ln(n))).alias("part"),
                                    F.sum(F.col("n") if lines else F.lit(0).cast("long")).alias("lines")))

    parts = part(["a", "b"], 1).unionByName(part([], 1, lines=True)).unionByName(part(["a"], -1)).unionByName(part(["b"], -1))
    total = parts.groupBy(*PAIR).agg(F.sum("lines").alias("lines"), F.sum("part").alias("part"))
    return total.select(*PAIR, "lines", (F.col("part") / F.col("lines")).alias("dependence"))


def attribute_dependence(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dependence of every two attribute positions of the training lines."""
    out = out_dir or run_folder(spark, "attribute_dependence")
    counted = counting.counted_vectors(labelled(spark, tables_dir, "train_lines", ()))
    return dependence(written(pair_counts(counted), f"{out}/pairs"))
