"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catbayes.sources.storage import written


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is
    named by its smallest node.

    Links are turned into stars around ever smaller nodes: every node hands
    its larger neighbours, then its smaller ones, to the smallest node that it
    knows, until nothing changes.  Each step is written to ``folder``."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    step, before = 0, None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = written(to_smallest(both, both.where("b > a")), f"{folder}/large-{step}")
        links = written(to_smallest(links, links), f"{folder}/small-{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        step, before = step + 1, now


def to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Links from each node's ``moved`` neighbours, and from the node itself,
    to the smallest of its ``neighbours``."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    handed = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return handed.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
