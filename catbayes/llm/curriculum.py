"""Mixing sources by weights that change over the training run.

Each source has a weight that moves linearly from a start to an end value
while training runs from 0 to 1.  The integral of the weight is the source's
share of all words; a share may take at most ``MAX_REPEATS`` passes over the
source, and what lies above is shared out again by weight until no source
exceeds its limit.

Inside a source the documents follow each other in a seeded random order.  A
document lies at some point of the source's cumulative demand for words, and
inverting that demand curve tells when in the run the demand is reached: its
training position.  Whole documents are taken; one belongs to a pass when its
middle word does, so what a source gives differs from its target by half a
document at most.  Sorting by position gives the training order.

The running word count of a source is computed in slices of its random order,
so a source that holds most documents is spread over many tasks.  Null texts
have size 0 and null is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.sources.storage import run_folder, written

MAX_REPEATS = 3
#: The random order of each source is cut into 2 ** SLICE_BITS slices.
SLICE_BITS = 10
#: (start, end) weights given to the sources in turn, in order of their names;
#: their means over the run are 5, 2 and 1.
WEIGHT_CYCLE = ((6.0, 4.0), (1.0, 3.0), (1.0, 1.0))


def n_words(text: str = "text") -> Column:
    """Number of words; blank and the ASCII characters 9 to 13 separate them."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple = WEIGHT_CYCLE) -> DataFrame:
    """(source, start_weight, end_weight): the pairs of ``cycle`` dealt to the
    sources in code point order, null last."""
    pairs = F.array(*(F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in cycle))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pair = F.get(pairs, F.pmod(rank, F.lit(len(cycle))))
    return sources.select("source", pair["start"].alias("start_weight"), pair["end"].alias("end_weight"))


def source_targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Words to take from each source, from (source, source_size) and
    (source, start_weight, end_weight).

    With the sources sorted by limit over weight, those at their limit come
    first; every other one gets its weight times the same level."""
    limit = MAX_REPEATS * F.col("source_size")
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    full = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full), F.lit(0)))
             / F.sum("weight").over(rest))
    levelled = (sizes.join(weights, sizes.source.eqNullSafe(weights.source)).drop(weights.source)
                .withColumn("limit", limit).withColumn("weight", weight)
                .withColumn("ratio", F.col("limit") / F.col("weight"))
                .withColumn("level", level))
    free = F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level"))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.coalesce(free, F.lit(float("inf"))))
    return levelled.select("source", "source_size", "start_weight", "end_weight", target.alias("target"))


def reached_at(share: Column, start: Column, end: Column) -> Column:
    """The point of the run at which ``share`` (0 to 1) of a source's demand
    is used up, its weight going linearly from ``start`` to ``end``."""
    words = share * (start + end) / 2
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * words, F.lit(0.0)))
    return F.coalesce(2 * words / F.nullif(start + root, F.lit(0.0)), F.lit(0.0))


def source_key(source: str) -> Column:
    """``source`` as a text that is never null, equal for equal sources only."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def with_positions(docs: DataFrame, size: Column, cycle: tuple = WEIGHT_CYCLE, seed: int = 17,
                   skip_unused: bool = False) -> DataFrame:
    """``docs`` (with doc_id and source) plus ``mix``: its size in words, its
    source's size and target, and ``positions``, one for each time that the
    document is taken, empty if it is left out.

    With ``skip_unused``, slices that the mix does not reach are dropped
    before any document moves."""
    draw = F.xxhash64(F.lit(seed), "doc_id")
    marked = docs.select(F.struct(*docs.columns).alias("doc"), "source", source_key("source").alias("key"),
                         size.alias("size"),
                         draw.alias("draw"), F.shiftrightunsigned(draw, 64 - SLICE_BITS).alias("slice"))
    slices = marked.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, cycled_weights(sizes.select("source"), cycle))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    starts = (starts.join(targets, starts.source.eqNullSafe(targets.source)).drop(targets.source)
              .withColumn("key", source_key("source")).drop("source"))
    if skip_unused:
        reached = starts.where("slice_start < target").groupBy("key").agg(F.max("slice").alias("last_slice"))
        marked = marked.join(F.broadcast(reached), "key").where("slice <= last_slice").drop("last_slice")

    # The same keys as in the join, so that documents move once for both.
    in_slice = (Window.partitionBy("key", "slice").orderBy("draw", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (marked.withColumn("upto", F.sum("size").over(in_slice))
              .join(starts, ["key", "slice"]))
    middle = F.col("slice_start") + F.col("upto") - F.col("size") / 2
    left = F.col("target") - middle
    taken = F.when(left > 0, F.least(F.ceil(left / F.col("source_size")), F.lit(MAX_REPEATS))).otherwise(0)
    passes = F.filter(F.array(*map(F.lit, range(MAX_REPEATS))), lambda k: k < taken)
    positions = F.transform(passes, lambda k: reached_at(
        (k * F.col("source_size") + middle) / F.col("target"), F.col("start_weight"), F.col("end_weight")))
    return placed.select("doc.*", F.struct("size", "source_size", "target", positions.alias("positions")).alias("mix"))


def copies_in_order(placed: DataFrame) -> DataFrame:
    """The rows of ``with_positions`` as often as the mix takes them, with the
    pass (from 0) in ``_pass`` and its position in ``_position``,
    range-partitioned and sorted by position; written files keep that order."""
    return (placed.select("*", F.posexplode("mix.positions").alias("_pass", "_position"))
            .repartitionByRange("_position", "doc_id").sortWithinPartitions("_position", "doc_id"))


def training_order(docs: DataFrame, cycle: tuple = WEIGHT_CYCLE, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in training order."""
    return copies_in_order(with_positions(docs, n_words(), cycle, seed, skip_unused=True)).select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the mix in training order and tell how many words it takes of
    every document and when.

    What the mix takes is read from its files; the documents that it leaves
    out are placed once more without their texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    mix = written(copies_in_order(with_positions(docs, n_words(), skip_unused=True)),
                  f"{out_dir or run_folder(spark, 'training-mix')}/mix")
    sizes = docs.select("doc_id", "source", n_words().alias("size"))
    left_out = with_positions(sizes, F.col("size")).where(F.size("mix.positions") == 0)
    one_each = mix.where(F.col("_pass") == 0).select("doc_id", "mix").unionByName(left_out.select("doc_id", "mix"))
    return one_each.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.size("mix.positions")).alias("taken"), "mix.positions")
