"""Drawing the documents that look most like a target collection.

Texts are described by hashed counts of their word runs.  How much more often
a bucket is hit by the target than by the documents gives its gain; a
document's weight is the sum of the gains of its runs, looked up in one array.
Adding Gumbel noise to the weights and keeping the highest scores draws
without replacement, in proportion to the exponentials of the weights.

The lowest score drawn is found without sorting the scores.  A quantile sketch
gives a bracket around it; exact counts of the scores outside tell whether the
cutoff lies inside, and the bracket is widened until it does.  Only the
bracket is sorted.

Null texts, and texts without words, have weight 0.  Every row counts as a
document of its own, also when it repeats another; documents without an id are
drawn as if it were empty and come first among equals.  Without documents or
without a target the result is still defined: all gains come from the added
one in each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.llm.words import letter_words
from catbayes.plans.training import number_in_order
from catbayes.sources.storage import run_folder, written

BUCKETS = 10_000
GUMBEL_SEED = 2024
#: First half-width of the bracket, as a share of all scores.
MARGIN = 0.002


def run_buckets(text: bytes | None, longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words."""
    words = letter_words(text)
    hashes = list(map(crc32, words))
    for length in range(2, longest + 1):
        hashes.extend(map(crc32, map(b" ".join, zip(*(words[i:] for i in range(length))))))
    return np.array(hashes, np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket.  Tasks add up
    their own counts, so at most ``buckets`` numbers come from each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(run_buckets(text.as_py(), longest, buckets), minlength=buckets)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": hit, "n": total[hit]})

    rows = (texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target hits each
    bucket than the corpus, with one added to every count, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def text_weights(gains: np.ndarray, longest: int = 1):
    """A column function: number of words, of runs and the sum of their gains."""

    def weigh(texts: pa.Array) -> pa.Array:
        runs = [run_buckets(text.as_py(), longest, len(gains)) for text in texts]
        n = np.array([len(r) for r in runs], np.int64)
        sums = np.array([gains[r].sum() for r in runs], np.int64)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(sums)], names=["n_features", "weight"])

    return lambda text: F.arrow_udf(weigh, "n_features long, weight long")(text.cast("binary"))


def gumbel_noise(doc_id: str | Column, seed: int = GUMBEL_SEED) -> Column:
    """Thousandths of a Gumbel variable that the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2 ** 32
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def scored_documents(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_features, weight and score of every document."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = docs.select("doc_id", text_weights(gains, longest)(F.col("text")).alias("w"))
    return weighed.select("doc_id", "w.*", (F.col("w.weight") + gumbel_noise("doc_id")).alias("score"))


def cutoff_bracket(scores: DataFrame, n: int, take: int, margin: float = MARGIN) -> tuple[float, float, int]:
    """(low, high, above): the ``take``-th highest of ``n`` scores is at least
    ``low`` and at most ``high``, and ``above`` scores are higher than that."""
    share = 1 - take / n
    while True:
        low, high = scores.approxQuantile(
            "score", [max(share - margin, 0.0), min(share + margin, 1.0)], margin / 2)
        if margin >= 1:  # the sketch holds no more than the ends
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, reached = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < take <= reached:
            return low, high, above
        margin *= 8


def mark_drawn(scores: DataFrame, take: int, folder: str) -> DataFrame:
    """``scores`` (doc_id, score, ...) with ``drawn``: whether the row is among
    the ``take`` with the highest scores, equal ones by ascending id."""
    n = scores.count()
    if not 0 < take < n:
        return scores.withColumn("drawn", F.lit(take > 0))
    low, high, above = cutoff_bracket(scores, n, take)
    inside = scores.where(F.col("score").between(low, high)).withColumn("lower", -F.col("score"))
    settled = number_in_order(inside, ["lower", "doc_id"], folder).select(
        *scores.columns, (F.col("line_no") <= take - above).alias("drawn"))
    outside = scores.where(~F.col("score").between(low, high))
    return settled.unionByName(outside.withColumn("drawn", F.col("score") > high))


def resampled_documents(spark: SparkSession, tables_dir: str, percent: int = 10, min_features: int = 20,
                        out_dir: str | None = None) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``min_features``
    words, preferring those that resemble the benchmark, and rank the drawn
    ones by score; the others have no rank."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    target = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return ranked_draw(docs, target, percent, min_features, out_dir or run_folder(spark, "target-resampling"))


def ranked_draw(docs: DataFrame, target: DataFrame, percent: int, min_features: int, out_dir: str) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``."""
    scores = written(scored_documents(docs, target), f"{out_dir}/scores")
    eligible = scores.where(F.col("n_features") >= min_features)
    marked = written(mark_drawn(eligible, percent * eligible.count() // 100, f"{out_dir}/bracket"),
                     f"{out_dir}/marked")
    drawn = marked.where("drawn").withColumn("lower", -F.col("score"))
    ranked = number_in_order(drawn, ["lower", "doc_id"], f"{out_dir}/drawn")
    left_out = marked.where("not drawn").select(scores.columns).unionByName(
        scores.where(F.col("n_features") < min_features))
    return (ranked.select(*scores.columns, F.col("line_no").alias("rank"))
            .unionByName(left_out.withColumn("rank", F.lit(None).cast("long"))))
