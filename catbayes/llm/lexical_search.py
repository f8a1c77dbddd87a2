"""Ranked lexical search: the best documents for each of many queries.

A document is a vector of impacts, one for each of its terms: how much an
occurrence count is worth in a document of that length.  A query is a vector of
term weights, and the score is their inner product.

Each task sorts its documents by the length of their vectors and takes them in
buckets, the longest first.  By the Cauchy-Schwarz inequality no document of a
bucket scores more than the query's length times that of the bucket's first
vector; once this is below the scores found so far, the task is done with the
query.  Inside a bucket, the query's heaviest terms are added up first.  What
the other terms can add is bounded by the length that is left of both vectors;
only documents that can still get in are scored to the end, in integers.

Texts are split once.  A bitmap of fixed size tells which terms occur in
queries, so that only these are kept.  The queries are then handled in blocks
of bounded size, each against all kept vectors.

Null texts, and texts without terms, match nothing.  Queries with the same id
are one query with the terms of all; repeated documents are ranked one by one,
and documents without an id come first among equals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.llm.words import letter_words
from catbayes.sources.storage import run_folder, written

#: Terms of all queries of a block, on average.
BLOCK_TERMS = 200_000
#: Size of the bitmap of query terms, a power of two.
BITMAP_BITS = 1 << 22
BITMAP_ROW_BITS = 1 << 15  # what Spark's bitmap functions put into one row
#: Share of a query's terms, the heaviest, that are added up before the others are bounded.
FOCUS = 0.5
#: Stands for a document without an id, inside tasks.
NO_ID = np.iinfo(np.int64).min


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id and term, once each, of (item_id, text)."""

    def split(texts: pa.Array) -> pa.Array:
        return pa.array([letter_words(text.as_py()) for text in texts], pa.list_(pa.binary()))

    terms = F.arrow_udf(split, "array<binary>")(F.col("text").cast("binary"))
    return queries.select("item_id", F.explode(terms).alias("term")).distinct()


def term_bitmap(terms: DataFrame) -> bytes:
    """One bit for each value of a term's checksum modulo BITMAP_BITS."""
    place = F.crc32("term") % BITMAP_BITS + 1
    rows = (terms.groupBy(F.bitmap_bucket_number(place).alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = bytearray(BITMAP_BITS // 8)
    for row, part in rows:
        start = (row - 1) * BITMAP_ROW_BITS // 8
        bits[start:start + len(part)] = part
    return bytes(bits)


def kept_terms(docs: DataFrame, bitmap: bytes) -> DataFrame:
    """doc_id, n (terms in the text, with repeats) and the terms that
    ``bitmap`` holds, with their number of occurrences."""

    def count(texts: pa.Array) -> pa.Array:
        wanted = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").tobytes()
        n, terms, times, ends = [], [], [], [0]
        for text in texts:
            words = letter_words(text.as_py())
            for term, tf in Counter(words).items():
                if wanted[crc32(term) % BITMAP_BITS]:
                    terms.append(term)
                    times.append(tf)
            n.append(len(words))
            ends.append(len(terms))
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary())),
             pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], names=["n", "terms", "times"])

    counted = F.arrow_udf(count, "n long, terms array<binary>, times array<long>")(F.col("text").cast("binary"))
    return docs.select("doc_id", counted.alias("c")).select("doc_id", "c.*")


def impact_vectors(counted: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """doc_id, terms, impacts and length (of the vector), for documents that
    hold any term of a query."""
    size = F.expr(f"100 - 50 + ((50 * n * {n_docs}L) div {max(n_terms, 1)}L)")
    impacts = F.transform("times", lambda tf: F.call_function("div", 1_000_000_000 * tf, 1000 * tf + 20 * F.col("size")))
    length = F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return (counted.where(F.size("terms") > 0).withColumn("size", size)
            .select("doc_id", "terms", impacts.alias("impacts")).withColumn("length", length))


class Best:
    """The best documents that a task has found for one query."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        heaviest = np.argsort(-weights, kind="stable")
        self.terms, self.weights, self.k = terms[heaviest], weights[heaviest], k
        squares = np.cumsum(self.weights[::-1].astype(float) ** 2)[::-1]
        self.length = float(np.sqrt(squares[0]))
        self.focus = max(1, int(len(terms) * FOCUS))
        self.rest = float(np.sqrt(squares[self.focus])) if self.focus < len(terms) else 0.0
        self.ids, self.scores, self.least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def search(self, ids: np.ndarray, lengths: np.ndarray, postings: "Postings") -> None:
        """Look through a bucket of documents, the longest vector first."""
        slack = 1 + 1e-9  # for rounding in the bounds, which are not integers
        if self.length * lengths[0] * slack < self.least:
            return
        scores = np.zeros(len(ids), np.int64)
        used = np.zeros(len(ids))
        for term, weight in zip(self.terms[:self.focus], self.weights[:self.focus]):
            docs, impacts = postings.of(term)
            scores[docs] += weight * impacts
            used[docs] += impacts.astype(float) ** 2
        left = np.sqrt(np.maximum(lengths ** 2 * slack - used, 0))
        able = np.flatnonzero(scores + self.rest * left * slack >= self.least)
        if not len(able):
            return
        for term, weight in zip(self.terms[self.focus:], self.weights[self.focus:]):
            docs, impacts = postings.of(term)
            scores[docs] += weight * impacts
        able = able[scores[able] >= self.least]
        self.ids = np.concatenate([self.ids, ids[able]])
        self.scores = np.concatenate([self.scores, scores[able]])
        best = np.lexsort((self.ids, -self.scores))[:self.k]
        self.ids, self.scores = self.ids[best], self.scores[best]
        if len(best) == self.k:
            self.least = int(self.scores[-1])


class Postings:
    """The documents of a bucket that hold each term, with their impacts."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: pa.Array):
        lists = batch.column("terms")
        coded = lists.flatten().dictionary_encode()
        numbers = pc.fill_null(pc.index_in(coded.dictionary, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
        terms = numbers[coded.indices.to_numpy(zero_copy_only=False)]
        docs = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        order = np.argsort(terms, kind="stable")
        self.docs, self.impacts = docs[order], batch.column("impacts").flatten().to_numpy(zero_copy_only=False)[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(vocabulary) + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        where = slice(self.starts[term], self.starts[term + 1])
        return self.docs[where], self.impacts[where]


def best_in_tasks(vectors: DataFrame, block: list, k: int) -> DataFrame:
    """For each query of ``block`` (item, terms, weights), the best ``k``
    documents of every task: item, doc_id, score."""
    vocabulary = pa.array(sorted({term for _, terms, _ in block for term in terms}), pa.binary())
    number = {term: i for i, term in enumerate(vocabulary.to_pylist())}
    queries = [(np.array([number[t] for t in terms]), np.array(weights, np.int64)) for _, terms, weights in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(terms, weights, k) for terms, weights in queries]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = pc.fill_null(batch.column("doc_id"), int(NO_ID)).to_numpy(zero_copy_only=False)
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            postings = Postings(batch, vocabulary)
            for best in found:
                best.search(ids, lengths, postings)
        for item, best in enumerate(found):
            if len(best.ids):
                yield pa.RecordBatch.from_pydict({
                    "item": np.full(len(best.ids), item), "doc_id": pa.array(best.ids, mask=best.ids == NO_ID),
                    "score": best.scores})

    return vectors.sortWithinPartitions(F.desc("length")).mapInArrow(search, "item long, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int, out_dir: str) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best of ``docs`` (doc_id,
    text) for each of ``queries`` (item_id, text)."""
    spark = docs.sparkSession
    asked = written(query_terms(queries), f"{out_dir}/query-terms")
    counted = written(kept_terms(docs, term_bitmap(asked)), f"{out_dir}/terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.ln(F.lit(float(2 * n_docs + 2)) / (2 * F.col("df") + 1)))
    n_blocks = max(1, -(-asked.count() // BLOCK_TERMS))
    weighted = written(
        asked.join(held_by, "term").withColumn("weight", weight).where("weight > 0").groupBy("item_id")
        .agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
        .withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))), f"{out_dir}/queries")
    vectors = written(impact_vectors(counted, n_docs, n_terms), f"{out_dir}/vectors")

    hits = []
    for number in range(n_blocks):
        block = weighted.where(F.col("block") == number).select("item_id", "terms", "weights").collect()
        items = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)],
                                      f"item long, item_id {dict(queries.dtypes)['item_id']}")
        found = best_in_tasks(vectors, block, k).join(items, "item").drop("item")
        hits.append(written(found, f"{out_dir}/hits-{number}"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, hits).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, tables_dir: str, k: int = 50, out_dir: str | None = None) -> DataFrame:
    """The ``k`` documents that match each benchmark item best."""
    return ranked_search(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text"),
                         k, out_dir or run_folder(spark, "lexical-search"))
