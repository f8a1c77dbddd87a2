"""Finding benchmark passages in documents by winnowing.

Both sides are cut into words (lower-cased runs of ASCII letters and digits
and of all non-ASCII characters).  Every ``GRAM`` successive words are hashed
and of each ``WINDOW`` successive hashes the smallest is kept, so two texts
that share at least ``SPAN = GRAM + WINDOW - 1`` words in a row share a
fingerprint.  Documents look their fingerprints up among those of the
benchmark, and each hit is extended word by word to the longest common
passage; passages of ``SPAN`` words and more count.  An item shorter than that
has no full window, so it is looked for as a whole.

The benchmark goes to the tasks in blocks of about ``block_words`` words, and
each block meets all documents.  What a block finds is written and the block
released before the next one is read, so driver and tasks hold one at a time;
the time grows with the number of blocks.  Nothing is grouped by passage: a passage that many
documents share costs each of them its own look-up only.

Null and empty texts have no words; items without words are never found.  Of
items with the same id each text counts for that id.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.llm.texts import bound_batches, struct_of
from catbayes.sources.storage import run_folder, written

GRAM = 5
WINDOW = 6
SPAN = GRAM + WINDOW - 1

#: Upper-case ASCII letters to lower case; other ASCII except digits and
#: lower-case letters to a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isdigit() or 97 <= b <= 122 else 32
                   for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def gram_hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """A hash for each ``n`` successive word numbers."""
    if len(ids) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(ids) - n + 1, np.uint64)
    for k in range(n):
        out = (out ^ ids[k:k + len(out)]) * MIX
        out ^= out >> np.uint64(31)
    return out


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash in each window of ``WINDOW`` hashes."""
    if len(hashes) < WINDOW:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class BenchmarkBlock:
    """Fingerprints of some benchmark items, ready for look-ups."""

    def __init__(self, items: Iterable[tuple[str, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.items: list[tuple[str, np.ndarray]] = []
        found, self.short = defaultdict(list), defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.uint64)
            if not len(ids):
                continue
            self.items.append((item_id, ids))
            if len(ids) < SPAN:
                self.short[len(ids)][int(gram_hashes(ids, len(ids))[0])].append(len(self.items) - 1)
                continue
            hashes = gram_hashes(ids, GRAM)
            for at in winnow(hashes):
                found[int(hashes[at])].append((len(self.items) - 1, int(at)))
        self.places = dict(found)
        self.hashes = np.sort(np.array(list(found), np.uint64))
        self.short = {n: dict(x) for n, x in self.short.items()}
        self.short_hashes = {n: np.sort(np.array(list(x), np.uint64)) for n, x in self.short.items()}

    def passages(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """(first word, end word, item) of all passages shared with ``words``."""
        number = self.numbers.get
        ids = np.fromiter((number(w, 0) for w in words), np.uint64, len(words))
        if not ids.any():
            return []
        shared, reached = [], {}
        hashes = gram_hashes(ids, GRAM)
        prints = winnow(hashes)
        for at in prints[is_member(hashes[prints], self.hashes)].tolist():
            for item, place in self.places[int(hashes[at])]:
                if reached.get((item, at - place), 0) > at:
                    continue  # inside a passage that is already known
                start, end = extend(ids, self.items[item][1], at, place)
                reached[item, at - place] = end
                if end - start >= SPAN:
                    shared.append((start, end, self.items[item][0]))
        for n, places in self.short.items():
            hashes = gram_hashes(ids, n)
            for at in np.flatnonzero(is_member(hashes, self.short_hashes[n])).tolist():
                shared += [(at, at + n, self.items[i][0]) for i in places[int(hashes[at])]
                           if np.array_equal(ids[at:at + n], self.items[i][1])]
        return shared


def is_member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def extend(doc: np.ndarray, item: np.ndarray, at: int, place: int) -> tuple[int, int]:
    """The longest common run of words around an aligned pair of places, as
    positions in ``doc``; (at, at) if the words there differ."""
    before, after = min(at, place), min(len(doc) - at, len(item) - place)
    same = doc[at:at + after] == item[place:place + after]
    end = at + (after if same.all() else int(same.argmin()))
    same = doc[at - before:at][::-1] == item[place - before:place][::-1]
    return at - (before if same.all() else int(same.argmin())), end


PASSAGE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string())])
PASSAGE_TYPE = "struct<start:bigint,end:bigint,item:string>"
PASSAGES = f"array<{PASSAGE_TYPE}>"


def with_shared_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         into: str = "leaks", block_words: int = 2_000_000) -> DataFrame:
    """``docs`` with a struct in column ``into``: ``n_words`` and
    ``passages``, an array of (start, end, item) in word positions.

    ``benchmark`` has item_id and text.  Its blocks are cut by a hash of both
    so that each has ``block_words`` words on average at most.  With more than
    one block, documents and passages are written to a new run folder."""
    spark = docs.sparkSession
    bound_batches(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / 5 / block_words))
    held = lambda rows: spark.sparkContext.broadcast([(r.id, r.text) for r in rows.collect()])
    if n_blocks == 1:
        return docs.withColumn(into, look_up(held(items))(F.col(text)))

    folder = run_folder(spark, "benchmark-passages")
    items = written(items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))), f"{folder}/items")
    for k in range(n_blocks):
        block = held(items.where(F.col("block") == k))
        found = look_up(block)(F.col(text))
        if k == 0:
            first = written(docs.withColumn(into, found), f"{folder}/documents").select(
                "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        else:
            (first.select("_file", "_row", F.explode(found["passages"]).alias("_passage"))
             .write.mode("append").parquet(f"{folder}/passages"))
        block.destroy()
    further = (spark.read.schema(f"_file string, _row long, _passage {PASSAGE_TYPE}").parquet(f"{folder}/passages")
               .groupBy("_file", "_row").agg(F.collect_list("_passage").alias("_further")))
    passages = F.concat(F.col(into)["passages"], F.coalesce("_further", F.array().cast(PASSAGES)))
    return (first.join(further, ["_file", "_row"], "left")
            .withColumn(into, F.struct(F.col(into)["n_words"].alias("n_words"), passages.alias("passages")))
            .drop("_file", "_row", "_further"))


def look_up(block):
    """A column function: the passages that texts share with a broadcast block."""
    ready: list[BenchmarkBlock] = []

    def find(text: str | None) -> tuple:
        words = words_of(text)
        passages = ready[0].passages(words)
        return len(words), [{"start": a, "end": b, "item": i} for a, b, i in passages]

    @F.arrow_udf(f"struct<n_words:bigint,passages:{PASSAGES}>")
    def apply(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(BenchmarkBlock(block.value))
        return struct_of((find(x.as_py()) for x in texts), ["n_words", "passages"],
                         [pa.int64(), pa.list_(PASSAGE)])

    return apply


def count_covered(passages: str) -> F.Column:
    """Words inside any passage: each passage, by start, adds what lies
    behind the furthest end so far."""
    first = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reached"))
    return F.aggregate(
        F.array_sort(passages), first,
        lambda done, p: F.struct(
            (done["n"] + F.greatest(F.lit(0), p["end"] - F.greatest(p["start"], done["reached"]))).alias("n"),
            F.greatest(done["reached"], p["end"]).alias("reached")),
        lambda done: done["n"])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages and the items
    that these come from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    items = F.array_sort(F.array_distinct("leaks.passages.item"))
    return with_shared_passages(docs, benchmark).select(
        "doc_id", "leaks.n_words", count_covered("leaks.passages").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("leaks.passages") > 0).alias("contaminated"))
