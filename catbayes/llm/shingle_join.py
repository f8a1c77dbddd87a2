"""Similarity join of documents on their word shingles.

A document's set holds its distinct runs of five lower-cased words; a shorter
document has its whole text as one.  Documents are linked when their sets
overlap by at least ``SIMILAR`` percent of their union (Jaccard).  The join is
exact and size-aware:

* Sets are ordered rare shingles first.  A set of n shingles shares at least
  ``need(n)`` of them with any linked set, hence k of its first
  ``n - need(n) + k``.
* Small (light) sets enumerate all two-element subsets of that prefix for
  k = 2 and meet under equal subsets.
* Large (heavy) sets are entered in inverted lists under each shingle of the
  prefix for k = ``SHARED``; the lists are scanned, and sets that meet in
  fewer than k lists, or too late in their order, need no test.
* The boundary is the set size up to which enumerating subsets costs less than
  scanning lists, from the set sizes of all documents and the lengths of the
  lists that they would be entered in.
  Sets that may have partners on both sides take part in both ways.

What is asked for are the groups that links form, so links inside a group that
is already known need no test.  Equal sets are one entry from the start.  Each
list then links its members to one of them, in a few rounds, which joins large
groups of copies at a cost in proportion to their size.  A last round tests
every remaining pair of list members that are still apart, so no link between
groups is missed.  There a bitmap of each set, to which every shingle adds one
bit by exclusive or, settles most pairs at once: two sets differ by at least as
many shingles as their bitmaps by bits.  Near-copies below the limit share
hundreds of lists; each member therefore carries the first of its lists, from
which a pair sees whether it has met before, and meets once.  Shingles stand for
themselves by 64-bit hashes.

Documents without words have an empty set and are linked with nothing.  An id
stands for one document: texts of rows that repeat it count as linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.llm.components import connected_components
from catbayes.llm.texts import bound_batches
from catbayes.sources.storage import run_folder, written

SHINGLE = 5
SIMILAR = 75
#: What scanning one list member costs, an entry shuffled to its list being 1.
SCAN_COST = 0.05
#: Lists in which two large sets must meet.
SHARED = 4
#: Rounds in which lists link their members to one of them.
HUB_ROUNDS = 2
#: Lists of its own that a member carries in the last round.
CARRIED = 16
#: Shingles that a task counts at a time.
COUNTED = 1_000_000
#: At most this many shingles are kept as frequent ones.
FREQUENT = 1 << 20
#: Sets above this size always take part by lists.
MAX_LIGHT = 1000
#: Documents whose list entries a task passes on at a time.
ENTERED = 250
#: Words of 64 bits in the filter for texts that a round needs.
FILTER_WORDS = 1 << 20
#: Words of 64 bits in the bitmap of a set.
BITMAP = tuple(f"w{k}" for k in range(8))
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's shingles."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + len(out)]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def need(n: int) -> int:
    """How many shingles a set of n shares at least with any linked set."""
    return -(-SIMILAR * n // 100)


def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILAR * (len(a) + len(b) - shared)


def bitmap(shingles: np.ndarray) -> dict[str, int]:
    """For each value of the lowest bits: whether an odd number of shingles
    has it."""
    size = 64 * len(BITMAP)
    odd = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return dict(zip(BITMAP, np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()))


MEASURED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()),
                      ("bitmap", pa.struct([(w, pa.int64()) for w in BITMAP])),
                      ("repeated", pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())])))])


def measured_sets(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, set size ``n``, ``digest`` (null for an
    empty set) and ``bitmap``.

    Between them stand rows without ``n``.  Their ``repeated`` lists shingles
    that a task found in more than two of its documents, with the number of
    these, for ``COUNTED`` shingles at a time."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                shingles = shingle_set(text.as_py())
                digest = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                rows.append({"doc_id": doc_id, "n": len(shingles), "digest": digest, "bitmap": bitmap(shingles)})
                waiting.append(shingles)
                n += len(shingles)
                if n >= COUNTED:
                    rows.append(repeated(waiting))
                    waiting, n = [], 0
            yield pa.RecordBatch.from_pylist(rows, MEASURED)
        if waiting:
            yield pa.RecordBatch.from_pylist([repeated(waiting)], MEASURED)

    def repeated(sets: list[np.ndarray]) -> dict:
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts > 2
        found = zip(shingles[often].view(np.int64).tolist(), counts[often].tolist())
        return {"repeated": [{"shingle": shingle, "n": n} for shingle, n in found]}

    return docs.mapInArrow(measure, "doc_id long, n long, digest binary, "
                           f"bitmap struct<{','.join(f'{w}:bigint' for w in BITMAP)}>, "
                           "repeated array<struct<shingle:bigint,n:bigint>>")


def frequent_shingles(measured: DataFrame, n_shingles: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles found in many documents, sorted, with their counts.

    Of the sums of what tasks counted the ones above an even share of
    ``FREQUENT`` are kept, so there are never more than that."""
    found = (measured.where("n IS NULL").select(F.inline("repeated")).groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") > n_shingles / FREQUENT).toArrow())
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["n"].to_numpy()[order]


def frequencies(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """In how many documents each shingle is found, 0 for those not frequent."""
    if not len(frequent[0]):
        return np.zeros(len(shingles), np.int64)
    at = np.minimum(np.searchsorted(frequent[0], shingles), len(frequent[0]) - 1)
    return np.where(frequent[0][at] == shingles, frequent[1][at], 0)


def list_prefix(n: int) -> int:
    """In how many inverted lists a set of n is entered."""
    return n - need(n) + min(SHARED, need(n))


def list_mates(docs: DataFrame, known: Broadcast) -> dict[int, tuple[int, int]]:
    """For each set size from 3 to ``MAX_LIGHT``: the number of documents and
    how many members all lists have that these would be entered in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in (shingle_set(text.as_py()) for text in batch["text"]) if 3 <= len(s) <= MAX_LIGHT]
            mates = [int(np.sort(frequencies(s, known.value))[:list_prefix(len(s))].sum()) for s in sets]
            yield pa.RecordBatch.from_pydict({"n": pa.array(map(len, sets), pa.int64()),
                                              "mates": pa.array(mates, pa.int64())})

    counted = docs.select("text").mapInArrow(count, "n long, mates long").groupBy("n")
    return {r.n: (r.sets, r.mates) for r in counted.agg(F.count("*").alias("sets"), F.sum("mates").alias("mates")).collect()}


def cheapest_boundary(by_size: dict[int, tuple[int, int]]) -> int:
    """The largest set size that takes part by subsets: where the sets up to it
    save most against lists.  ``by_size`` has the number of sets and the members
    of their lists for each size."""
    best = saved = most = 0
    for n, (sets, mates) in sorted(by_size.items()):
        saved += sets * (list_prefix(n) - comb(n - need(n) + 2, 2)) + SCAN_COST * mates
        if saved > most:
            best, most = n, saved
    return best


def signatures(shingles: np.ndarray, boundary: int,
               frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What a set is entered under (subsets, list shingles or both) and, for a
    list shingle, its place in the order of the set."""
    n = len(shingles)
    if n < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int32)  # linked with equal sets only
    counts = frequencies(shingles, frequent)
    if counts.any():
        shingles = shingles[np.lexsort((shingles, counts))]
    found, places = [], []
    if SIMILAR * n <= 100 * boundary:
        first, second = np.triu_indices(n - need(n) + 2, 1)
        low, high = np.minimum(shingles[first], shingles[second]), np.maximum(shingles[first], shingles[second])
        found.append((low * MIX) ^ high)
        places.append(np.zeros(len(low), np.int32))
    if n > boundary:
        found.append(shingles[:list_prefix(n)])
        places.append(np.arange(len(found[-1]), dtype=np.int32))
    return np.concatenate(found), np.concatenate(places)


def list_entries(docs: DataFrame, boundary: int, known: Broadcast) -> DataFrame:
    """(signature, digest, place) of all sets, the digest cut to 64 bits."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ENTERED):
                sets = [shingle_set(text.as_py()) for text in batch["text"][start:start + ENTERED]]
                entries = [signatures(s, boundary, known.value) for s in sets]
                digests = np.array([int.from_bytes(xxhash.xxh3_128_digest(s.tobytes())[:8], "big") for s in sets],
                                   np.uint64).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "signature": np.concatenate([e for e, _ in entries]).view(np.int64),
                    "digest": np.repeat(digests, [len(e) for e, _ in entries]),
                    "place": np.concatenate([places for _, places in entries])})

    return docs.select("text").mapInArrow(enter, "signature long, digest long, place int")


def least_shared() -> Column:
    """How many shingles sets ``a`` and ``b`` share at least if linked."""
    return F.ceil(SIMILAR * (F.col("n_a") + F.col("n_b")) / (100 + SIMILAR))


def may_link() -> Column:
    """Whether a meeting in a list counts for sets ``a`` and ``b``.  To be
    linked they must share a number of shingles that depends on both sizes, so
    they must meet early in the order of both."""
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    early = lambda side: F.col(f"place_{side}") < F.col(f"n_{side}") - least_shared() + SHARED
    return (100 * smaller >= SIMILAR * larger) & early("a") & early("b")


def lists_needed(smaller: Column, boundary: int) -> Column:
    """In how many lists linked sets meet at least, by the size of the smaller."""
    return F.when(smaller <= boundary, 1).otherwise(F.least(F.lit(SHARED), F.ceil(SIMILAR * smaller / 100)))


def candidate_pairs(met: DataFrame, boundary: int) -> DataFrame:
    """Pairs (a, b) of documents that meet in as many lists as linked ones of
    their sizes would, from rows (a, b, n_a, n_b, times) that each stand for
    one or more meetings."""
    least = lists_needed(F.least("n_a", "n_b"), boundary)
    return (met.groupBy("a", "b").agg(F.sum("times").alias("times"), F.max(least).alias("least"))
            .where("times >= least").select("a", "b"))


MEMBER = ("doc", "n", "place", "component")


def met_with_hub(lists: DataFrame, turn: int) -> DataFrame:
    """Each list's members with one of them: first with that in whose order the
    list's shingle stands earliest, which is the one with the fewest shingles of
    its own and so the likely origin of copies, in later turns with any."""
    choice = F.col("place").cast("long") if turn == 0 else F.xxhash64("doc", F.lit(turn))
    hub = F.min(F.struct(choice, *MEMBER)).over(Window.partitionBy("signature"))
    both = lists.withColumn("hub", hub).select(
        *(F.col(f"hub.{c}").alias(f"{c}_a") for c in MEMBER), *(F.col(c).alias(f"{c}_b") for c in MEMBER))
    return both.where("component_a <> component_b").where(may_link()).select(
        F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "n_a", "n_b", F.lit(1).alias("times"))


def bitmaps_allow() -> Column:
    """Whether the bitmaps of sets ``a`` and ``b`` leave it open that the sets
    are similar."""
    differ = sum((F.bit_count(F.col("bitmap_a")[w].bitwiseXOR(F.col("bitmap_b")[w])) for w in BITMAP), F.lit(0))
    return (100 + SIMILAR) * differ <= (100 - SIMILAR) * (F.col("n_a") + F.col("n_b"))


def met_apart(lists: DataFrame, bitmaps: DataFrame, boundary: int) -> DataFrame:
    """The pairs of members of a list that are in different groups and may be
    similar by their bitmaps, from (doc, bitmap).

    Members left in fewer lists than any link needs are passed over.  Of two
    linked sets, the one whose prefix ends first in the common order shares no
    shingle of it but through lists, so ``most`` bounds what they share.

    Members carry the first ``CARRIED`` of their lists, in the order of their
    shingles.  A pair that shares enough of those meets in the first one only,
    which counts if any does; a pair that shares too few meets in each list,
    unless both carry all their lists."""
    smallest = F.ceil(SIMILAR * F.col("n") / 100)  # of the sets that one of size n is linked with
    missed = F.col("n") - smallest + F.least(F.lit(SHARED), smallest) - F.size("all")
    carried = (lists.groupBy("doc", "n").agg(F.sort_array(F.collect_list(F.struct("place", "signature"))).alias("all"))
               .where(F.size("all") >= lists_needed(smallest, boundary))
               .select("doc", F.slice("all.signature", 1, CARRIED).alias("first"), (F.size("all") <= CARRIED).alias("whole"),
                       F.when(smallest > boundary, F.col("n") - missed).otherwise(F.col("n")).alias("most")))
    lists = lists.join(carried.join(bitmaps, "doc"), "doc")
    a, b = (lists.select("signature", *(F.col(c).alias(f"{c}_{side}")
                                        for c in (*MEMBER, "bitmap", "first", "whole", "most"))) for side in "ab")
    common = F.array_intersect("first_a", "first_b")
    needed = lists_needed(F.least("n_a", "n_b"), boundary)
    enough = F.size(common) >= needed
    once = F.when(enough, F.col("signature") == F.get(common, F.lit(0))).otherwise(
        ~(F.col("whole_a") & F.col("whole_b")))
    return (a.join(b, "signature").where("doc_a < doc_b AND component_a <> component_b")
            .where(may_link()).where(F.greatest("most_a", "most_b") >= least_shared())
            .where(bitmaps_allow()).where(once)
            .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "n_a", "n_b",
                    F.when(enough, needed).otherwise(1).alias("times")))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``, and a few others.

    The ids are sent to the tasks as a filter of at most ``FILTER_WORDS``
    words, so texts that are not needed are never shuffled."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(64 * FILTER_WORDS))
    word, bit = lambda c: F.shiftright(slot(c), 6), lambda c: slot(c) % 64
    filled = ids.select(word("id").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"),
                                                                 bit("id").cast("int")).alias("bits"))
    words = filled.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return (docs.withColumn("word", word("doc_id")).join(F.broadcast(words), "word")
            .where(F.getbit("bits", bit("doc_id").cast("int")) == 1).select("doc_id", "text"))


def linked(pairs: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The pairs whose texts are similar."""

    def test(a: pa.Array, b: pa.Array) -> pa.Array:
        last, left, results = None, None, []
        for x, y in zip(a, b):
            if x != last:
                last, left = x, shingle_set(x.as_py())
            results.append(are_similar(left, shingle_set(y.as_py())))
        return pa.array(results, pa.bool_())

    pairs = written(pairs, f"{folder}/pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = written(texts_of(docs, ids), f"{folder}/texts")
    return (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .where(F.arrow_udf(test, "boolean")("text_a", "text_b")).select("a", "b"))


def similar_groups(docs: DataFrame, folder: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, ``n_shingles`` and
    ``component_id``, the smallest doc_id of its group.

    Rows without an id belong to groups but never name them; a group of such
    rows only has a null name.  Intermediate tables go to ``folder``."""
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    measured = written(measured_sets(docs), f"{folder}/sets")
    sets = measured.where("n IS NOT NULL").drop("repeated")
    distinct = written(sets.where("digest IS NOT NULL").groupBy("digest", "n", "bitmap")
                       .agg(F.min("doc_id").alias("doc")),
                       f"{folder}/distinct")

    frequent = frequent_shingles(measured, sets.agg(F.sum("n")).first()[0] or 0)
    known = docs.sparkSession.sparkContext.broadcast(frequent)  # at most FREQUENT entries
    single = texts_of(docs, distinct.select(F.col("doc").alias("id")))  # copies need no entries of their own
    boundary = cheapest_boundary(list_mates(single, known))
    in_list = Window.partitionBy("signature")
    entries = (list_entries(single, boundary, known).repartition("signature").dropDuplicates(["signature", "digest"])
               .withColumn("shared", F.min("digest").over(in_list) != F.max("digest").over(in_list)).where("shared"))
    short = F.conv(F.substring(F.hex("digest"), 1, 16), 16, -10).cast("long")
    members = distinct.where("doc IS NOT NULL").select(short.alias("digest"), "doc", "n")
    lists = written(entries.join(members, "digest").select("signature", "doc", "n", "place"), f"{folder}/lists")

    components = None
    for turn in range(HUB_ROUNDS + 1):
        if components is None:
            lists = lists.withColumn("component", F.col("doc"))
        else:
            now = (lists.join(components, lists.doc == components.node, "left")
                   .select("signature", "doc", "n", "place", F.coalesce("component", "doc").alias("component")))
            apart = F.min("component").over(in_list) != F.max("component").over(in_list)
            lists = written(now.withColumn("open", apart).where("open").drop("open"), f"{folder}/open-{turn}")
        met = (met_with_hub(lists, turn) if turn < HUB_ROUNDS
               else met_apart(lists, distinct.select("doc", "bitmap"), boundary))
        lists = lists.drop("component")
        links = linked(candidate_pairs(met, boundary), docs, f"{folder}/round-{turn}")
        if components is not None:
            links = links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
        components = connected_components(written(links, f"{folder}/links-{turn}"), f"{folder}/components-{turn}")

    named = (distinct.join(components, distinct.doc == components.node, "left")
             .select("digest", F.coalesce("component", "doc").alias("component_id")))
    return sets.join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id,
    and all documents without words or id.  Repeated rows count as copies."""
    groups = written(similar_groups(docs, folder), f"{folder}/groups")
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_later")).distinct()
    return (docs.join(later, docs.doc_id == F.col("_later"), "left_anti").dropDuplicates(["doc_id", "text"]))


def near_duplicate_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_groups(docs, out_dir or run_folder(spark, "shingle-join"))
