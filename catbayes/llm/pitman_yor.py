"""A language model of texts: hierarchical Pitman-Yor restaurants of words.

Every word is a customer of the restaurant of its context, the word before it.
The parents of these are the restaurants of the last byte of the word before:
words that end alike often play the same part, and full stops or letters of a
language show there too.  These share one parent,
which serves all words, and above it all known words and one unknown one are
equally likely.  Customers who share a table eat the same word, and every table
is a customer of the parent restaurant.

Gibbs sampling redraws how many tables the customers of a word take in one
restaurant, given all other tables.  With a discount of one half this law has a
closed form for any number of customers, so that a word costs the same however
often it occurs.  A text's score adds up the logarithms of the words'
probabilities, each averaged over several samples.

All that restaurants share is how many customers and tables each has in total.
For the last bytes and the most frequent contexts these are two numbers for at
most ``RESTAURANTS`` of them.  So words are spread over the tasks, tasks seat the
customers of their words, and the totals are added up between rounds.  What a
word has been counted in, and where texts hold it, is shuffled by word.  The most
frequent words, which would burden single tasks, are scored from a table of fixed
size instead.

There are as many rarer contexts as words, so their restaurants are seated last:
what follows such a context is shuffled to it, together with its probability in
the parent restaurant.  All customers of these contexts count in the parent too.

Words are known by 53 bits of their hash.  A null or empty text consists of its
end alone; texts without an id are learned from.  Every row is a text of its
own.  Without any training text all words are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.llm.words import hashed_words
from catbayes.sources.storage import run_folder, written

#: Number of words whose restaurants are known to all tasks.
FREQUENT = 1024
#: Restaurant 0 serves all words, 1 to 256 those after each last byte.
FIRST_WORD = 257
RESTAURANTS = FIRST_WORD + FREQUENT
#: Low bits of a word's number, left free for a restaurant.
LOW_BITS = 11
LOW = (1 << LOW_BITS) - 1
DISCOUNT = 0.5  # the closed form of the tables' law holds for this value only
STRENGTH = 1.0
ROUNDS = 3
WARM_UP, SAMPLES = 2, 4
#: Words that a task sorts at once, and texts whose sums it holds.
BLOCK_WORDS = 2_000_000
HELD_SUMS = 1_000_000
TEXTS_AT_ONCE = 2048
#: Texts whose sums travel together.
RUN = 4096
#: Follows every text, both as a word and as its last byte, which no word has.
END = 10

#: Tokens for each group of rarer contexts that is seated at once.
GROUP_TOKENS = 1_000_000

#: For each word of a block of texts: how many customers it has in which
#: restaurants, and for rare words the restaurant and text of each occurrence.
#: ``contexts`` are the words before, where these are rare, plus 1 in training texts.
WORD_ROW = "word long, cells binary, first_text long, places binary, contexts binary"
TEXT_ROW = "text_key long, held_out boolean, n_tokens long, frequent binary"


# -- words as numbers -------------------------------------------------------

def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, each text followed by END: their numbers and
    last bytes, and the number of tokens of each text."""
    hashes, last, n = hashed_words(text.as_py() for text in texts)
    ends = np.cumsum(n)
    numbers = (hashes >> np.uint64(LOW_BITS) << np.uint64(LOW_BITS)).astype(np.int64)
    return np.insert(numbers, ends, END << LOW_BITS), np.insert(last, ends, END), n + 1


@dataclass(frozen=True)
class Contexts:
    """The frequent words, sorted by number, with their last bytes."""

    words: np.ndarray
    endings: np.ndarray

    def rank(self, words: np.ndarray) -> np.ndarray:
        """The place of each word among the frequent ones, else -1."""
        return found(self.words, np.arange(len(self.words)), words, np.full(len(words), -1))

    def parents(self) -> np.ndarray:
        parent = np.zeros(RESTAURANTS, np.int64)
        parent[FIRST_WORD:FIRST_WORD + len(self.words)] = 1 + self.endings.astype(np.int64)
        return parent


def frequent_words(texts: DataFrame) -> Contexts:
    """The FREQUENT most frequent words of ``texts``.

    Words too rare in a batch to be among them are not shuffled.  Should one be
    missed for that, it is treated as the rarer words are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, last, _ = tokens_of(batch.column(0))
            least = len(words) / (64 * FREQUENT)
            words, n = np.unique(words | last, return_counts=True)  # the low bits are free
            words, n = words[n >= least], n[n >= least]
            endings = words & 255
            yield pa.RecordBatch.from_pydict({"word": words - endings, "ending": endings.astype(np.int32), "n": n})

    counts = (texts.select(F.col("text").cast("binary")).mapInArrow(count, "word long, ending int, n long")
              .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))
    rows = sorted(counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect())
    return Contexts(np.array([r.word for r in rows], np.int64), np.array([r.ending for r in rows], np.int64))


# -- counting, by word ------------------------------------------------------

def binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Pieces of an array as binary values; ``ends`` starts with 0."""
    offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def pieces(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a binary column, and how many each row has."""
    lengths = np.diff(np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset))
    start = np.frombuffer(column.buffers()[1], np.int32, 1, 4 * column.offset)[0]
    data = column.buffers()[2]
    size = np.dtype(dtype).itemsize
    if data is None or not lengths.sum():
        return np.zeros(0, dtype), lengths // size
    return np.frombuffer(data, np.uint8, lengths.sum(), start).view(dtype), lengths // size


def sorting_order(numbers: np.ndarray) -> np.ndarray:
    """An order that sorts ``numbers``.  Sorting their high bits with the
    places in the low ones is much faster than an indirect sort, which is left
    for the rare case that the high bits don't tell two numbers apart."""
    places = np.arange(len(numbers))
    low = (1 << len(numbers).bit_length()) - 1
    order = np.sort(numbers & ~low | places) & low
    ordered = numbers[order]
    return order if (ordered[1:] >= ordered[:-1]).all() else np.argsort(numbers)


def word_rows(words: np.ndarray, places: np.ndarray, texts: np.ndarray, contexts: np.ndarray,
              rare: np.ndarray, first_text: int) -> pa.RecordBatch:
    """One row for each word of a block.  A restaurant is in the low bits of
    each number; above it stand the customers that words of training texts have
    there, or the text, counted from ``first_text``, that holds a rare word."""
    cells, counts = np.unique((words | places)[contexts & 1 == 1], return_counts=True)
    order = sorting_order(words)
    words, places, texts, contexts, rare = (a[order] for a in (words, places, texts, contexts, rare))
    after_rare = rare & (places < FIRST_WORD)
    starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    cell_ends = np.r_[np.searchsorted(cells, words[starts]), len(cells)]
    text_ends, context_ends = (np.r_[0, np.cumsum(a)][np.r_[starts, len(words)]] for a in (rare, after_rare))
    return pa.RecordBatch.from_pydict({
        "word": words[starts], "cells": binaries(counts << LOW_BITS | cells & LOW, cell_ends),
        "first_text": np.full(len(starts), first_text),
        "places": binaries((texts << LOW_BITS | places)[rare].astype(np.uint32), text_ends),
        "contexts": binaries(contexts[after_rare], context_ends)})


def counted_texts(texts: DataFrame, contexts: Contexts, path: str) -> DataFrame:
    """Split ``texts`` (id, held_out, text) and write what they hold: rows by
    word, for each block of texts, and one row for each text, whose key is its
    place in the written files."""
    id_type = dict(texts.dtypes)["id"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next_key = TaskContext.get().partitionId() << 32
        block: list[tuple[np.ndarray, ...]] = []
        types: dict[str, pa.DataType] = {}

        def filled(part: pa.RecordBatch) -> pa.RecordBatch:
            """``part`` with nulls in the columns of the other kind of row."""
            return pa.RecordBatch.from_pydict({
                name: part.column(name) if name in part.schema.names else pa.nulls(part.num_rows, kind)
                for name, kind in types.items()})

        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            types = {"id": batch.column("id").type, "text_key": pa.int64(), "held_out": pa.bool_(),
                     "n_tokens": pa.int64(), "frequent": pa.binary(), "word": pa.int64(), "cells": pa.binary(),
                     "first_text": pa.int64(), "places": pa.binary(), "contexts": pa.binary()}
            words, last, sizes = tokens_of(batch.column("text"))
            rank = contexts.rank(words)
            after = np.where(rank >= 0, FIRST_WORD + rank, 1 + last.astype(np.int64))
            places = np.r_[after[-1], after[:-1]]  # the last token is an END
            keys = next_key + np.arange(len(sizes))
            next_key += len(sizes)
            learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            before = np.r_[words[-1], words[:-1]] | np.repeat(learned, sizes)
            often = rank >= 0
            after_rare = often & (places < FIRST_WORD)
            ends, context_ends = (np.r_[0, np.cumsum(a)][np.r_[0, np.cumsum(sizes)]] for a in (often, after_rare))
            codes = (rank[often] << LOW_BITS | places[often]).astype(np.uint32)
            yield filled(pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "text_key": keys, "held_out": batch.column("held_out"),
                "n_tokens": sizes, "frequent": binaries(codes, ends),
                "contexts": binaries(before[after_rare], context_ends)}))
            block.append((words, places, np.repeat(keys - first, sizes), before, ~often))
            if sum(len(b[0]) for b in block) >= BLOCK_WORDS:
                yield filled(word_rows(*map(np.concatenate, zip(*block)), first))
                first, block = next_key, []
        if block:
            yield filled(word_rows(*map(np.concatenate, zip(*block)), first))

    split_texts = texts.select("id", "held_out", F.col("text").cast("binary"))
    return written(split_texts.mapInArrow(split, f"id {id_type}, {TEXT_ROW}, {WORD_ROW}"), path)


def cells_of(words: pa.Array, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words with a restaurant in their low bits, and their customers there."""
    packed, n = pieces(column, np.int64)
    return np.repeat(words.to_numpy(), n) | packed & LOW, packed >> LOW_BITS


def summed_counts(rows: DataFrame) -> DataFrame:
    """word and cells, one row for each word that was learned."""

    def sums(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        words = cells & ~LOW
        starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        return pa.RecordBatch.from_pydict({
            "word": words[starts], "cells": binaries(counts << LOW_BITS | cells & LOW, np.r_[starts, len(words)])})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            more, n = cells_of(batch.column("word"), batch.column("cells"))
            cells, where = np.unique(np.r_[cells, more], return_inverse=True)
            counts = np.bincount(where, np.r_[counts, n], len(cells)).astype(np.int64)
            if len(cells):  # the last word may go on in the next batch
                last = np.searchsorted(cells, cells[-1] & ~LOW)
                if last:
                    yield sums(cells[:last], counts[:last])
                cells, counts = cells[last:], counts[last:]
        if len(cells):
            yield sums(cells, counts)

    learned = rows.where(F.octet_length("cells") > 0).select("word", "cells")
    return learned.repartition("word").sortWithinPartitions("word").mapInArrow(merge, "word long, cells binary")


# -- seating ----------------------------------------------------------------

def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of at least 1, by Stirling's series."""
    y = x + 4
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / y ** 2) / y ** 2) / y ** 2) / y
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def next_weight(t: np.ndarray, c: np.ndarray, a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """How much likelier t + 1 tables are than t."""
    return (2 * a + t) * np.maximum(c - t, 0) * 2 * p / (np.maximum(2 * c - t - 1, 1) * t)


def weights(t: np.ndarray, c: np.ndarray, a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The probability of t tables for c customers, up to a factor for each row."""
    possible, t = t <= c, np.minimum(t, c)
    logs = log_gamma(2 * a + t) + log_gamma(2 * c - t) - log_gamma(c - t + 1) - log_gamma(t) + t * np.log(2 * p)
    logs = np.where(possible, logs, -np.inf)
    return np.exp(logs - logs.max(1, keepdims=True, initial=-np.inf))


def drawn_tables(customers: np.ndarray, strength: np.ndarray, chance: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """How many tables the ``customers`` of a word take.

    t tables have a probability in proportion to the product of
    (strength + k / 2) for k below t, times chance ** t, times the number of
    ways to seat the customers, weighted by the discount.  It has one peak, so
    16 values around it, spaced by at most the standard deviation, give the
    law; ``draw``, between 0 and 1, picks one."""
    tables = np.ones(len(customers))
    some = np.flatnonzero(customers > 1)
    if not len(some):
        return tables
    c, a, p, u = customers[some], strength[some], chance[some], draw[some]
    b, e = 2 * c - 1 + 4 * p * a - 2 * p * c, 4 * p * a * c
    peak = np.clip(2 * e / (b + np.sqrt(np.maximum(b * b - 4 * (1 - 2 * p) * e, 0))), 1, c)
    spread = 1 / np.sqrt(1 / peak + 1 / (c - peak + 1) - 1 / (2 * a + peak) - 1 / (2 * c - peak))
    step = np.maximum(1, np.floor(spread))
    shift = np.floor(u * 1e6 % 1 * step)  # other digits of the draw choose among the values between
    first = np.maximum(np.floor(peak) - 7 * step, 1) + shift
    t = first[:, None] + step[:, None] * np.arange(16)
    weight = np.ones(t.shape)
    near = step == 1  # most: each value's weight follows from the one before
    weight[near, 1:] = np.cumprod(next_weight(t[near, :-1], *(x[near, None] for x in (c, a, p))), axis=1)
    weight[~near] = weights(t[~near], *(x[~near, None] for x in (c, a, p)))
    upto = np.cumsum(weight, axis=1)
    chosen = (upto < u[:, None] * upto[:, -1:]).sum(1)
    tables[some] = t[np.arange(len(some)), chosen]
    return tables


def uniform(cells: np.ndarray, turn: int) -> np.ndarray:
    """Numbers between 0 and 1 that the word, the restaurant and the turn decide."""
    x = cells.astype(np.uint64) + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2 ** 53


@dataclass(frozen=True)
class Totals:
    """Customers and tables of every restaurant."""

    customers: np.ndarray
    tables: np.ndarray
    parent: np.ndarray
    n_words: int

    def new_table(self) -> np.ndarray:
        """The chance that the next customer of each restaurant takes a new table."""
        return (STRENGTH + DISCOUNT * self.tables) / (STRENGTH + self.customers)

    def served(self, places: np.ndarray, customers: np.ndarray, tables: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The probability of a word in ``places``, where ``above`` is that in the parent."""
        free = STRENGTH + DISCOUNT * self.tables[places]
        return (customers - DISCOUNT * tables + free * above) / (STRENGTH + self.customers[places])


class Seating:
    """The customers of some words, in all restaurants.

    ``cells`` are word numbers with the restaurant in their low bits, sorted;
    ``counts`` their customers in training texts."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray, totals: Totals):
        self.totals = totals
        places = cells & LOW
        deep = places >= FIRST_WORD
        self.cells, self.places, self.counts = cells[deep], places[deep], counts[deep].astype(float)
        words = cells - places
        above = np.where(deep, words | totals.parent[places], cells)
        self.end_cells, end_of = np.unique(above, return_inverse=True)
        self.end_places = self.end_cells & LOW
        self.end_of = end_of[deep]
        self.direct = np.bincount(end_of[~deep], counts[~deep], len(self.end_cells))
        self.words, self.word_of = np.unique(self.end_cells - self.end_places, return_inverse=True)
        self.customers = np.bincount(np.searchsorted(self.words, words), counts, len(self.words))
        self.tables, self.end_tables = np.ones(len(self.cells)), np.ones(len(self.end_cells))
        self.word_tables = np.ones(len(self.words))
        self.count_up()

    def count_up(self) -> None:
        """Tables are the customers of the parents."""
        self.end_counts = self.direct + np.bincount(self.end_of, self.tables, len(self.end_cells))
        self.word_counts = np.bincount(self.word_of, self.end_tables, len(self.words))

    def probabilities(self, without: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' probabilities in the restaurants: of all words, by last
        byte, by word.  With ``without`` = 1, as if one customer had left."""
        totals = self.totals

        def served(places, counts, tables, above):
            counts = counts - without
            return totals.served(places, counts, np.minimum(tables, counts), above)

        root = served(np.zeros(len(self.words), np.int64), self.word_counts, self.word_tables, 1 / (totals.n_words + 1))
        ends = served(self.end_places, self.end_counts, self.end_tables, root[self.word_of])
        return root, ends, served(self.places, self.counts, self.tables, ends[self.end_of])

    def redraw(self, turn: int) -> None:
        """Seat the customers anew, from the deepest restaurants upwards."""
        totals = self.totals

        def tables(customers, places, now, chance, cells):
            others = np.maximum(totals.tables[places] - now, 0)
            return drawn_tables(customers, STRENGTH + DISCOUNT * others, chance, uniform(cells, turn))

        root, ends, _ = self.probabilities(without=1)
        self.tables = tables(self.counts, self.places, self.tables, ends[self.end_of], self.cells)
        self.count_up()
        self.end_tables = tables(self.end_counts, self.end_places, self.end_tables, root[self.word_of], self.end_cells)
        self.count_up()
        self.word_tables = tables(self.word_counts, np.zeros(len(self.words), np.int64), self.word_tables,
                                  np.full(len(self.words), 1 / (totals.n_words + 1)), self.words)

    def averaged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``probabilities``, averaged over samples."""
        for turn in range(WARM_UP):
            self.redraw(turn)
        total = None
        for turn in range(WARM_UP, WARM_UP + SAMPLES):
            self.redraw(turn)
            sample = self.probabilities()
            total = sample if total is None else tuple(map(np.add, total, sample))
        return tuple(part / SAMPLES for part in total)


def found(known: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    """The value at each number wanted, looked up among sorted known ones."""
    if not len(known):
        return otherwise
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, values[at], otherwise)


class Lookup:
    """Probabilities of words in any restaurant, also where they were never seated."""

    def __init__(self, seating: Seating):
        self.seating, self.totals = seating, seating.totals
        self.root, self.ends, self.deep = seating.averaged() if len(seating.words) else (np.zeros(0),) * 3
        self.new_table = self.totals.new_table()

    def of(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        s, new = self.seating, self.new_table
        unknown = np.full(len(words), new[0] / (self.totals.n_words + 1))
        deep = places >= FIRST_WORD
        ends = np.where(deep, self.totals.parent[places], places)
        p = found(s.words, self.root, words, unknown)
        p = found(s.end_cells, self.ends, words | ends, new[ends] * p)
        return np.where(deep, found(s.cells, self.deep, words | places, new[places] * p), p)


def seated_totals(counts: DataFrame, parent: np.ndarray, rounds: int = ROUNDS) -> Totals:
    """Totals after ``rounds`` in which every word's customers are seated anew."""
    n_words = counts.count()
    totals = Totals(np.zeros(RESTAURANTS), np.zeros(RESTAURANTS), parent, n_words)
    for number in range(rounds):
        def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            customers, tables = np.zeros(RESTAURANTS), np.zeros(RESTAURANTS)
            for batch in batches:
                seating = Seating(*cells_of(batch.column("word"), batch.column("cells")), totals)
                for turn in range(WARM_UP if number else 0):  # there are no totals at first
                    seating.redraw(turn)
                for places, n, t in ((seating.places, seating.counts, seating.tables),
                                     (seating.end_places, seating.end_counts, seating.end_tables),
                                     (np.zeros(len(seating.words), np.int64), seating.word_counts, seating.word_tables)):
                    customers += np.bincount(places, n, RESTAURANTS)
                    tables += np.bincount(places, t, RESTAURANTS)
            yield pa.RecordBatch.from_pydict({
                "place": np.arange(RESTAURANTS), "customers": customers.astype(np.int64),
                "tables": tables.astype(np.int64)})

        rows = (counts.mapInArrow(seat, "place long, customers long, tables long")
                .groupBy("place").agg(F.sum("customers"), F.sum("tables")).collect())
        customers, tables = np.zeros(RESTAURANTS), np.zeros(RESTAURANTS)
        for place, n, t in rows:
            customers[place], tables[place] = n, t
        totals = Totals(customers, tables, parent, n_words)
    return totals


# -- scoring ----------------------------------------------------------------

SUMS = "text_key long, score double, base_score double, n_known long"
#: What a task adds to one text, ``at`` places after the first of its block.
PART = np.dtype([("at", np.uint32), ("n_known", np.uint32), ("score", np.float32), ("base_score", np.float64)])


def summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """(keys, score, base_score, n_known), added up for each key."""
    keys, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return keys, *(np.bincount(where, np.concatenate([p[i] for p in parts]), len(keys)) for i in (1, 2, 3))


def sums_batch(keys: np.ndarray, score: np.ndarray, base: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"text_key": keys, "score": score.astype(float), "base_score": base.astype(float),
         "n_known": known.astype(np.int64)})


def packed_sums(keys: np.ndarray, score: np.ndarray, base: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    """Sums as one row for each run of RUN texts: few rows, whatever the number of tasks."""
    first = keys // RUN * RUN
    starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
    parts = np.zeros(len(keys), PART)
    parts["at"], parts["n_known"], parts["score"], parts["base_score"] = keys - first, known, score, base
    return pa.RecordBatch.from_pydict({"first_text": first[starts], "parts": binaries(parts, np.r_[starts, len(keys)])})


def unpacked_sums(packed: DataFrame) -> DataFrame:
    """The sums of each text, from those that the tasks have packed."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            parts, n = pieces(batch.column("parts"), PART)
            keys = np.repeat(batch.column("first_text").to_numpy(), n) + parts["at"]
            held = [summed([*held, (keys, parts["score"], parts["base_score"], parts["n_known"])])]
            last = np.searchsorted(held[0][0], keys[-1] // RUN * RUN) if len(keys) else 0
            yield sums_batch(*(column[:last] for column in held[0]))  # the last run may go on
            held = [tuple(column[last:] for column in held[0])]
        if held:
            yield sums_batch(*held[0])

    return packed.repartition("first_text").sortWithinPartitions("first_text").mapInArrow(unpack, SUMS)


def base_log(customers: np.ndarray, n_tokens: int, n_words: int) -> np.ndarray:
    """Words counted alone, one added to each count."""
    return np.log10((customers + 1) / (n_tokens + n_words + 1))


#: A word after one of the rarer contexts: that context, plus 1 in training texts,
#: the text, the word's probability in the parent restaurant, and 32 bits of the
#: word's number, which tell apart the words after one context.
FOLLOWER = np.dtype([("context", np.int64), ("text", np.int64), ("above", np.float32), ("word", np.uint32)])


def followers(contexts: np.ndarray, texts: np.ndarray, above: np.ndarray, words: np.ndarray) -> np.ndarray:
    rows = np.zeros(len(contexts), FOLLOWER)
    rows["context"], rows["text"], rows["above"], rows["word"] = contexts, texts, above, words >> LOW_BITS & 0xFFFFFFFF
    return rows


def grouped(parts: Iterator[np.ndarray], n_groups: int) -> Iterator[pa.RecordBatch]:
    """Followers as one row for each group of contexts, many at a time."""
    held: list[np.ndarray] = []

    def rows() -> pa.RecordBatch:
        together = np.concatenate(held)
        group = (together["context"] >> LOW_BITS) % n_groups
        order = np.argsort(group, kind="stable")
        numbers, starts = np.unique(group[order], return_index=True)
        return pa.RecordBatch.from_pydict(
            {"context_group": numbers, "parts": binaries(together[order], np.r_[starts, len(order)])})

    for part in parts:
        held.append(part)
        if sum(map(len, held)) >= HELD_SUMS:
            yield rows()
            held.clear()
    if held:
        yield rows()


def probabilities_after(parts: np.ndarray) -> np.ndarray:
    """The probability of each follower in the restaurant of its context, averaged over samples."""
    order = np.lexsort((parts["word"], parts["context"] >> 1))
    parts = parts[order]
    context, word = parts["context"] >> 1, parts["word"]
    new_context = np.r_[True, context[1:] != context[:-1]]
    new_cell = new_context | np.r_[True, word[1:] != word[:-1]]
    first, cell_of = np.flatnonzero(new_cell), np.cumsum(new_cell) - 1
    place = (np.cumsum(new_context) - 1)[first]
    counts = np.bincount(cell_of, parts["context"] & 1)
    customers = np.bincount(place, counts)
    above, cells = parts["above"][first].astype(float), context[first] ^ word[first].astype(np.int64)
    tables, total = np.minimum(counts, 1), np.zeros(len(first))
    for turn in range(WARM_UP + SAMPLES):
        others = np.bincount(place, tables)[place] - tables
        drawn = drawn_tables(counts, STRENGTH + DISCOUNT * others, above, uniform(cells, turn))
        tables = np.minimum(counts, drawn)  # none for words that no training text has here
        if turn >= WARM_UP:
            free = STRENGTH + DISCOUNT * np.bincount(place, tables)
            total += (counts - DISCOUNT * tables + free[place] * above) / (STRENGTH + customers[place])
    p = np.empty(len(parts))
    p[order] = (total / SAMPLES)[cell_of]
    return p


def sums_after_rare_words(grouped_followers: DataFrame) -> DataFrame:
    """What the words after rarer contexts add to the scores of texts, packed."""

    def score(group: pa.Table) -> pa.Table:
        parts, _ = pieces(group.column("parts").combine_chunks(), FOLLOWER)
        none = np.zeros(len(parts))
        sums = summed([(parts["text"], np.log10(probabilities_after(parts)), none, none)])
        return pa.Table.from_batches([packed_sums(*sums)])

    return grouped_followers.groupBy("context_group").applyInArrow(score, "first_text long, parts binary")


def rare_words(rows: DataFrame, counts: DataFrame, totals: Totals, n_tokens: int,
               n_groups: int) -> tuple[DataFrame, DataFrame]:
    """What the rare words add to the texts that hold them, packed, and those
    after rarer contexts, grouped, which add nothing to the score yet.

    The counts of a word come before its places, so that tasks read on without
    holding all places of a word."""
    learned = counts.select("word", F.lit(-1).cast("long").alias("first_text"), F.col("cells").alias("numbers"),
                            F.lit(None).cast("binary").alias("contexts"))
    places = rows.where(F.octet_length("places") > 0).select(
        "word", "first_text", F.col("places").alias("numbers"), "contexts")

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Of each occurrence: word, text, restaurant, probability and the
        word's customers; then the contexts of those after rarer ones."""
        cells, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            of_texts = pc.greater_equal(batch.column("first_text"), 0)
            found_in, known = batch.filter(of_texts), batch.filter(pc.invert(of_texts))
            more_cells, more_n = cells_of(known.column("word"), known.column("numbers"))
            cells, n = np.r_[cells, more_cells], np.r_[n, more_n]
            packed, per_row = pieces(found_in.column("numbers"), np.uint32)
            if len(packed):
                words = np.repeat(found_in.column("word").to_numpy(), per_row)
                texts = np.repeat(found_in.column("first_text").to_numpy(), per_row) + (packed >> LOW_BITS)
                at = (packed & LOW).astype(np.int64)
                seating = Seating(cells, n, totals)
                customers = found(seating.words, seating.customers, words, np.zeros(len(words)))
                yield (words, texts, at, Lookup(seating).of(words, at), customers,
                       pieces(found_in.column("contexts"), np.int64)[0])
            last = np.searchsorted(cells, batch.column("word")[-1].as_py())  # its places may go on
            cells, n = cells[last:], n[last:]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for words, texts, at, p, customers, _ in seated(batches):
            held.append((texts, np.where(at < FIRST_WORD, 0, np.log10(p)),
                         base_log(customers, n_tokens, totals.n_words), customers > 0))
            size += len(words)
            if size >= HELD_SUMS:
                held = [summed(held)]
                size = len(held[0][0])
                if 2 * size >= HELD_SUMS:
                    yield packed_sums(*held[0])
                    held, size = [], 0
        if held:
            yield packed_sums(*summed(held))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[np.ndarray]:
            for words, texts, at, p, _, contexts in seated(batches):
                after = at < FIRST_WORD
                yield followers(contexts, texts[after], p[after], words[after])

        return grouped(parts(), n_groups)

    in_order = learned.unionByName(places).repartition("word").sortWithinPartitions("word", "first_text")
    return (in_order.mapInArrow(score, "first_text long, parts binary"),
            in_order.mapInArrow(forward, "context_group long, parts binary"))


def frequent_words_in(rows: DataFrame, counts: DataFrame, contexts: Contexts, totals: Totals, n_tokens: int,
                      n_groups: int) -> tuple[DataFrame, DataFrame]:
    """What the frequent words add to each text, from one table of their
    probabilities in all restaurants, and those after rarer contexts, grouped,
    which add nothing to the score yet."""
    known = counts.where(F.col("word").isin(contexts.words.tolist())).orderBy("word").toArrow()
    seating = Seating(*cells_of(*(known.column(name).combine_chunks() for name in ("word", "cells"))), totals)
    words, places = np.repeat(contexts.words, 1 << LOW_BITS), np.tile(np.arange(1 << LOW_BITS), len(contexts.words))
    p = Lookup(seating).of(words, np.minimum(places, RESTAURANTS - 1))
    logs = np.where(places < FIRST_WORD, 0, np.log10(p))
    above = p.reshape(-1, 1 << LOW_BITS)[:, :FIRST_WORD].copy()
    base = base_log(seating.customers, n_tokens, totals.n_words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, per_text = pieces(batch.column("frequent"), np.uint32)
            text = np.repeat(np.arange(batch.num_rows), per_text)
            yield sums_batch(batch.column("text_key").to_numpy(), np.bincount(text, logs[codes], batch.num_rows),
                             np.bincount(text, base[codes >> LOW_BITS], batch.num_rows), per_text)

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[np.ndarray]:
            for batch in batches:
                codes, _ = pieces(batch.column("frequent"), np.uint32)
                before, per_text = pieces(batch.column("contexts"), np.int64)
                codes = codes[codes & LOW < FIRST_WORD]
                rank = codes >> LOW_BITS
                yield followers(before, np.repeat(batch.column("text_key").to_numpy(), per_text),
                                above[rank, codes & LOW], contexts.words[rank])

        return grouped(parts(), n_groups)

    texts = rows.where("text_key is not null")
    return (texts.select("text_key", "frequent").mapInArrow(score, SUMS),
            texts.select("text_key", "frequent", "contexts").mapInArrow(forward, "context_group long, parts binary"))


def scored_texts(texts: DataFrame, out_dir: str) -> DataFrame:
    """Learn from the rows of ``texts`` (id, held_out, text) that are not held
    out and score all: id, held_out, n_tokens, n_known, train_tokens,
    base_score and score, both logarithms to base 10."""
    contexts = frequent_words(texts.where("not held_out"))
    rows = counted_texts(texts, contexts, f"{out_dir}/split")
    counts = written(summed_counts(rows), f"{out_dir}/counts")
    sizes = dict(rows.where("text_key is not null").groupBy("held_out").agg(F.sum("n_tokens")).collect())
    n_tokens, n_groups = sizes.get(False, 0), 1 + sum(sizes.values()) // GROUP_TOKENS
    totals = seated_totals(counts, contexts.parents())
    packed, after_rare = rare_words(rows, counts, totals, n_tokens, n_groups)
    if len(contexts.words):
        frequent, more = frequent_words_in(rows, counts, contexts, totals, n_tokens, n_groups)
        after_rare = after_rare.unionByName(more)
    sums = unpacked_sums(packed.unionByName(sums_after_rare_words(after_rare)))
    if len(contexts.words):
        sums = sums.unionByName(frequent)
    per_text = sums.groupBy("text_key").agg(*(F.sum(c).alias(c) for c in ("score", "base_score", "n_known")))
    return (rows.where("text_key is not null").select("text_key", "id", "held_out", "n_tokens")
            .join(per_text, "text_key")
            .select("id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def held_out(doc_id: str | Column) -> Column:
    """One document in seven, by the checksum of its id."""
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(text) % 7 == 2, F.lit(False))


def scored_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every document by a model of those that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    texts = docs.select(F.col("doc_id").alias("id"), held_out("doc_id").alias("held_out"), "text")
    return scored_texts(texts, out_dir or run_folder(spark, "word-model")).withColumnRenamed("id", "doc_id")
