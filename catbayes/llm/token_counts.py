"""Exact token counts of every prefix of a text.

A byte-pair encoding of a prefix is the encoding of a shorter prefix plus one
token, and a token may follow another exactly if the two, encoded together,
come out as themselves.  So a dynamic programme over the positions of a word
finds the last token and the number of tokens of each of its prefixes, in time
proportional to its length.  What it stores is one signed byte for each
character: by how much the count changes when the prefix grows by it.  Running
sums of these bytes answer how many tokens any prefix has, and how much of a
text fits a budget, without encoding again.

The tokenizer must be byte-level with the usual split into words, so that text
is never joined across the start of a run of white space; the steps of a word
are then the same wherever it stands and tasks remember them.  Added tokens
inside texts count as one token once they are complete.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catbayes.llm.token_blocks import tokenizer_path
from catbayes.sources.storage import run_folder, written

#: Words and token pairs that a task remembers; beyond that it starts anew.
REMEMBERED = 1_000_000
#: White space as the tokenizers' patterns know it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
OPEN_SPACES = re.compile(f"[{SPACE}]{{2,}}")
#: Words that are split off as a whole but not without their last letter.
CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixCounts(dict):
    """Steps of words, each with the white space before it."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self.added = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)")
        self.tokens = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}

    def of(self, text: str) -> bytes:
        """One step for each character of ``text``."""
        return b"".join([self[word] for word in WORDS.findall(text)])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word[-1] in ",." and word[-2:-1].isascii() and word[-2:-1].isalpha():
            steps = self[word[:-1]] + b"\1"  # a word of its own
        else:
            if word[0] == " " and word[1:].isascii() and word[1:].isalpha():
                counts = self.piece_counts("\u0120" + word[1:])  # how the vocabulary writes a blank
            else:
                counts = self.counts(word)
            steps = bytes([(n - before) & 255 for before, n in zip([0, *counts], counts)])
        self[word] = steps
        return steps

    def counts(self, text: str) -> list[int]:
        """Number of tokens of each prefix, by characters."""
        added = self.added.search(text)
        if not added:
            return self.plain_counts(text)
        before = self.plain_counts(text[:added.end() - 1])
        total = (before[added.start() - 1] if added.start() else 0) + 1
        return [*before, total, *(total + n for n in self.counts(text[added.end():]))]

    def plain_counts(self, text: str) -> list[int]:
        counts: list[int] = []
        for piece, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            total = counts[start - 1] if start else 0
            inside = self.piece_counts(piece)
            if piece in CONTRACTIONS:
                inside[1] = 2
            at = -1
            for character in text[start:end]:
                at += len(character.encode())
                counts.append(total + inside[at])
        return self.with_open_spaces(text, counts)

    def with_open_spaces(self, text: str, counts: list[int]) -> list[int]:
        """White space at the end of a prefix is one word, though its last
        character may belong to the next word in the whole text."""
        for run in OPEN_SPACES.finditer(text):
            total = counts[run.start() - 1] if run.start() else 0
            (piece, _), *more = self.tokenizer.pre_tokenizer.pre_tokenize_str(run[0])
            if more:
                continue
            inside, at = self.piece_counts(piece), -1
            for k, character in enumerate(run[0]):
                at += len(character.encode())
                counts[run.start() + k] = total + inside[at]
        return counts

    def piece_counts(self, piece: str) -> list[int]:
        """Number of tokens of each prefix of one word, by bytes."""
        last, counts = [""], [0]
        pairs = self.pairs
        for end, token in self.tokens.iter(piece):  # at each end the longest first
            if len(last) == end + 1:
                start = end + 1 - len(token)
                pair = last[start], token
                if pairs[pair] if pair in pairs else self.may_follow(pair):
                    last.append(token)
                    counts.append(counts[start] + 1)
        return counts[1:]

    def may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether two tokens, encoded together, come out as themselves."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        encoded = [t.value for t in self.tokenizer.model.tokenize("".join(pair))]
        self.pairs[pair] = encoded == [token for token in pair if token]
        return self.pairs[pair]


_counts: dict[int, PrefixCounts] = {}


def remembered(definition: str) -> PrefixCounts:
    """The steps known for a tokenizer, kept from task to task."""
    key = hash(definition)
    if key not in _counts:
        _counts.clear()
        _counts[key] = PrefixCounts(Tokenizer.from_str(definition))
    return _counts[key]


def with_prefix_counts(docs: DataFrame, tokenizer_file: str, text: str = "text",
                       into: str = "tokens") -> DataFrame:
    """``docs`` with a struct in column ``into``: ``n_tokens`` of the whole
    text and ``steps``, the stored counts of all its prefixes."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(texts: pa.Array) -> pa.Array:
        known = remembered(definition.value)
        steps = [known.of(t.as_py() or "") for t in texts]
        totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(steps, pa.binary())],
                                          names=["n_tokens", "steps"])

    return docs.withColumn(into, F.arrow_udf(count, "struct<n_tokens:bigint,steps:binary>")(F.col(text)))


def longest_prefix(steps: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""

    def measure(stored: pa.Array) -> pa.Array:
        fits = (np.flatnonzero(np.cumsum(np.frombuffer(s.as_py() or b"", np.int8), dtype=np.int64) <= budget)
                for s in stored)
        return pa.array([int(f[-1]) + 1 if len(f) else 0 for f in fits], pa.int64())

    return F.arrow_udf(measure, "long")(steps)


def token_count_report(spark: SparkSession, tables_dir: str, limit: int = 1024,
                       tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Store the prefix counts of all documents and answer from them how many
    tokens each has, whether it exceeds ``limit`` and how much of it fits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    counted = with_prefix_counts(docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "tokens.*")
    stored = written(counted, f"{out_dir or run_folder(spark, 'prefix-counts')}/counts")
    return stored.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                         longest_prefix(F.col("steps"), limit).alias("chars_within_limit"))
