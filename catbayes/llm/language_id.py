"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent one- to three-letter
sequences, most frequent first, words padded with a gap on both sides.  A
document gets the same list from its whole text and is compared with every
profile by the out-of-place distance: how many ranks each of its n-grams lies
away from its rank in the profile, with the full profile length for n-grams
that the profile lacks.  The nearest profile gives the language.

Profiles are learned from labelled documents.  The expected number of
documents per language is bounded by ``docs_per_language``, chosen by a hash
of their id; their n-grams are counted by Spark and only the finished
profiles (``PROFILE_SIZE`` entries for each language) reach the session.

A text that is null or has no letter gets the language ``und`` and score 0, as
does every text when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.llm.texts import bound_batches, per_text

PROFILE_SIZE = 400
UNDETERMINED = "und"
GAP = 1  # stands for whatever is between two words


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point: itself if it is a letter, else ``GAP``."""
    return np.array([c if chr(c).isalpha() else GAP for c in range(0x110000)], dtype=np.uint64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as packed numbers, and their counts."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = letter_table()[points]
    letters = letters[(letters != GAP) | np.append(True, letters[:-1] != GAP)]  # one gap between words
    if len(letters) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    shift = np.uint64(21)
    pairs = (letters[:-1] << shift) | letters[1:]
    triples = ((pairs[:-1] << shift) | letters[2:])[letters[1:-1] != GAP]
    grams = np.concatenate([letters[letters != GAP], pairs, triples]).view(np.int64)
    return np.unique(grams, return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` n-grams, most frequent first, ties by value."""
    return grams[np.lexsort((grams, -counts))[:n]]


class Profiles:
    """Ranks of n-grams per language."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self.grams = np.unique(np.array([g for x in ranked.values() for g in x], dtype=np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(ranked)), -1, dtype=np.int32)
        for k, language in enumerate(self.languages):
            at = np.searchsorted(self.grams, np.array(ranked[language], dtype=np.int64))
            self.ranks[at, k] = np.arange(len(at))

    def nearest(self, text: str) -> tuple[str, float]:
        """The language whose profile is nearest, and 1 minus the distance as
        a share of the largest possible one."""
        own = most_frequent(*ngram_counts(text), PROFILE_SIZE)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        at[at == len(self.grams)] = 0
        at[self.grams[at] != own] = len(self.grams)
        ranks = self.ranks[at]
        places = np.abs(ranks - np.arange(len(own))[:, None])
        distance = np.where(ranks < 0, PROFILE_SIZE, places).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (PROFILE_SIZE * len(own))


def learn_profiles(labelled: DataFrame, docs_per_language: int = 3000) -> Profiles:
    """Profiles of the languages in ``labelled`` (doc_id, text, lang).  Rows
    without a language are ignored."""
    bound_batches(labelled.sparkSession)
    labelled = labelled.where(F.col("lang").isNotNull())
    share = labelled.groupBy("lang").agg((F.lit(float(docs_per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64(F.lit("profile"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text")  # a row a language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_language.setdefault(language, []).append(text or "")
            for language, texts in by_language.items():
                grams, counts = ngram_counts("\n".join(texts))
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([language] * len(grams), pa.string()), "gram": grams, "n": counts})

    counted = sample.mapInArrow(count, "lang string, gram long, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (counted.withColumn("rank", F.row_number().over(by_rank))
              .where(F.col("rank") <= PROFILE_SIZE)
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("profile")))
    return Profiles({r.lang: [x.gram for x in r.profile] for r in ranked.collect()})


def with_language(docs: DataFrame, profiles: Profiles, text: str = "text",
                  into: str = "language") -> DataFrame:
    """``docs`` with a struct (lang, score) in column ``into``."""
    bound_batches(docs.sparkSession)
    predict = per_text(profiles.nearest, {"lang": pa.string(), "score": pa.float64()},
                       "struct<lang:string,score:double>")
    return docs.withColumn(into, predict(F.col(text)))


def held_out() -> Column:
    """One document in five, by its id, is kept away from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; four fifths of the labelled
    documents serve for learning, the others are marked ``held_out``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return with_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
