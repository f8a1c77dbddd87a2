import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from catbayes.llm import pitman_yor, words
from catbayes.llm.pitman_yor import FIRST_WORD, RESTAURANTS, Lookup, Seating, Totals, drawn_tables, log_gamma

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def counted_alone(docs, out):
    """held_out, n_tokens, n_known, train_tokens and base_score, plainly."""
    tokens = [words_of(text) + ["\n"] for _, text in docs]
    held = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in docs]
    counts = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total = counts.total()
    return [(i, h, len(t), sum(counts[w] > 0 for w in t), total,
             pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)))
            for (i, _), t, h in zip(docs, tokens, held)]


def test_documents_and_held_out_texts(spark, tables_dir):
    got = sorted(pitman_yor.scored_documents(spark, tables_dir).collect())
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    assert [tuple(r)[:6] for r in got] == counted_alone(sorted(docs, key=lambda d: d.doc_id), got)
    unseen = [r for r in got if r.held_out]
    n = sum(r.n_tokens for r in unseen)
    # The context says more than counts of single words, for texts never seen.
    assert sum(r.score for r in unseen) / n > sum(r.base_score for r in unseen) / n + 0.1


def test_odd_rows(spark, odd_docs, no_docs, out_dir, monkeypatch):
    monkeypatch.setattr(pitman_yor, "BLOCK_WORDS", 10)
    monkeypatch.setattr(pitman_yor, "HELD_SUMS", 10)
    monkeypatch.setattr(pitman_yor, "TEXTS_AT_ONCE", 2)
    monkeypatch.setattr(pitman_yor, "RUN", 3)
    texts = odd_docs.select(F.col("doc_id").alias("id"), pitman_yor.held_out("doc_id").alias("held_out"), "text")
    got = pitman_yor.scored_texts(texts, out_dir).collect()
    want = counted_alone([(r.doc_id, r.text) for r in odd_docs.collect()], got)

    def key(row):
        return row[0] is not None, row[0] or 0, row[2]

    assert [tuple(r)[:6] for r in sorted(got, key=key)] == sorted(want, key=key)
    assert all(-math.inf < r.score < 0 for r in got)
    assert pitman_yor.scored_texts(texts.limit(0), f"{out_dir}/none").count() == 0
    unlearned = pitman_yor.scored_texts(texts.withColumn("held_out", F.lit(True)), f"{out_dir}/unlearned").collect()
    assert len(unlearned) == len(got) and all(r.n_known == r.train_tokens == 0 for r in unlearned)


def test_rare_words_foretell_what_follows(spark, out_dir, monkeypatch):
    """Made-up names that always come in the same pairs and all end alike."""
    monkeypatch.setattr(pitman_yor, "FREQUENT", 1)
    pairs = [f"first{i}x second{i}x" for i in range(40)]
    rows = [(i, False, " ".join(pairs[i:] + pairs[:i])) for i in range(10)]
    rows += [(100, True, "first3x second3x first8x second8x"), (101, True, "first3x second8x first8x second3x")]
    texts = spark.createDataFrame(rows, "id long, held_out boolean, text string")
    scores = {r.id: r.score for r in pitman_yor.scored_texts(texts, out_dir).collect()}
    assert scores[100] > scores[101] + 3


def test_probabilities_after_a_rare_word_add_up_to_one():
    above = np.array([0.5, 0.2, 0.2, 0.1])  # of all words there are
    seen = np.array([0, 0, 0, 1, 2])  # in training texts; the last word is new here
    words = np.r_[seen, np.arange(4)] << pitman_yor.LOW_BITS
    contexts = (7 << pitman_yor.LOW_BITS) + np.r_[np.ones(5, int), np.zeros(4, int)]
    parts = pitman_yor.followers(contexts, np.zeros(9), above[np.r_[seen, np.arange(4)]], words)
    p = pitman_yor.probabilities_after(parts)
    assert p[5:].sum() == pytest.approx(1) and p[5] > p[6] > p[8]


def test_hashes_tell_words_apart(monkeypatch):
    """Texts cut into small pieces give the words of the plain splitter."""
    monkeypatch.setattr(words, "PIECE", 7)
    texts = [b"Ab ab  a\tb", None, b"", b" \n ", b"longer-than-a-piece x\x00 \xc3\xa9t\xc3\xa9", b"ab\x0bb"]
    hashes, last, sizes = words.hashed_words(texts)
    plain = [words.spaced_words(t) for t in texts]
    assert sizes.tolist() == [len(p) for p in plain]
    flat = [w for p in plain for w in p]
    assert last.tolist() == [w[-1] for w in flat]
    assert len(set(zip(hashes.tolist(), flat))) == len(set(flat)) == len(set(hashes.tolist()))


def table_law(customers, strength, chance):
    """The law of the number of tables, by the recursion over customers."""
    ways = [0.0, 1.0]
    for n in range(1, customers):
        ways = [0.0] + [ways[t - 1] + (n - t / 2) * (ways[t] if t < len(ways) else 0) for t in range(1, n + 2)]
    weights = [0.0] + [ways[t] * math.prod(strength + k / 2 for k in range(t)) * chance ** t
                       for t in range(1, customers + 1)]
    return np.array(weights) / sum(weights)


@pytest.mark.parametrize("customers, strength, chance", [
    (2, 3.0, 0.1), (5, 40.0, 0.05), (12, 300.0, 0.2), (60, 500.0, 0.9), (60, 5000.0, 0.05)])
def test_law_of_tables(customers, strength, chance):
    draws = (np.arange(200_000) + np.random.default_rng(1).random(200_000)) / 200_000
    tables = drawn_tables(*(np.full(len(draws), float(v)) for v in (customers, strength, chance)), draws)
    got = np.bincount(tables.astype(int), minlength=customers + 1) / len(draws)
    assert np.abs(got - table_law(customers, strength, chance)).max() < 0.01


def test_log_gamma():
    x = np.array([1, 1.5, 2, 7.25, 1e3, 1e8])
    assert log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], rel=1e-12, abs=1e-9)


def test_probabilities_of_all_words_add_up_to_one():
    """In every restaurant, with the totals of the very same seating."""
    rng = np.random.default_rng(5)
    text = rng.zipf(1.5, 5000) % 50
    frequent = range(5)
    parent = np.zeros(RESTAURANTS, np.int64)
    parent[FIRST_WORD:FIRST_WORD + 5] = [1, 1, 2, 3, 3]
    counts = Counter((int(w) << 11) | (FIRST_WORD + int(b) if b in frequent else 1 + int(b) % 4)
                     for b, w in pairwise(text))
    cells = np.array(sorted(counts), np.int64)
    n = np.array([counts[c] for c in cells.tolist()])
    n_words = len(np.unique(cells >> 11))
    seating = Seating(cells, n, Totals(np.zeros(RESTAURANTS), np.zeros(RESTAURANTS), parent, n_words))
    seating.redraw(0)
    customers, tables = np.zeros(RESTAURANTS), np.zeros(RESTAURANTS)
    for places, c, t in ((seating.places, seating.counts, seating.tables),
                         (seating.end_places, seating.end_counts, seating.end_tables),
                         (np.zeros(n_words, int), seating.word_counts, seating.word_tables)):
        customers += np.bincount(places, c, RESTAURANTS)
        tables += np.bincount(places, t, RESTAURANTS)
    seating.totals = Totals(customers, tables, parent, n_words)
    seating.averaged = seating.probabilities
    lookup = Lookup(seating)
    words = np.r_[seating.words, 999 << 11]  # all known ones and the unknown one
    for place in (1, 2, 3, 4, *range(FIRST_WORD, FIRST_WORD + 5)):
        assert lookup.of(words, np.full(len(words), place)).sum() == pytest.approx(1)
