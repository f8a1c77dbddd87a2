import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from catbayes.llm import lexical_search
from catbayes.llm.lexical_search import Best, Postings, ranked_documents, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, k):
    """(item_id, rank, doc_id, score) by scoring every document."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held_by = Counter(t for _, c in counts for t in c)
    items = defaultdict(set)
    for item, text in queries:
        items[item].update(terms_of(text))
    rows = []
    for item, terms in items.items():
        found = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score > 0:
                found.append((-score, -1 if doc_id is None else doc_id))
        rows += [(item, i, None if d < 0 else d, -s) for i, (s, d) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows, key=repr)


def test_equals_scoring_every_document(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text").collect()
    got = ranked_documents(spark, tables_dir)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_search(docs, items, 50)


@pytest.mark.parametrize("block_terms", [1, 1000])
def test_odd_rows_in_one_and_many_blocks(spark, odd_docs, no_docs, out_dir, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    queries = [(1, "Same WORDS 中文"), (2, None), (3, " .;"), (4, "absent"), (1, "word here"), (None, "123 x"),
               (5, "here"), (5, "here")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    got = ranked_search(odd_docs, asked, 2, out_dir).collect()
    assert sorted(map(tuple, got), key=repr) == plain_search(docs, queries, 2)
    assert ranked_search(no_docs, asked, 2, f"{out_dir}/no-docs").count() == 0
    assert ranked_search(odd_docs, asked.limit(0), 2, f"{out_dir}/no-queries").count() == 0


def test_bounds_skip_no_document():
    """Random buckets, the longest vectors first, against all inner products."""
    rng = np.random.default_rng(3)
    vocabulary = pa.array([b"a", b"b", b"c", b"d", b"e", b"f"])
    impacts = rng.integers(0, 5, (400, 6)) * rng.integers(1, 1000, (400, 1))
    impacts = impacts[np.argsort(-np.sqrt((impacts.astype(float) ** 2).sum(1)), kind="stable")]
    weights = np.array([9, 1, 4, 0, 7, 2])
    best = Best(np.arange(6), weights, 5)
    for start in range(0, 400, 20):
        part = impacts[start:start + 20]
        batch = pa.RecordBatch.from_pydict({
            "terms": [[vocabulary[j].as_py() for j in np.flatnonzero(row)] for row in part],
            "impacts": [row[row > 0].tolist() for row in part]})
        lengths = np.sqrt((part.astype(float) ** 2).sum(1))
        best.search(np.arange(start, start + 20), lengths, Postings(batch, vocabulary))
    scores = impacts @ weights
    want = sorted(range(400), key=lambda i: (-scores[i], i))[:5]
    assert best.ids.tolist() == want and best.scores.tolist() == scores[want].tolist()
