import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from catbayes.llm.target_resampling import cutoff_bracket, mark_drawn, ranked_draw, resampled_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in WORD.findall(lower)]


def plain_draw(docs, target, percent, at_least):
    """(doc_id, n_features, weight, score, rank) by sorting all scores."""
    runs = [(doc_id, buckets(text)) for doc_id, text in docs]
    corpus = Counter(b for _, r in runs for b in r)
    wanted = Counter(b for text in target for b in buckets(text))
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, r in runs:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
                     for b in r)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((doc_id, len(r), weight, score))
    rows.sort(key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    take = percent * sum(r[1] >= at_least for r in rows) // 100
    ranks = iter(range(1, take + 1))
    return [(*r, next(ranks, None) if r[1] >= at_least else None) for r in rows]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_draw_equals_sorting_all_scores(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("text").collect()]
    assert in_order(resampled_documents(spark, tables_dir).collect()) == in_order(plain_draw(docs, target, 10, 20))


@pytest.mark.parametrize("percent", [0, 30, 100])
def test_odd_rows(spark, odd_docs, no_docs, out_dir, percent):
    """Null, empty, repeated and very long texts, null and repeated ids."""
    target = odd_docs.select("text", "doc_id").where("doc_id = 3")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    want = plain_draw(docs, [r.text for r in target.collect()], percent, 1)
    assert in_order(ranked_draw(odd_docs, target, percent, 1, out_dir).collect()) == in_order(want)
    assert ranked_draw(no_docs, no_docs, percent, 1, f"{out_dir}/none").count() == 0
    assert ranked_draw(odd_docs, no_docs, percent, 1, f"{out_dir}/aimless").count() == len(docs)


def test_cutoff_among_equal_scores(spark, out_dir):
    """Most scores are equal, so only the ids tell where to cut."""
    scores = spark.range(1000).selectExpr("id AS doc_id", "if(id % 10 = 0, id, 5) AS score")
    for take in (1, 95, 500, 999):
        low, high, above = cutoff_bracket(scores, 1000, take)
        assert above < take and low <= high
        drawn = mark_drawn(scores, take, f"{out_dir}/{take}").where("drawn").collect()
        want = sorted(scores.collect(), key=lambda r: (-r.score, r.doc_id))[:take]
        assert sorted(drawn) == sorted((*r, True) for r in want)
