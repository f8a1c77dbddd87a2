import random
import re

from pyspark import Broadcast
from pyspark.sql import functions as F

from catbayes.llm import decontamination
from catbayes.llm.decontamination import count_covered, with_shared_passages


def by_definition(doc, items):
    """Positions of document words inside occurrences of item windows, and the
    items that have one."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(doc), set(), set()
    for item, text in items:
        own = cut(text)
        n = min(10, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def compare(spark, docs, items, **options):
    docs_df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    leaks = with_shared_passages(docs_df, items_df, **options)
    got = leaks.select("doc_id", "leaks.n_words", count_covered("leaks.passages").alias("hit"),
                       F.array_sort(F.array_distinct("leaks.passages.item")).alias("items"))
    for r in got.collect():
        assert (r.n_words, r.hit, r["items"]) == by_definition(docs[r.doc_id], items), docs[r.doc_id]


def test_equals_window_search(spark):
    rng = random.Random(11)
    some = lambda n, alphabet: " ".join(rng.choices(alphabet, k=n))
    few, many = ["a", "B", "c,d", "É"], [f"w{i}" for i in range(300)]
    items = [(i, some(rng.randint(0, 40), rng.choice([few, many]))) for i in range(30)] + [(99, None), (3, "a a B")]
    docs = [None, "", "!?"]
    for _ in range(200):
        words = some(rng.randint(0, 60), rng.choice([few, many])).split()
        passage = (rng.choice(items)[1] or "").split()
        start = rng.randint(0, len(passage))
        at = rng.randint(0, len(words))
        docs.append(" ".join(words[:at] + passage[start:start + rng.randint(5, 20)] + words[at:]))
    compare(spark, docs, items)
    compare(spark, docs, items, block_words=200)


def test_one_block_is_held_at_a_time(spark, odd_docs, monkeypatch):
    events, look_up, destroy = [], decontamination.look_up, Broadcast.destroy
    monkeypatch.setattr(decontamination, "look_up", lambda block: events.append("held") or look_up(block))
    monkeypatch.setattr(Broadcast, "destroy", lambda self, *a: events.append("released") or destroy(self, *a))
    benchmark = spark.createDataFrame([(None, f"w{i} same words here") for i in range(20)] + [(1, "same words here")],
                                      "item_id long, text string")
    found = with_shared_passages(odd_docs, benchmark, block_words=20)
    assert events == ["held", "released"] * (len(events) // 2) and len(events) >= 4
    assert found.columns == [*odd_docs.columns, "leaks"]
    rows = found.collect()
    assert len(rows) == odd_docs.count() and sum(bool(r.leaks.passages) for r in rows) == 4


def test_odd_rows(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "same words here"), (2, None)], "item_id long, text string")
    found = with_shared_passages(odd_docs, benchmark)
    assert sum(bool(r.leaks.passages) for r in found.collect()) == 4
    assert with_shared_passages(no_docs, benchmark).count() == 0
    assert not any(r.leaks.passages for r in with_shared_passages(odd_docs, benchmark.limit(0)).collect())
