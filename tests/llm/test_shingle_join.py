import random
import re

import numpy as np
import pytest

from catbayes.llm import shingle_join
from catbayes.llm.components import connected_components
from catbayes.llm.shingle_join import cheapest_boundary, similar_groups, without_near_duplicates


def by_definition(docs):
    """Set sizes and smallest reachable ids by comparing all pairs."""
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def edited_texts(rng):
    """Made-up texts of many sizes, each with a chain of edited copies."""
    vocabulary = [f"w{i}" for i in range(400)]
    shared = rng.choices(vocabulary, k=40)
    for size in [*range(1, 30), 40, 60, 100, 200]:
        words = rng.choices(vocabulary, k=size)
        if size % 3 == 0:
            words += shared
        for _ in range(rng.randint(2, 12)):
            yield " ".join(words)
            words = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                words.append(rng.choice(vocabulary))


@pytest.mark.parametrize("boundary", [None, 0, 12])
def test_groups_equal_comparing_all_pairs(spark, out_dir, monkeypatch, boundary):
    if boundary is not None:
        monkeypatch.setattr(shingle_join, "cheapest_boundary", lambda by_size: boundary)
    texts = [None, "", " \n", "A b", "a B", *edited_texts(random.Random(8))]
    docs = list(enumerate(texts))
    random.Random(1).shuffle(docs)
    groups = similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), out_dir)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == by_definition(docs)


@pytest.mark.parametrize("carried", [3, 16])
def test_groups_of_copies_around_the_limit(spark, out_dir, monkeypatch, carried):
    """Made-up copies of one text, most pairs of them just below the limit."""
    monkeypatch.setattr(shingle_join, "CARRIED", carried)
    monkeypatch.setattr(shingle_join, "cheapest_boundary", lambda by_size: 12)
    rng, texts = random.Random(5), []
    words = [f"w{rng.randrange(5000)}" for _ in range(300)]
    for k in range(70):
        copy = words[:rng.randint(260, 300)]
        for at in rng.sample(range(len(copy)), rng.randint(3, 12)):
            copy[at] = f"edit{rng.randrange(40)}"
        texts.append(" ".join(copy))
    docs = list(enumerate(texts))
    groups = similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), out_dir)
    expected = by_definition(docs)
    assert 1 < len({top for _, top in expected.values()}) < len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == expected


def test_boundary_follows_the_cost():
    def boundary(mates):
        """With lists of ``mates`` members for sets of every size."""
        return cheapest_boundary({n: (10, 10 * mates * shingle_join.list_prefix(n)) for n in range(3, 200)})

    assert 3 < boundary(0) < boundary(30) < boundary(200)


def test_lists_are_measured_by_their_rarest_shingles(spark):
    text = " ".join(f"w{k}" for k in range(12))  # eight shingles, entered in six lists
    shingles = shingle_join.shingle_set(text)
    known = spark.sparkContext.broadcast((shingles[:5], np.array([10, 20, 30, 40, 50])))
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "too short")], "doc_id long, text string")
    assert shingle_join.list_mates(docs, known) == {8: (2, 2 * (10 + 20 + 30))}


def test_components_of_a_chain_and_a_ring(spark, out_dir):
    links = [(i, i + 1) for i in range(30)] + [(100 + i, 100 + (i + 1) % 7) for i in range(7)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), out_dir)
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(31)} | {(100 + i, 100) for i in range(7)}


def test_odd_rows(odd_docs, no_docs, out_dir):
    assert similar_groups(odd_docs, f"{out_dir}/a").count() == odd_docs.count()
    left = without_near_duplicates(odd_docs, f"{out_dir}/b")
    assert left.columns == odd_docs.columns
    assert sum(r.text == "same words here" for r in left.collect()) == 1
    assert similar_groups(no_docs, f"{out_dir}/c").count() == 0
