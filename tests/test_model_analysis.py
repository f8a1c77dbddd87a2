"""Analyses of the model's assumptions and behaviour against plain versions."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from catbayes.plans.backtest import backtest
from catbayes.plans.binning import bins
from catbayes.plans.common import labelled
from catbayes.plans.dependence import attribute_dependence


def train_rows(spark, tables_dir, keep=()):
    return labelled(spark, tables_dir, "train_lines", keep).collect()


def test_dependence_of_all_pairs(spark, tables_dir):
    seen = defaultdict(Counter)
    for r in train_rows(spark, tables_dir):
        for (i, a), (j, b) in combinations(enumerate(r.features), 2):
            seen[i, j][a, b, r.label] += 1
    want = {}
    for pair, n in seen.items():
        total, ac, bc, c = n.total(), Counter(), Counter(), Counter()
        for (a, b, label), k in n.items():
            ac[a, label] += k
            bc[b, label] += k
            c[label] += k
        want[pair] = total, pytest.approx(sum(
            k / total * math.log(k * c[x] / (ac[a, x] * bc[b, x])) for (a, b, x), k in n.items()), abs=1e-9)
    assert {(r.pos_a, r.pos_b): (r.lines, r.dependence) for r in attribute_dependence(spark, tables_dir).collect()} == want


def entropy(rows):
    counts = Counter(label for _, label in rows)
    return -sum(n / len(rows) * math.log2(n / len(rows)) for n in counts.values()), len(counts)


def plain_bins(rows):
    """Starts of the bins, by trying every cut of every group."""
    h, k = entropy(rows)
    n, best = len(rows), None
    for cut in sorted({v for v, _ in rows})[1:]:
        sides = [r for r in rows if r[0] < cut], [r for r in rows if r[0] >= cut]
        after = sum(len(s) * entropy(s)[0] for s in sides) / n
        if best is None or after < best[0] - 1e-12:
            best = after, cut, sides
    if best is None:
        return []
    after, cut, (low, high) = best
    (h1, k1), (h2, k2) = entropy(low), entropy(high)
    if not h - after > (math.log2(n - 1) + math.log2(3 ** k - 2) - k * h + k1 * h1 + k2 * h2) / n:
        return []
    return [*plain_bins(low), cut, *plain_bins(high)]


def test_bins_equal_trying_every_cut(spark, out_dir):
    rng = random.Random(8)
    values = {"steps": [(v, "ab"[v >= 30] if rng.random() < 0.9 else "c") for v in rng.choices(range(60), k=600)],
              "three": [(v, "abc"[(v > 9) + (v > 14)]) for v in rng.choices(range(-5, 20), k=300)],
              "noise": [(v, rng.choice("ab")) for v in rng.choices(range(20), k=200)],
              "single": [(4, "a"), (4, "b")], "one": [(1, "a")]}
    rows = [(a, v, label) for a, pairs in values.items() for v, label in pairs] + [("one", None, "b")]
    got = bins(spark.createDataFrame(rows, "attribute string, value int, label string"), out_dir).collect()
    want = []
    for attribute, pairs in values.items():
        ends = [None, *plain_bins(pairs), None]
        for i, (low, high) in enumerate(zip(ends, ends[1:]), 1):
            n = sum((low is None or v >= low) and (high is None or v < high) for v, _ in pairs)
            want.append((attribute, i, low, high, n))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(w[0] == "three" for w in want) == 3


def plain_prediction(rows, vector):
    """Prior times the likelihoods of what each class has seen."""
    classes = Counter(label for _, label in rows)
    cells = Counter((i, v, label) for features, label in rows for i, v in enumerate(features))
    sizes = Counter()
    for (_, _, label), n in cells.items():
        sizes[label] += n
    scores = {label: n / len(rows) * math.prod(
        cells[i, v, label] / sizes[label] for i, v in enumerate(vector) if (i, v, label) in cells)
        for label, n in classes.items()}
    return min(scores, key=lambda c: (-scores[c], c))


def test_backtest_learns_from_earlier_months_only(spark, out_dir):
    """Made-up lines of five months, one of them without any."""
    rng = random.Random(2)
    months = [dt.date(2026, m, 1) for m in (1, 2, 4, 5, 12)]
    rows = [(rng.choice(months), [rng.choice("xyz"), rng.choice("uv")], rng.choice(["a", "b", "bb"])) for _ in range(150)]
    got = backtest(spark.createDataFrame(rows, "month_start date, features array<string>, label string"), out_dir)
    want = []
    for month in months[1:]:
        before = [(f, label) for m, f, label in rows if m < month]
        now = [(f, label) for m, f, label in rows if m == month]
        correct = sum(plain_prediction(before, f) == label for f, label in now)
        want.append((month, len(before), len(now), correct, correct / len(now)))
    assert sorted(map(tuple, got.collect())) == want
