import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from catbayes.operators.counting import counted_vectors
from catbayes.operators.model import CountModel
from catbayes.plans.explanation import answer_drift, calibration, explanations


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [([rng.choice("uvw"), rng.choice("xy")], rng.choice("aab")) for _ in range(60)] + [(["rare", "x"], "c")]


def scores_of(rows, vector):
    """Prior and likelihoods, by class, that a vector meets."""
    classes = Counter(label for _, label in rows)
    cells = Counter((i, v, label) for f, label in rows for i, v in enumerate(f))
    return {c: (n / len(rows), [cells[i, v, c] / (2 * n) or 1.0 for i, v in enumerate(vector)])
            for c, n in classes.items()}


def ranked(rows, vector):
    totals = {c: prior * math.prod(p) for c, (prior, p) in scores_of(rows, vector).items()}
    return sorted(totals, key=lambda c: (-totals[c], c)), totals


def labelled(spark, rows):
    return spark.createDataFrame(rows, "features array<string>, label string")


def test_weights_tell_prediction_from_rival(spark, rows):
    vectors = [["u", "x"], ["rare", "y"], ["new", "x"]]
    got = explanations(spark.createDataFrame([(v,) for v in vectors], "features array<string>"),
                       CountModel.fit(labelled(spark, rows))).collect()
    want = {}
    for v in vectors:
        (first, second, *_), _ = ranked(rows, v)
        parts = scores_of(rows, v)
        for i, (p, q) in enumerate(zip(parts[first][1], parts[second][1])):
            want[tuple(v), i] = v[i], first, second, pytest.approx(math.log(p) - math.log(q))
    assert {(tuple(r.features), r.pos): (r.value, r.prediction, r.rival, r.weight) for r in got} == want


def test_confidence_against_accuracy(spark, rows):
    test = rows[:30] + [(["new", "new"], "a")]
    bands = defaultdict(list)
    for vector, label in test:
        (first, *_), totals = ranked(rows, vector)
        confidence = totals[first] / sum(totals.values())
        bands[min(int(confidence * 10), 9)].append((first == label, confidence))
    got = calibration(counted_vectors(labelled(spark, test)), CountModel.fit(labelled(spark, rows))).collect()
    assert {r.band: (r.n, r.correct, r.accuracy, r.mean_confidence) for r in got} == {
        b: (len(v), sum(c for c, _ in v), pytest.approx(sum(c for c, _ in v) / len(v)),
            pytest.approx(sum(p for _, p in v) / len(v))) for b, v in bands.items()}


def test_drift_of_answers(spark):
    month = dt.date(2026, 5, 1)
    answers = [(month, ["u", "x", None]), (month, ["new", None, "q"]), (month, ["u", "x", None]), (month, ["w", "x", None])]
    learned = [(0, "u", 2), (0, "v", 2), (1, "x", 5)]
    got = answer_drift(spark.createDataFrame(answers, "month_start date, features array<string>"),
                       spark.createDataFrame(learned, "pos int, value string, n bigint")).collect()
    assert sorted((r.pos, r.n, r.distance, r.unseen_share) for r in got) == [
        (0, 4, 0.5, 0.5), (1, 3, 0.0, 0.0), (2, 1, None, 1.0)]
