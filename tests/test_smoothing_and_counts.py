import math

import pytest

from catbayes.operators.counting import count_rows
from catbayes.operators.model import CountModel
from catbayes.operators.scoring import all_class_scores, smoothed_class_scores
from catbayes.plans.incremental import CountStore
from catbayes.plans.profiling import mutual_information


def test_smoothing_counts_each_value_once(spark):
    """The value ``x`` occurs with both labels and is one of two values."""
    rows = [(["x"], "a"), (["x"], "b"), (["y"], "b")]
    model = CountModel.fit(spark.createDataFrame(rows, "features array<string>, label string"))
    vectors = spark.createDataFrame([(["x"],)], "features array<string>")
    scores = {r.label: r.s for r in smoothed_class_scores(vectors, model, [1.0]).collect()}
    assert scores == pytest.approx({"a": math.log(1 / 3) + math.log(2 / 4), "b": math.log(2 / 3) + math.log(2 / 5)})


def test_mutual_information_of_huge_counts(spark):
    big = 4_000_000_000
    counts = spark.createDataFrame([(0, "x", "a", big), (0, "y", "b", big), (1, "x", "a", big), (1, "x", "b", big)],
                                   "pos int, value string, label string, n long")
    found = {r.pos: (r.lines, r.mi) for r in mutual_information(counts).collect()}
    assert found[0] == (2 * big, pytest.approx(math.log(2))) and found[1] == (2 * big, pytest.approx(0))


def test_merge_can_be_repeated_after_breaking_off(spark, out_dir, monkeypatch):
    delta = spark.createDataFrame([("value", 0, "x", "a", 2)], "kind string, pos int, value string, label string, n long")
    store = CountStore(spark, f"{out_dir}/store")
    monkeypatch.setattr(spark, "createDataFrame", None)  # the ledger entry fails after the counts are written
    with pytest.raises(TypeError):
        store.merge("first", delta)
    monkeypatch.undo()
    for _ in range(2):
        assert [r.n for r in store.merge("first", delta).collect()] == [2]
    assert [r.n for r in store.merge("second", delta).collect()] == [4]


def test_fit_reads_the_rows_once(spark, out_dir):
    rows = [(["x", None], "a"), (["x", "z"], "b"), (["y", "z"], "b")]
    spark.createDataFrame(rows, "features array<string>, label string").write.parquet(f"{out_dir}/rows")
    labelled = spark.read.parquet(f"{out_dir}/rows")
    plan = count_rows(labelled)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1
    model = CountModel.fit(labelled)
    assert not set(labelled.inputFiles()) & {*model.classes.inputFiles(), *model.features.inputFiles()}
    assert {(r.label, r.n) for r in model.classes.collect()} == {("a", 1), ("b", 2)}
    assert {(r.pos, r.value, r.label, r.n) for r in model.features.collect()} == {
        (0, "x", "a", 1), (0, "x", "b", 1), (0, "y", "b", 1), (1, "z", "b", 2)}


def test_scores_multiply_what_each_class_has_seen(spark):
    vectors = spark.createDataFrame([(["x", "z"],), (["new", None],)], "features array<string>")
    priors = spark.createDataFrame([("a", 0.25), ("b", 0.75)], "label string, prior double")
    likelihoods = spark.createDataFrame([(0, "x", "a", 0.5), (0, "x", "b", 0.125), (1, "z", "b", 0.5)],
                                        "pos int, value string, label string, p double")
    found = {(r.features[0], r.label): r.score for r in all_class_scores(vectors, priors, likelihoods).collect()}
    assert found == {("x", "a"): 0.125, ("x", "b"): 0.75 * 0.125 * 0.5, ("new", "a"): 0.25, ("new", "b"): 0.75}
