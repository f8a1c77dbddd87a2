from collections import Counter

from catbayes.operators.model import CountModel
from catbayes.plans.evaluation import holdout_accuracy
from catbayes.plans.promotion import compare_models, promote_best_model
from catbayes.plans.published import evaluate_published_models
from catbayes.plans.text_folders import read_probability_lines


def test_best_model_is_published(spark, out_dir):
    """Made-up models: one always says b, one has no priors."""
    new = CountModel.fit(spark.createDataFrame([(["u"], "a")] * 2 + [(["v"], "b")] * 3, "features array<string>, label string"))
    lines = spark.createDataFrame([("always-b", 1, "CLASS\tb\t1.0"), ("no-priors", 1, "u\tattr0\ta\t0.5")],
                                  "model string, line_no int, value string")
    test = spark.createDataFrame([(["v"], "b")] * 3 + [(["v"], "a"), (["w"], "c")], "features array<string>, label string")
    got = compare_models(new, lines, test, out_dir).collect()
    # The new model also says b for v, so it ties with the published one and wins.
    assert sorted(map(tuple, got), key=repr) == sorted([
        (None, 5, 3, 0.6, 0, 0, True), ("always-b", 5, 3, 0.6, 0, 0, False), ("no-priors", 5, 0, 0.0, 0, 3, False)],
        key=repr)
    rows = read_probability_lines(spark, f"{out_dir}/published").rows.collect()
    assert {(r.kind, r.pos, r.value, r.label, r.p) for r in rows} == {
        ("class", None, None, "a", 0.4), ("class", None, None, "b", 0.6), ("value", 0, "u", "a", 1.0),
        ("value", 0, "v", "b", 1.0)}
    untested = compare_models(new, lines, test.limit(0), f"{out_dir}/untested").collect()
    assert [(r.n, r.accuracy) for r in untested] == [(0, None)] * 3 and sum(r.chosen for r in untested) == 1


def test_comparison_agrees_with_each_models_own_tally(spark, tables_dir):
    got = {r.model: r for r in promote_best_model(spark, tables_dir).collect()}
    right = Counter({r.model: r.n for r in evaluate_published_models(spark, tables_dir).where("correct").collect()})
    new = holdout_accuracy(spark, tables_dir).first()
    right[None] = new.correct
    assert {m: r.correct for m, r in got.items()} == {m: right[m] for m in got} and len(got) == 4
    assert all(r.n == new.n and r.only_this - r.only_new == r.correct - new.correct for r in got.values())
    assert [r.correct for r in got.values() if r.chosen] == [max(right.values())]
