from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from catbayes.operators import counting, scoring
from catbayes.operators.evaluation import label_agreement, mark_correct, verdict_counts
from catbayes.operators.model import CountModel
from catbayes.operators.scoring import (
    all_class_scores,
    best_class,
    class_score_arrays,
    smoothed_best_class,
    smoothed_predictions,
)
from catbayes.plans.common import classify, classify_counted
from catbayes.plans.training import pooled_model

SCHEMA = "features array<string>, label string"

# A small churn table with three features: plan, region and device.
TRAIN = [("basic north phone", "churn"), ("basic north web", "churn"), ("basic south phone", "churn"),
         ("pro north phone", "stay"), ("pro south web", "stay"), ("pro south web", "stay"),
         ("basic south web", "stay"), ("pro north web", "stay")]
TEST = [("basic north phone", "churn"), ("basic south web", "stay"), ("basic south web", "churn"),
        ("pro south web", "stay"), ("pro north phone", "stay"), ("pro north web", "stay"),
        ("trial east tv", "stay")]
# Exact scores (churn, stay) and the expected prediction per test row.
EXPECTED = [(Fraction(1, 162), Fraction(1, 2700), "churn"), (Fraction(1, 648), Fraction(1, 450), "stay"),
            (Fraction(1, 648), Fraction(1, 450), "stay"), (Fraction(1, 216), Fraction(2, 225), "stay"),
            (Fraction(1, 54), Fraction(1, 675), "churn"), (Fraction(1, 108), Fraction(4, 675), "churn"),
            (Fraction(3, 8), Fraction(5, 8), "stay")]


def _df(spark, rows):
    return spark.createDataFrame([(r[0].split(" "), r[1]) for r in rows], SCHEMA)


def _with_id(spark, rows):
    return spark.createDataFrame([(i, r[0].split(" "), r[1]) for i, r in enumerate(rows)],
                                 "line_id long, features array<string>, label string")


def test_priors_and_likelihoods(spark):
    model = CountModel.fit(_df(spark, TRAIN))
    priors = {r.label: r.prior for r in model.priors().collect()}
    assert priors == pytest.approx({"churn": 3 / 8, "stay": 5 / 8})
    lik = {(r.pos, r.value, r.label): r.p for r in model.likelihoods().collect()}
    assert lik[(0, "basic", "churn")] == pytest.approx(3 / 9)
    assert lik[(0, "basic", "stay")] == pytest.approx(1 / 15)
    assert (0, "pro", "churn") not in lik
    assert lik[(2, "web", "stay")] == pytest.approx(4 / 15)
    sums = model.likelihoods().groupBy("label").agg(F.sum("p").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in sums)


def test_scores_predictions_and_tally(spark):
    model = CountModel.fit(_df(spark, TRAIN))
    pri, lik = model.scoring_tables()
    vectors = counting.distinct_vectors(_df(spark, TEST))
    scores = {(tuple(r.features), r.label): r.score for r in all_class_scores(vectors, pri, lik).collect()}
    preds = {tuple(r.features): r.prediction for r in best_class(vectors, pri, lik).collect()}
    for (text, _), (churn, stay, prediction) in zip(TEST, EXPECTED):
        key = tuple(text.split(" "))
        assert scores[(key, "churn")] == pytest.approx(float(churn), rel=1e-12)
        assert scores[(key, "stay")] == pytest.approx(float(stay), rel=1e-12)
        assert preds[key] == prediction
    tally = {r.correct: r.n for r in verdict_counts(classify(_df(spark, TRAIN), _with_id(spark, TEST))).collect()}
    assert tally == {True: 4, False: 3}


def test_scoring_variants(spark):
    train, test = _df(spark, TRAIN), _with_id(spark, TEST)
    rows = {r.line_id: r.prediction for r in classify(train, test, denominator="class_rows").collect()}
    assert [rows[i] for i in range(7)] == ["churn", "stay", "stay", "stay", "churn", "stay", "stay"]
    both = {r.line_id: r.prediction
            for r in classify(train, test, denominator="class_rows", unseen="zero").collect()}
    assert both[4] == "stay" and both[6] is None
    model = CountModel.fit(train)
    pri, lik = model.scoring_tables()
    log_preds = {tuple(r.features): r.prediction
                 for r in best_class(counting.distinct_vectors(test), pri, lik, log_space=True).collect()}
    assert log_preds[("basic", "north", "phone")] == "churn"
    smooth = smoothed_best_class(counting.distinct_vectors(test), model, [1.0]).collect()
    assert all(r.prediction in ("churn", "stay") for r in smooth)


def test_tie_goes_to_smallest_label(spark):
    train = spark.createDataFrame([(["a"], "2"), (["a"], "10")], SCHEMA)
    model = CountModel.fit(train)
    pri, lik = model.scoring_tables()
    pred = best_class(counting.distinct_vectors(train), pri, lik).collect()
    assert [(r.prediction, r.score) for r in pred] == [("10", 0.5)]


@pytest.mark.parametrize("width, expected", [(148, "x"), (149, None)])
def test_underflow_gives_no_prediction(spark, width, expected):
    train = spark.createDataFrame([(["a"] * width, "x"), (["a"] * width, "y")], SCHEMA)
    model = CountModel.fit(train)
    pri, lik = model.scoring_tables()
    pred = best_class(counting.distinct_vectors(train), pri, lik).collect()
    assert [r.prediction for r in pred] == [expected]
    rows = mark_correct(classify(train, train.withColumn("line_id", F.lit(1)), model=model)).collect()
    assert all(r.correct == (expected == r.label) for r in rows)


def test_pooled_model(spark):
    train = spark.createDataFrame([(["y", "y"], "pos"), (["y", "n"], "pos"), (["n", "n"], "neg")], SCHEMA)
    rows = {(r.kind, r.value, r.label): (r.n, r.p) for r in pooled_model(train).collect()}
    assert rows[("class", None, "pos")] == (2, pytest.approx(2 / 3))
    assert rows[("value", "y", "pos")] == (3, 1.5)
    assert rows[("value", "n", "pos")] == (1, 0.5)
    assert rows[("value", "n", "neg")] == (2, 2.0)


def test_label_agreement(spark):
    pooled = spark.createDataFrame(
        [(["a", "b"], "x"), (["a", "b"], "x"), (["a", "c"], "x"), (["a", "c"], "y"),
         (["b", "b"], "x"), (["b", "b"], "y"), (["b", "b"], "x"), (["b", "b"], "x"), (["c", "c"], "x")], SCHEMA)
    got = {tuple(r.features): r.agree for r in label_agreement(pooled).collect()}
    assert got == {("a", "b"): True, ("a", "c"): False, ("b", "b"): False, ("c", "c"): True}


def test_merged_halves_equal_the_whole(spark):
    rows = _with_id(spark, TRAIN * 3)
    whole = CountModel.fit(rows)
    merged = CountModel.fit(rows.where("line_id % 2 = 0")).merge(CountModel.fit(rows.where("line_id % 2 = 1")))
    key = ["pos", "value", "label"]
    assert sorted(merged.table().select(*key, "n", "p", "prior").collect()) == \
        sorted(whole.table().select(*key, "n", "p", "prior").collect())


def test_scoring_plan_stays_in_the_jvm(spark):
    model = CountModel.fit(_df(spark, TRAIN))
    pri, lik = model.scoring_tables()
    plan = best_class(counting.distinct_vectors(_df(spark, TEST)), pri, lik)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan


@pytest.mark.parametrize("scored", [
    lambda vectors, model: best_class(vectors, *model.scoring_tables()),
    lambda vectors, model: class_score_arrays(vectors, *model.scoring_tables()),
    lambda vectors, model: smoothed_predictions(vectors, model, [0.5, 1.0])])
def test_a_small_model_leaves_nothing_to_shuffle_but_vectors(spark, scored):
    vectors = spark.range(20_000).select(F.array(F.lit("basic"), F.md5(F.col("id").cast("string"))).alias("features"))
    plan = scored(vectors, CountModel.fit(_df(spark, TRAIN)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_vector") == plan.count("REPARTITION_BY_NUM") == 2


@pytest.mark.parametrize("rule", [{}, {"unseen": "zero"}, {"log_space": True}])
def test_positions_get_columns_unless_there_are_too_many(spark, monkeypatch, rule):
    vectors, tables = counting.distinct_vectors(_df(spark, TEST)), CountModel.fit(_df(spark, TRAIN)).scoring_tables()

    def scored():
        found = best_class(vectors, *tables, **rule)
        lists = found._jdf.queryExecution().optimizedPlan().toString().count("collect_list(struct(pos")
        return lists, sorted(map(str, found.collect()))

    with_columns = scored()
    monkeypatch.setattr(scoring, "COLUMNS", 1)
    with_lists = scored()
    assert (with_columns[0], with_lists[0]) == (0, 1)
    assert with_columns[1] == with_lists[1]


def test_counted_vectors_keep_their_labels_while_scored(spark):
    """Every label of a vector is judged, without joining vectors by their features."""
    model = CountModel.fit(_df(spark, TRAIN))
    counted = counting.counted_vectors(_df(spark, TRAIN))
    verdicts = classify_counted(counted, model)
    joined = counted.join(best_class(counting.distinct_vectors(counted), *model.scoring_tables()), "features")
    key = ["features", "label", "n", "prediction"]
    assert sorted(verdicts.select(key).collect()) == sorted(joined.select(key).collect())
    plan = verdicts._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "features#" in line]
