"""Streams of made-up respondent deliveries: corrected, repeated, late and out of order."""

import datetime as dt
import itertools
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from catbayes.operators.model import CountModel
from catbayes.plans.respondents import ANSWERS, RESPONDENT_SCHEMA, merge_deliveries, respondent_snapshot
from catbayes.sources.batches import BatchTable
from catbayes.streaming.landing import process_landed
from catbayes.streaming.respondents import stream_daily_accuracy, stream_respondent_model, stream_score_respondents
from catbayes.streaming.survey_lines import stream_prepare_survey_lines

START = dt.datetime(2026, 3, 1, 12)


def delivery(respondent, revision, sector, label, hours=1, age=None, day=0):
    surveyed = START + dt.timedelta(days=day)
    row = {"respondent_id": respondent, "revision": revision, "site": "st", "surveyed_at": surveyed,
           "ingested_at": surveyed + dt.timedelta(hours=hours), "sector": sector, "age": age, "income_band": label}
    columns = [c.split()[0] for c in RESPONDENT_SCHEMA.split(", ")]
    return tuple(row.get(c) for c in columns)


# Respondent 1 changes answers and label, 2 loses the label, 3 gains it, 4 comes once.
DELIVERIES = [delivery(1, 1, "a", "low", age=30), delivery(1, 2, "b", "high"), delivery(2, 1, "a", "low"),
              delivery(2, 3, "a", None), delivery(3, 1, "c", None), delivery(3, 2, "c", "mid", age=40),
              delivery(4, 1, None, "low"), delivery(1, 2, "b", "high")]


def land(spark, folder, rows):
    spark.createDataFrame(rows, RESPONDENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def counts_of(model):
    return {(r.pos, r.value, r.label): r.n for r in model.count_rows().collect()}


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5, 6, 7], [7, 5, 3, 6, 1, 4, 2, 0]])
def test_model_follows_the_highest_revisions(spark, out_dir, order):
    want = Counter()
    for label, answers in (("high", {"sector": "b"}), ("mid", {"sector": "c", "age": "40"}), ("low", {})):
        want[None, None, label] += 1
        want.update((ANSWERS.index(c), v, label) for c, v in answers.items())
    for rows in itertools.batched((DELIVERIES[i] for i in order), 3):  # stops after each and starts again
        land(spark, f"{out_dir}/landing", list(rows))
        model = stream_respondent_model(spark, f"{out_dir}/landing", f"{out_dir}/store", f"{out_dir}/checkpoint", 1)
    assert counts_of(model) == want


def test_deliveries_meet_stored_answers_once(spark, out_dir, monkeypatch):
    """What a batch changes is joined once, not again for every table it goes to."""
    add, plans = BatchTable.add, []

    def noted(self, batch, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        add(self, batch, rows)

    monkeypatch.setattr(BatchTable, "add", noted)
    land(spark, f"{out_dir}/landing", DELIVERIES)
    stream_respondent_model(spark, f"{out_dir}/landing", f"{out_dir}/store", f"{out_dir}/checkpoint", 1)
    assert plans and not any("Join" in plan for plan in plans)


def test_model_after_a_batch_broke_off(spark, out_dir, monkeypatch):
    args = f"{out_dir}/landing", f"{out_dir}/store", f"{out_dir}/checkpoint", 1
    land(spark, args[0], DELIVERIES[:1])
    stream_respondent_model(spark, *args)
    land(spark, args[0], DELIVERIES[1:2])
    add = BatchTable.add

    def fail_at_answers(self, batch, rows):
        if self.path.endswith("answers"):
            raise RuntimeError("lost")
        add(self, batch, rows)

    monkeypatch.setattr(BatchTable, "add", fail_at_answers)
    with pytest.raises(Exception, match="lost"):
        stream_respondent_model(spark, *args)
    monkeypatch.undo()
    model = stream_respondent_model(spark, *args)
    assert counts_of(model) == {(None, None, "high"): 1, (ANSWERS.index("sector"), "b", "high"): 1}


def model_of_sectors(spark):
    """Says ``low`` for sector a and ``high`` for b."""
    vector = [None] * len(ANSWERS)
    rows = []
    for value, label, n in (("a", "low", 3), ("a", "high", 1), ("b", "high", 3), ("b", "low", 1)):
        vector[ANSWERS.index("sector")] = value
        rows += [(list(vector), label)] * n
    return CountModel.fit(spark.createDataFrame(rows, "features array<string>, label string"))


def test_scores_each_revision_once(spark, out_dir):
    args = model_of_sectors(spark), f"{out_dir}/landing", f"{out_dir}/out", f"{out_dir}/checkpoint", 1
    land(spark, args[1], DELIVERIES[:3])
    stream_score_respondents(spark, *args)
    land(spark, args[1], DELIVERIES[2:])  # two copies among them
    got = sorted(stream_score_respondents(spark, *args).collect())
    assert [r[:2] for r in got] == [(1, 1), (1, 2), (2, 1), (2, 3), (3, 1), (3, 2), (4, 1)]
    assert [r.prediction for r in got[:4]] == ["low", "high", "low", "low"]


def test_daily_accuracy_sets_late_deliveries_apart(spark, out_dir):
    rows = [delivery(1, 1, "a", "low"), delivery(1, 1, "a", "low"), delivery(2, 1, "a", "high", hours=48),
            delivery(3, 1, "a", "low", hours=49), delivery(4, 1, "b", None), delivery(5, 1, "b", "high", day=1),
            delivery(6, 1, "b", "high", hours=60, day=2), delivery(6, 1, "b", "high", hours=60, day=2)]
    args = model_of_sectors(spark), f"{out_dir}/landing", f"{out_dir}/out", f"{out_dir}/checkpoint"
    for part in (rows[:3], rows[3:7], rows[7:]):
        land(spark, args[1], part)
        got = stream_daily_accuracy(spark, *args, files_per_batch=1).collect()
    day = START.date()
    assert sorted(map(tuple, got)) == [(day, 2, 1, 1), (day + dt.timedelta(1), 1, 1, 0),
                                       (day + dt.timedelta(2), 0, 0, 1)]
    late = spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/out/late")
    assert sorted(r.respondent_id for r in late.collect()) == [3, 6]


def test_seen_revisions_are_stored_not_held_in_memory(spark, out_dir):
    """The streams have no state that grows with every delivery, and still drop repeats."""
    model = model_of_sectors(spark)
    for name, job in (("scores", stream_score_respondents), ("days", stream_daily_accuracy)):
        out = f"{out_dir}/{name}"
        for part in (DELIVERIES[:3], DELIVERIES[1:]):
            land(spark, f"{out}/landing", part)
            job(spark, model, f"{out}/landing", f"{out}/out", f"{out}/checkpoint", files_per_batch=1)
        assert not (Path(out) / "checkpoint/state").exists()
        seen = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/out/seen/v*")
        assert sorted(map(tuple, seen.collect())) == sorted({row[:2] for row in DELIVERIES})


def test_snapshot_merges_later_deliveries(spark, out_dir):
    stored = respondent_snapshot(spark, f"{out_dir}/snapshot")
    for rows in (DELIVERIES[1:3], DELIVERIES[:1], DELIVERIES[3:]):  # the second holds a lower revision
        merge_deliveries(stored, spark.createDataFrame(rows, RESPONDENT_SCHEMA))
    assert sorted((r.respondent_id, r.revision, r.income_band) for r in stored.current().collect()) == [
        (1, 2, "high"), (2, 3, None), (3, 2, "mid"), (4, 1, "low")]


def test_batch_table_keeps_its_rows_when_compacted(spark, out_dir):
    table = BatchTable(spark, f"{out_dir}/t", "k int, n bigint",
                       lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), compact_after=2)
    assert table.current().count() == 0
    for i in range(6):
        for _ in range(2):  # the second time changes nothing
            table.add(f"b{i}", spark.createDataFrame([(i % 2, 1)], "k int, n bigint"))
        assert sum(r.n for r in table.current().collect()) == i + 1
    assert len(table._live()) <= 3


def test_prepared_survey_lines_are_appended_once(spark, out_dir):
    """Made-up comma lines, some of them damaged."""
    lines = ["a,b,x", "no comma", "39, x, >50K\r", "", "a,b,", ",y", "a,b,x"]
    want = [(0, "a,b", "x"), (2, "39, x", " >50K"), (4, "a,b", ""), (5, "", "y"), (6, "a,b", "x")]
    schema = "line_id bigint, src string, landed_at timestamp, value string"
    for part in itertools.batched(enumerate(lines), 4):
        rows = [(i, "f", START, text) for i, text in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out_dir}/landing")
        got = stream_prepare_survey_lines(spark, f"{out_dir}/landing", f"{out_dir}/out", f"{out_dir}/checkpoint")
    assert sorted(map(tuple, got.collect())) == want
    assert [r.line_id for r in spark.read.parquet(f"{out_dir}/out/accepted=false").orderBy("line_id").collect()] == [1, 3]


def test_batches_keep_their_names_after_a_failure(spark, out_dir):
    land(spark, f"{out_dir}/landing", DELIVERIES)
    names = []

    def fail_once(batch, name):
        names.append((name, batch.count()))
        if len(names) == 1:
            raise RuntimeError("lost")

    args = spark, RESPONDENT_SCHEMA, f"{out_dir}/landing", f"{out_dir}/checkpoint", fail_once
    with pytest.raises(Exception, match="lost"):
        process_landed(*args)
    process_landed(*args)
    assert names == [("batch-0", 8)] * 2
