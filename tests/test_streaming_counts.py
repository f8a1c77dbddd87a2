import datetime as dt
import os
import tempfile

from catbayes.operators.model import CountModel
from catbayes.operators.parse import accepted_lines, parse_labelled
from catbayes.streaming.training_counts import LINE_SCHEMA, stream_daily_class_counts, stream_training_counts

KEY = ["kind", "pos", "value", "label"]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _rows(start, values):
    when = dt.datetime(2026, 1, 1)
    return [(start + i, "landing/train/x.tsv", when, v) for i, v in enumerate(values)]


def test_stream_counts_every_line_once(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(base, "landing")
    # Two made-up landing files, one with lines that cannot be parsed.
    _land(spark, landing, "f1", _rows(0, ["a\tb\tx", "a\tc\ty", "", "a\tb\tx"]))
    _land(spark, landing, "f2", _rows(10, ["b\tb\ty", "only", "a\t\tx\r"]))
    args = dict(store_dir=os.path.join(base, "store"), checkpoint_dir=os.path.join(base, "ckpt"),
                quarantine_dir=os.path.join(base, "quarantine"), files_per_batch=1)
    first = stream_training_counts(spark, landing, **args)
    all_lines = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    want = CountModel.fit(accepted_lines(parse_labelled(all_lines))).count_rows()
    assert sorted(first.select(*KEY, "n").collect()) == sorted(want.select(*KEY, "n").collect())
    classes = {r.label: r.n for r in first.where("kind = 'class'").collect()}
    assert classes == {"x": 3, "y": 2}

    # A restart with nothing new changes nothing; a new file is counted once.
    again = stream_training_counts(spark, landing, **args)
    assert sorted(again.collect()) == sorted(first.collect())
    _land(spark, landing, "f3", _rows(20, ["a\tb\ty"]))
    third = stream_training_counts(spark, landing, **args)
    all_lines = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    want = CountModel.fit(accepted_lines(parse_labelled(all_lines))).count_rows()
    assert sorted(third.select(*KEY, "n").collect()) == sorted(want.select(*KEY, "n").collect())


def test_late_lines_update_their_day(spark, out_dir):
    """Made-up lines; the second file brings more for the first day."""
    days = [dt.datetime(2026, 1, 1, 23, 59), dt.datetime(2026, 1, 2)]
    files = [[(days[0], "a\tx"), (days[1], "a\ty"), (days[1], "only")], [(days[0], "b\tx"), (days[0], "b\t X")]]
    args = f"{out_dir}/landing", f"{out_dir}/store", f"{out_dir}/checkpoint"
    for name, lines in enumerate(files):
        _land(spark, args[0], f"f{name}", [(i, "f", when, text) for i, (when, text) in enumerate(lines)])
        got = stream_daily_class_counts(spark, *args)
    assert sorted(map(tuple, got.collect())) == [
        (days[0].date(), " X", 1), (days[0].date(), "x", 2), (days[1].date(), "y", 1)]
    assert sorted(stream_daily_class_counts(spark, *args).collect()) == sorted(got.collect())
