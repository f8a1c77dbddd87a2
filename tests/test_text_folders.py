import os

from catbayes.plans import evaluation, selection
from catbayes.plans.text_folders import evaluate_text, evaluate_text_folders


def put(folder, name, text):
    """A made-up landing file, byte by byte."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write(text)


def lines_under(spark, path):
    return sorted(r.value for r in spark.read.option("recursiveFileLookup", "true").text(path).collect())


def test_every_step_is_text(spark, out_dir):
    put(f"{out_dir}/train", "a/1.tsv", "u\tv\tx\nu\tw\ty\r\nonly\n\nu\tv\tx\r")
    put(f"{out_dir}/test", "1.tsv", "u\tv\tx\nu\tv\ty\rq\t\tx\n\t\n")
    tally = {r.correct: r.n for r in evaluate_text(spark, f"{out_dir}/train", f"{out_dir}/test", f"{out_dir}/run").collect()}
    # x is twice as frequent as y and wins wherever only its prior or v counts.
    assert tally == {True: 2, False: 1}
    run = f"{out_dir}/run"
    assert lines_under(spark, f"{run}/counts") == sorted([
        "CLASS\tx\t2", "CLASS\ty\t1", "u\tattr0\tx\t2", "u\tattr0\ty\t1", "v\tattr1\tx\t2", "w\tattr1\ty\t1"])
    assert "u\tattr0\tx\t0.5" in lines_under(spark, f"{run}/probabilities")
    assert lines_under(spark, f"{run}/verdicts") == ["q\t\ttrue", "u\tv\tfalse", "u\tv\ttrue"]
    assert lines_under(spark, f"{run}/tally") == ["false\t1", "true\t2"]
    rejected = spark.read.parquet(f"{run}/train/rejected").collect()
    assert sorted((os.path.basename(r.file), r.line, r.n) for r in rejected) == [("1.tsv", "", 1), ("1.tsv", "only", 1)]

    # Dealing the same lines over other files changes nothing.
    put(f"{out_dir}/train2", "b.tsv", "u\tw\ty\nu\tv\tx")
    put(f"{out_dir}/train2", "c/d/e.tsv", "u\tv\tx\nonly\n\n")
    again = evaluate_text(spark, f"{out_dir}/train2", f"{out_dir}/test", f"{out_dir}/run2").collect()
    assert {r.correct: r.n for r in again} == tally


def test_text_folders_equal_the_tables(spark, tables_dir):
    got = evaluate_text_folders(spark, tables_dir).collect()
    assert sorted(got) == sorted(evaluation.evaluate_holdout(spark, tables_dir).collect())


def test_cross_validation_reads_the_lines_once(spark, tables_dir):
    result = selection.cross_validated_accuracy(spark, tables_dir)
    assert not any("train_lines" in file for file in result.inputFiles())
    lines = selection.folded_lines(spark, tables_dir)
    assert sum(r.n for r in result.collect()) == lines.count()
