from pyspark.sql import functions as F

from catbayes.operators.sketches import count_min_estimates, misra_gries
from catbayes.plans.shards import merged_counts, probability_table, shard_consistency
from catbayes.sources.count_lines import parse_count_lines, parse_probability_lines


def _shard_lines(spark, shard_lines):
    rows = [(shard, i + 1, v) for shard, lines in shard_lines.items() for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "shard string, line_no int, value string")


def test_count_line_rules(spark):
    lines = _shard_lines(spark, {"counts/st0001/a": [
        "CLASS\tlow\t3", "x\tattr0\tlow\t3", "CLASS\tattr1\tlow\t2", "x\tattr0\tlow\t3000000000",
        "", "n/a", "CLASS\tmid", "a\tb\tc\td\te", "x\tattr0\tlow\t1.0e2", "CLASS\tmid \t4\r",
        "x\tattrX\tlow\t1", "CLASS\tlow\t-1"]})
    got = {r.line_no: (r.accepted, r.kind, r.pos, r.value, r.label, r.n)
           for r in parse_count_lines(lines).collect()}
    assert got[1] == (True, "class", None, None, "low", 3)
    assert got[2] == (True, "value", 0, "x", "low", 3)
    assert got[3] == (True, "value", 1, "CLASS", "low", 2)
    assert got[4] == (True, "value", 0, "x", "low", 3000000000)
    assert got[10] == (True, "class", None, None, "mid ", 4)
    for rejected in (5, 6, 7, 8, 9, 11, 12):
        assert got[rejected][0] is False
    merged = {(r.kind, r.pos, r.value, r.label): r.n for r in merged_counts(parse_count_lines(lines)).collect()}
    assert merged[("value", 0, "x", "low")] == 3000000003


def test_probability_table_and_consistency(spark):
    lines = _shard_lines(spark, {
        "counts/st0001/good": ["CLASS\ta\t2", "CLASS\tb\t1", "u\tattr0\ta\t2", "v\tattr0\tb\t1",
                               "u\tattr1\ta\t1", "w\tattr1\ta\t1", "w\tattr1\tb\t1"],
        "counts/st0002/bad": ["CLASS\ta\t2", "u\tattr0\ta\t1"],
        "counts/st0003/orphan": ["CLASS\ta\t1", "u\tattr0\ta\t1", "u\tattr0\tc\t1"],
        "counts/st0004/dirty": ["CLASS\ta\t1", "u\tattr0\ta\t1", "n/a"]})
    checks = {r.shard.split("/")[2]: (r.rejected, r.classes, r.consistent)
              for r in shard_consistency(parse_count_lines(lines)).collect()}
    assert checks == {"good": (0, 2, True), "bad": (0, 1, False), "orphan": (0, 1, False),
                      "dirty": (1, 1, False)}
    table = probability_table(merged_counts(parse_count_lines(lines))).collect()
    class_p = sum(r.p for r in table if r.kind == "class")
    assert abs(class_p - 1.0) < 1e-12
    for label in ("a", "b", "c"):
        assert abs(sum(r.p for r in table if r.kind == "value" and r.label == label) - 1.0) < 1e-12


def test_probability_lines_keep_the_last_key(spark):
    rows = [("m1", 1, "CLASS\tlow\t0.5"), ("m1", 2, "x\tattr0\tlow\t0.25"), ("m1", 3, "x\tattr0\tlow\t0.75"),
            ("m1", 4, "CLASS\thigh\t"), ("m1", 5, ""), ("m1", 6, "y\tattr1\tlow\tabc")]
    lines = spark.createDataFrame(rows, "model string, line_no int, value string")
    parsed = {r.line_no: (r.accepted, r.p) for r in parse_probability_lines(lines).collect()}
    assert parsed[1] == (True, 0.5) and parsed[3] == (True, 0.75)
    assert not parsed[4][0] and not parsed[5][0] and not parsed[6][0]
    from catbayes.plans.published import published_rows
    kept = {(r.kind, r.value): r.p for r in published_rows(lines).collect()}
    assert kept == {("class", None): 0.5, ("value", "x"): 0.75}


def test_count_min_never_underestimates(spark):
    # Made-up keys with a skewed distribution: one key holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)]
    keys = spark.createDataFrame(rows, "key string")
    exact = {r.key: r.n for r in keys.groupBy("key").agg(F.count("*").alias("n")).collect()}
    est = {r.key: r.estimate for r in count_min_estimates(keys, ["key"], epsilon=0.01, delta=0.01).collect()}
    assert set(est) == set(exact)
    total = len(rows)
    assert all(est[k] >= exact[k] for k in exact)
    within = sum(1 for k in exact if est[k] - exact[k] <= 0.01 * total)
    assert within >= 0.99 * len(exact)


def test_misra_gries_bounds(spark):
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)] + [(f"rare{i}",) for i in range(2000)]
    keys = spark.createDataFrame(rows, "key string").repartition(4)
    exact = {r.key: r.n for r in keys.groupBy("key").agg(F.count("*").alias("n")).collect()}
    counters = 50
    est = {r.key: r.estimate for r in misra_gries(keys, "key", counters).collect()}
    bound = len(rows) / (counters + 1)
    for k, f in exact.items():
        e = est.get(k, 0)
        assert f - bound <= e <= f
