from pyspark.sql import functions as F

from catbayes.operators.parse import parse_labelled, split_body_fields, split_last_comma


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_labelled_line_rules(spark):
    values = ["a\t\tb\ty", "a\tb\t", "a\t\ty", "y", "", "\t\t", "CLASS\tb\ty",
              "a\tb\r", "a\tb\r\r", " a\t?\t high"]
    got = {r.line_id: (r.accepted, r.features, r.label)
           for r in parse_labelled(_lines(spark, values)).collect()}
    assert got[0] == (True, ["a", "", "b"], "y")
    assert got[1] == (True, ["a"], "b")
    assert got[2] == (True, ["a", ""], "y")
    for rejected in (3, 4, 5):
        assert got[rejected] == (False, None, None)
    assert got[6] == (True, ["CLASS", "b"], "y")
    assert got[7] == (True, ["a"], "b")
    assert got[8] == (True, ["a"], "b\r")
    assert got[9] == (True, [" a", "?"], " high")


def test_rejoining_gives_the_line_back(spark):
    values = ["a\t\tb\ty", "x\ty\tz\t\t", "p\tq\r"]
    parsed = parse_labelled(_lines(spark, values)).where("accepted")
    rows = parsed.select(F.concat_ws("\t", F.array_join("features", "\t"), "label").alias("v")).collect()
    assert sorted(r.v for r in rows) == sorted(["a\t\tb\ty", "x\ty\tz", "p\tq"])


def test_last_comma_split(spark):
    values = ["a,b,y", "39, x, >50K", "a,b,", ",y", "x", ",", "", "abc", "a,b\r"]
    got = {r.line_id: (r.accepted, r.body, r.label) for r in split_last_comma(_lines(spark, values)).collect()}
    assert got[0] == (True, "a,b", "y")
    assert got[1] == (True, "39, x", " >50K")
    assert got[2] == (True, "a,b", "")
    assert got[3] == (True, "", "y")
    for rejected in (4, 6, 7):
        assert got[rejected][0] is False
    assert got[5][0] is False  # a single character
    assert got[8] == (True, "a", "b")


def test_body_fields(spark):
    prepared = split_last_comma(_lines(spark, ["a, b,,c,,y", ",,y", "x\t1,2,y"]))
    got = {r.line_id: (r.accepted, r.features) for r in split_body_fields(prepared).collect()}
    assert got[0] == (True, ["a", " b", "", "c"])
    assert got[1] == (False, None)
    assert got[2] == (True, ["x\t1", "2"])
