from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from catbayes.llm.curriculum import mixed_documents, reached_at, training_order, with_positions


def targets_by_rounds(sizes, weights):
    """Share out by weight, stop sources at three times their size, share the
    excess again until none is above."""
    left, target, open_ = sum(sizes.values()), {}, set(sizes)
    while open_:
        level = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if weights[s] * level > 3 * sizes[s]}
        if not above:
            return target | {s: weights[s] * level for s in open_}
        target |= {s: 3 * sizes[s] for s in above}
        left -= sum(3 * sizes[s] for s in above)
        open_ -= above
    return target


def test_mix_of_documents(spark, tables_dir):
    rows = mixed_documents(spark, tables_dir).collect()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source").collect()
    source = {r.doc_id: r.source for r in docs}
    assert sorted(r.doc_id for r in rows) == sorted(source)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken == r.size * len(r.positions) <= 3 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
    weights = dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    expected = targets_by_rounds(sizes, weights)
    largest = max(r.size for r in rows)
    for s in sizes:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= largest


def test_mix_is_written_in_training_order(spark, tables_dir, out_dir):
    rows = mixed_documents(spark, tables_dir, out_dir).collect()
    files = spark.read.parquet(f"{out_dir}/mix").select(
        "doc_id", F.sha2("text", 256).alias("text"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row")).collect()
    in_files = sorted(files, key=lambda r: (r.file, r.row))
    assert [r.doc_id for r in in_files] == [i for _, i in sorted((p, r.doc_id) for r in rows for p in r.positions)]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.sha2("text", 256).alias("text"))
    text = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text == text[r.doc_id] for r in in_files)


def test_sources_stop_at_three_passes(spark):
    docs = spark.createDataFrame([(1, "a", 1), (2, "b", 1000), (3, "c", 10), (4, None, 50)],
                                 "doc_id long, source string, size long")
    got = {r.source: r.mix.target for r in with_positions(docs, F.col("size")).collect()}
    assert got == pytest.approx(targets_by_rounds({"a": 1, "b": 1000, "c": 10, None: 50},
                                                  {"a": 5, "b": 2, "c": 1, None: 5}))


def test_demand_is_inverted(spark):
    share = F.col("id") / 10
    for start, end in ((6.0, 4.0), (1.0, 3.0), (1.0, 1.0), (0.0, 2.0), (2.0, 0.0)):
        t = reached_at(share, F.lit(start), F.lit(end))
        used = (start * t + (end - start) * t * t / 2) / ((start + end) / 2)
        assert spark.range(11).select(F.max(F.abs(used - share))).first()[0] < 1e-9


def test_odd_rows(odd_docs, no_docs):
    placed = with_positions(odd_docs, F.col("size")).collect()
    assert len(placed) == odd_docs.count()
    assert training_order(odd_docs).columns == odd_docs.columns
    assert training_order(no_docs).count() == 0
