from collections import Counter, defaultdict

import pytest

from catbayes.llm.shuffle_shards import write_shuffled_shards


def placed(shards, key="doc_id"):
    found = defaultdict(dict)
    for r in shards.collect():
        assert r.slot not in found[r.shard]
        found[r.shard][r.slot] = r.record[key]
    return {k: [x[i] for i in range(len(x))] for k, x in found.items()}  # fails on gaps


@pytest.mark.parametrize("bucket_bytes", [2_000, 1 << 20])
def test_shards_are_a_shuffled_copy(spark, out_dir, bucket_bytes):
    docs = spark.range(1000).selectExpr("id as doc_id", "repeat('x', int(id % 7)) as text")
    first = placed(write_shuffled_shards(docs, f"{out_dir}/a", 24, bucket_bytes=bucket_bytes))
    again = placed(write_shuffled_shards(docs.repartition(5), f"{out_dir}/b", 24, bucket_bytes=bucket_bytes))
    other = placed(write_shuffled_shards(docs, f"{out_dir}/c", 24, seed=2, bucket_bytes=bucket_bytes))
    assert first == again != other
    assert sorted(x for rows in first.values() for x in rows) == list(range(1000))
    assert set(map(len, first.values())) == {41, 42} and len(first) == 24
    assert all(rows != sorted(rows) for rows in first.values())


def test_odd_rows(odd_docs, no_docs, out_dir):
    shards = write_shuffled_shards(odd_docs, f"{out_dir}/odd", 3)
    assert Counter(r.record for r in shards.collect()) == Counter(odd_docs.collect())
    assert [n for _, n in sorted(Counter(r.shard for r in shards.collect()).items())] == [4, 4, 4]
    assert write_shuffled_shards(no_docs, f"{out_dir}/none", 3).count() == 0
