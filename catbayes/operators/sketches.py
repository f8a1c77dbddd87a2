"""Small-memory summaries: count-min sketch counts and Misra-Gries heavy
hitters, both built as ordinary Spark aggregations so they stay
distributed and mergeable."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_min_estimates(keys: DataFrame, key_cols: Sequence[str], epsilon: float = 0.001,
                        delta: float = 0.01) -> DataFrame:
    """Count-min sketch estimates for every distinct key of ``keys`` (one row
    per occurrence): ``key_cols..., estimate``.

    The sketch has ``ceil(e / epsilon)`` columns and ``ceil(ln(1 / delta))``
    rows, each row hashing the key with its own salt.  It is built as one
    aggregation to (row, bucket) counts -- a fixed-size table, independent of
    the data -- and each key's estimate is the minimum of its buckets.  An
    estimate never falls below the true count and exceeds it by more than
    ``epsilon * total`` with probability at most ``delta``."""
    width = math.ceil(math.e / epsilon)
    depth = math.ceil(math.log(1.0 / delta))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")
    bucket = F.pmod(F.xxhash64(F.col("_row"), *[F.col(c) for c in key_cols]), F.lit(width)).alias("_bucket")
    hashed = keys.select(*key_cols, rows).select(*key_cols, "_row", bucket)
    sketch = hashed.groupBy("_row", "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    distinct_keys = keys.select(*key_cols).distinct()
    probes = distinct_keys.select(*key_cols, rows).select(*key_cols, "_row", bucket)
    # The sketch has at most depth * width rows, a bound fixed by epsilon and
    # delta, so it is broadcast.
    return (probes.join(F.broadcast(sketch), ["_row", "_bucket"])
            .groupBy(*key_cols).agg(F.min("_count").alias("estimate")))


def misra_gries(keys: DataFrame, key_col: str, counters: int) -> DataFrame:
    """Heavy-hitter candidates ``key_col, estimate`` with
    ``count - N / (counters + 1) <= estimate <= count`` for every key (a key
    without a row has estimate 0).

    Each task summarises its batches exactly and keeps only the counts above
    its (counters+1)-th largest, minus that value -- the Misra-Gries merge --
    so a task sends at most ``counters`` rows to the shuffle however large
    its input.  The per-task summaries are then added up."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch[key_col].value_counts()
            if len(counts) > counters:
                cut = counts.iloc[counters]
                counts = counts[counts > cut] - cut
            yield pd.DataFrame({key_col: counts.index.astype(str), "estimate": counts.values.astype("int64")})

    schema = f"{key_col} string, estimate bigint"
    summaries = keys.select(key_col).mapInPandas(summarise, schema)
    return summaries.groupBy(key_col).agg(F.sum("estimate").alias("estimate"))
