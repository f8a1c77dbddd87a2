"""Running a Python function over every whole text of a column."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MAX_BATCH_ROWS = 1000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``MAX_BATCH_ROWS`` rows, and no more than
    about ``MAX_BATCH_BYTES``, at a time to Python: whole texts are long, and
    tasks hold each batch several times over.  A lower number of rows stays."""
    rows = int(spark.conf.get(BATCH_ROWS))
    if not 0 < rows <= MAX_BATCH_ROWS:
        spark.conf.set(BATCH_ROWS, MAX_BATCH_ROWS)
    spark.conf.set(BATCH_BYTES, str(MAX_BATCH_BYTES))


def per_text(fn: Callable[[str], tuple], fields: dict[str, pa.DataType],
             spark_type: str) -> Callable[[Column], Column]:
    """A column function that gives one struct per text.

    ``fn`` takes a text (null arrives as the empty string) and returns the
    values of ``fields`` in order; ``spark_type`` is the same struct as a
    Spark type string."""
    names, types = list(fields), list(fields.values())

    def apply(texts: pa.Array) -> pa.Array:
        return struct_of((fn(x.as_py() or "") for x in texts), names, types)

    return lambda column: F.arrow_udf(apply, spark_type)(column)


def struct_of(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> pa.Array:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.StructArray.from_arrays(
        [pa.array(c, type=t) for c, t in zip(columns, types)], names=names)
