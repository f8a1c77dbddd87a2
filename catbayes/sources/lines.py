"""Reading line tables and writing tab-separated text.

The landed line tables (training, test, survey, verdict and prediction
lines, count shards, published model lines) are Parquet tables with one raw
text line per row in ``value``.  Plain text files or folders are read with
:func:`read_text_lines`, which gives the same ``value`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.functions.columns import TAB, has_line_break_or_tab


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text lines from files, globs or folders with all their subfolders:
    ``value`` and the ``file`` that holds it."""
    lines = spark.read.option("recursiveFileLookup", "true").text(paths if isinstance(paths, str) else list(paths))
    return lines.select("value", F.col("_metadata.file_path").alias("file"))


def writable(cols: Sequence[str | Column]) -> Column:
    """True when none of the fields is null or holds a tab or line break,
    so the row can be written as one tab-separated line."""
    ok = F.lit(True)
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        ok = ok & c.isNotNull() & ~has_line_break_or_tab(c.cast("string"))
    return F.coalesce(ok, F.lit(False))


def tsv_line(cols: Sequence[str | Column]) -> Column:
    return F.concat_ws(TAB, *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def write_tsv(df: DataFrame, cols: Sequence[str | Column], path: str,
              mode: str = "errorifexists", refused_path: str | None = None) -> None:
    """Write ``cols`` of each row as one tab-separated line under ``path``.

    A row whose fields are null or hold a tab or a line break cannot be
    written without corrupting the layout; such rows are left out and, when
    ``refused_path`` is given, written there as Parquet."""
    ok = writable(cols)
    df.where(ok).select(tsv_line(cols).alias("value")).write.mode(mode).text(path)
    if refused_path is not None:
        df.where(~ok).write.mode(mode).parquet(refused_path)
