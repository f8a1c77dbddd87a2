"""Where jobs put what they write.

Jobs write their side outputs (text files, saved models, quarantines) under a
folder given by the caller.  When none is given they use a new folder below
the one that ``spark.checkpoint.dir`` names, which every executor can reach,
or below the SQL warehouse where that setting is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder shared by the driver and all executors."""
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{shared_root(spark)}/catbayes-runs/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """``df`` written to ``path`` as Parquet and read back: later steps start
    from the files, so a lost executor costs no recomputation."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
