"""Stored tables that grow batch by batch, each batch taking effect once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER = "version int, batch string, folder string, since int"


class BatchTable:
    """A table under ``path``, made of what each batch added to it.

    ``combine`` turns all added rows into the table, for instance by summing
    counts per key, and must give the same whether it is applied to all rows
    or to its own result and the rows that follow.  Adding a batch writes its
    rows only; after ``compact_after`` of them, one combined copy takes their
    place.

    A batch counts once the ledger names its folder, so adding one that broke
    off can be repeated, and adding one a second time changes nothing.  There
    may be one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: str,
                 combine: Callable[[DataFrame], DataFrame], compact_after: int = 16):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.combine, self.compact_after = combine, compact_after

    def _ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LEDGER).parquet(f"{self.path}/ledger")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing was added yet

    def _live(self) -> list:
        """Ledger entries since the last combined copy, oldest first."""
        ledger = self._ledger()
        last = None if ledger is None else ledger.orderBy(F.desc("version")).first()
        return [] if last is None else ledger.where(F.col("version") >= last.since).orderBy("version").collect()

    def _rows(self, entries: list) -> DataFrame:
        if not entries:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{e.folder}" for e in entries))

    def has(self, batch: str) -> bool:
        ledger = self._ledger()
        return ledger is not None and not ledger.where(F.col("batch") == batch).isEmpty()

    def current(self) -> DataFrame:
        return self.combine(self._rows(self._live()))

    def add(self, batch: str, rows: DataFrame) -> None:
        """Add the rows of ``batch``, unless it was added before."""
        if self.has(batch):
            return
        live = self._live()
        version = live[-1].version + 1 if live else 0
        since = live[0].version if live else 0
        added = rows.select(self._rows([]).columns)
        if len(live) >= self.compact_after:
            added, since = self.combine(self._rows(live).unionByName(added)), version
        folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        added.write.parquet(f"{self.path}/{folder}")
        self.spark.createDataFrame([(version, batch, folder, since)], LEDGER) \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")
