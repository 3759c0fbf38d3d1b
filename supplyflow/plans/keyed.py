"""Stored tables whose rows are replaced by key as newer versions land."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructType

from supplyflow.operators.cleanse import latest_versions
from supplyflow.plans.storage import path_in, read_table, write_table

STATE_SCHEMA = StructType().add("number", "long").add("folders", ArrayType(StringType()))

# Folders of a table that are read together; one more merge makes them a single one.
MOST_FOLDERS = 16


class KeyedTable:
    """One row per ``key``, the one with the greatest ``version``.

    Every write goes to a new folder, and the table's state then names the
    folders that count, so a write that stops half-way leaves the table as it
    was. A merge stores only the rows that landed; reads take the newest version
    over a bounded number of folders. The state is kept in two places written in
    turn, so one of them is always whole.

    Folders that no longer count stay for readers that still use them; remove
    them by age.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, version: str):
        self.spark, self.path, self.schema = spark, path, schema
        self.key, self.version = key, version

    def _state(self) -> tuple[int, list[str]]:
        """The number of the last write and the folders that count."""
        states = [(0, [])]
        for turn in (0, 1):
            try:
                rows = read_table(self.spark, path_in(self.path, f"state-{turn}"), STATE_SCHEMA).collect()
            except AnalysisException:
                continue  # nothing written there yet
            states += [(r["number"], r["folders"]) for r in rows]
        return max(states)

    def _add(self, rows: DataFrame, number: int, others: list[str]) -> None:
        folder = f"rows/{uuid.uuid4().hex}"
        newest = latest_versions(rows.select(*self.schema.fieldNames()), self.key, self.version)
        write_table(newest, path_in(self.path, folder))
        state = self.spark.createDataFrame([(number + 1, [*others, folder])], STATE_SCHEMA)
        write_table(state.coalesce(1), path_in(self.path, f"state-{(number + 1) % 2}"))

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        number, _ = self._state()
        self._add(rows, number, [])

    def merge(self, rows: DataFrame) -> None:
        """Insert new keys and replace stored rows by newer versions; merging rows again changes nothing."""
        number, folders = self._state()
        if len(folders) >= MOST_FOLDERS:
            rows, folders = self.read().unionByName(rows.select(*self.schema.fieldNames())), []
        self._add(rows, number, folders)

    def read(self) -> DataFrame:
        _, folders = self._state()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[path_in(self.path, f) for f in folders])
        return rows if len(folders) == 1 else latest_versions(rows, self.key, self.version)
