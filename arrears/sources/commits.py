"""A log of finished work, from which a restarted job continues.

A job writes its output to a new folder first and adds an entry afterwards. An
entry is one file that appears whole or not at all, so output without one was
left by a stopped attempt and is never read. Every entry has a folder name of
its own: a stop while one is being written doesn't block the next attempt.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

ENTRY_SCHEMA = "name string, place string, rows bigint"
ENTRY_TABLE = pa.schema({"name": pa.string(), "place": pa.string(), "rows": pa.int64()})


class CommitLog:
    """Finished pieces of work below ``folder``: what was done and where its output lies."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder.rstrip('/')}/commits"

    def entries(self) -> DataFrame:
        """One ``(name, place, rows)`` per finished name; if two attempts finished, the same one always counts."""
        try:
            found = self.spark.read.schema(ENTRY_SCHEMA).parquet(f"{self.folder}/*")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        return found.groupBy("name").agg(F.min(F.struct("place", "rows")).alias("e")).select("name", "e.*")

    def add(self, entries: list[tuple[str | None, str, int]]) -> None:
        """Record finished pieces together: either all of them count or none."""
        named = [dict(zip(ENTRY_TABLE.names, entry, strict=True)) for entry in entries]
        rows = self.spark.createDataFrame(pa.Table.from_pylist(named, ENTRY_TABLE)).coalesce(1)
        rows.write.mode("errorifexists").parquet(f"{self.folder}/{uuid.uuid4().hex}")

    def place(self, name: str) -> str | None:
        """Where the output of ``name`` lies, or None while it isn't finished."""
        row = self.entries().where(F.col("name") == name).first()
        return row["place"] if row else None
