"""Reading the source tables with their declared schemas.

A *source* is anything with a ``table(name) -> DataFrame`` method and a
``source_id`` string that names the data it reads (used to key snapshots and
stream checkpoints). Two are provided: Parquet extracts in a folder, and a
live database over JDBC (:mod:`cardpulse.sources.jdbc`).
"""

from __future__ import annotations

import hashlib
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse import schemas


class SchemaMismatchError(ValueError):
    """A source table lacks a declared column or types it differently."""


class Source(Protocol):
    source_id: str

    def table(self, name: str) -> DataFrame: ...


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and select its columns.

    Extra columns are dropped; a missing column or a different type raises
    :class:`SchemaMismatchError` instead of being filled with NULL or cast.
    """
    declared = schemas.schema(table)
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    wrong = [
        f"{f.name}: {actual[f.name].simpleString()} (declared {f.dataType.simpleString()})"
        for f in declared.fields
        if f.name in actual and actual[f.name] != f.dataType
    ]
    if missing or wrong:
        problems = []
        if missing:
            problems.append("missing " + ", ".join(missing))
        if wrong:
            problems.append("mistyped " + "; ".join(wrong))
        raise SchemaMismatchError(f"table {table}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


class ParquetSource:
    """Source tables stored as Parquet under one folder.

    ``layout`` maps a table name to its path inside ``folder``; the default
    reads ``<folder>/<table>.parquet``. Extract folders written by
    :mod:`cardpulse.sources.extracts` use ``layout="{table}"``.

    Opening a table reads its schema and checks it against the declaration, so
    a new source sees files and columns as they are at that moment.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: str = "{table}.parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.layout = layout
        self.source_id = "parquet-" + hashlib.sha1(f"{self.folder}|{layout}".encode()).hexdigest()[:12]
        self._cache: dict[str, DataFrame] = {}
        self._memo: dict = {}

    def memo(self, key, build):
        """A value derived from the tables, built once per source (tables are read-only)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def path(self, table: str) -> str:
        return f"{self.folder}/{self.layout.format(table=table)}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = conform(self.spark.read.parquet(self.path(name)), name)
        return self._cache[name]

    def files(self, name: str) -> DataFrame:
        """The files of a table as they are now, without reading them.

        ``path`` opens a file, ``file`` is its name in :meth:`table_files`.
        """
        return self.spark.read.format("binaryFile").load(self.path(name)).select(
            "path",
            F.col("_metadata.file_path").alias("file"),
            F.col("modificationTime").alias("modified"),
            F.col("length").alias("size"),
        )

    def table_files(self, name: str, paths: list[str]) -> DataFrame:
        """Rows of some files of a table, each with its ``file``."""
        rows = self.spark.read.parquet(*paths)
        return conform(rows, name).select("*", F.col("_metadata.file_path").alias("file"))


class DataFrameSource:
    """Source tables already loaded as DataFrames, checked against the declared schemas."""

    def __init__(self, tables: dict[str, DataFrame], source_id: str = "in-memory"):
        self._tables = {name: conform(df, name) for name, df in tables.items()}
        self.source_id = source_id

    def table(self, name: str) -> DataFrame:
        try:
            return self._tables[name]
        except KeyError as exc:
            raise KeyError(f"source has no table {name}") from exc
