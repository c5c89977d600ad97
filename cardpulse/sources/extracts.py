"""Columnar extracts of the source databases.

An extract copies source tables, with their declared schemas and values
unchanged, into Parquet under a snapshot store (see
:mod:`cardpulse.sources.snapshots`): each run writes a new folder and is
published only when every table is written, so an interrupted run leaves
the previous extract in use and is simply re-run. Reports then read the
extract through :class:`ExtractSource`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions import month_of
from cardpulse.schemas import ACCOUNT_TABLES, schema
from cardpulse.sources.snapshots import Snapshot, SnapshotStore
from cardpulse.sources.tables import Source, conform

TRANSACTION_EXTRACT = "transaction_extract"
ACCOUNT_EXTRACT = "account_extract"
EXPORT_MONTH = "created_month"


def extract_transactions(source: Source, store: SnapshotStore, table: str = "export_transactions") -> Snapshot:
    """Copy the export table into an extract partitioned by month of ``created_at``.

    Reading goes through ``source``: a :class:`cardpulse.sources.jdbc.JdbcSource`
    splits the table into id ranges read in parallel; any source rejects a
    missing or mistyped column.
    """
    rows = source.table(table).withColumn(EXPORT_MONTH, month_of("created_at"))
    return store.write(
        TRANSACTION_EXTRACT, source.source_id, None, {table: rows}, partition_by={table: [EXPORT_MONTH]}
    )


def extract_account_tables(source: Source, store: SnapshotStore, tables=ACCOUNT_TABLES) -> Snapshot:
    """Copy the account tables into one extract, published as a whole.

    All tables of one published extract come from the same run. For a live
    database, run this where the source offers one consistent state (a
    replica paused for the copy, or a database snapshot): separate table
    scans of a changing database cannot be made consistent from Spark.
    """
    return store.write(ACCOUNT_EXTRACT, source.source_id, None, {t: source.table(t) for t in tables})


class ExtractSource:
    """Read source tables from the latest published extracts of another source."""

    def __init__(self, spark: SparkSession, store: SnapshotStore, upstream_id: str):
        self.spark = spark
        self.store = store
        self.upstream_id = upstream_id
        self._snapshots: dict[str, Snapshot] = {}
        self._cache: dict[str, DataFrame] = {}
        accounts = store.latest(ACCOUNT_EXTRACT, upstream_id, None)
        transactions = store.latest(TRANSACTION_EXTRACT, upstream_id, None)
        parts = []
        for snapshot in (accounts, transactions):
            if snapshot is not None:
                parts.append(snapshot.built_at.strftime("%Y%m%dT%H%M%S%f"))
                for table in snapshot.row_counts:
                    self._snapshots[table] = snapshot
        self.source_id = f"extract-{upstream_id}-" + "-".join(parts)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            snapshot = self._snapshots.get(name)
            if snapshot is None:
                raise KeyError(f"no published extract holds table {name}")
            df = self.store.read(snapshot, name)
            self._cache[name] = conform(df.drop(EXPORT_MONTH) if EXPORT_MONTH in df.columns else df, name)
        return self._cache[name]


def read_transaction_extract(store: SnapshotStore, snapshot: Snapshot, table: str = "export_transactions") -> DataFrame:
    """The extracted rows with the declared columns, without the partition column."""
    return store.read(snapshot, table).select(*[f.name for f in schema(table).fields])


def extract_row_counts(snapshot: Snapshot, spark: SparkSession, tables=ACCOUNT_TABLES) -> DataFrame:
    """One row per extracted table: ``table_name, row_count``."""
    rows = [(t, int(snapshot.row_counts[t])) for t in tables]
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT").orderBy(F.col("table_name"))


def run_source_query(spark: SparkSession, source: Source, sql: str, tables) -> DataFrame:
    """Run a caller-supplied SQL statement over a source's tables.

    For a live database use :func:`cardpulse.sources.jdbc.read_query`, which
    runs the statement at the database; for Parquet or extract sources the
    statement runs in Spark over the tables registered as temporary views.
    """
    for table in tables:
        source.table(table).createOrReplaceTempView(table)
    return spark.sql(sql)
