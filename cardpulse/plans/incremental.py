"""Stored tables kept current by merging changes instead of rebuilding them.

A stored table is kept in month slices. A run finds the months that changed,
writes these anew and publishes a version that reuses the folders of all other
months. Versions are snapshots (see :mod:`cardpulse.sources.snapshots`): a
stopped run leaves the previous version readable and can simply be run again,
and a run that finds no change publishes nothing.

Where the export rows lie in Parquet files, changed months are found from the
files that were added, replaced or removed and from the users who became or no
longer are testers. The stored version remembers which months each file has
rows of, so only files with rows of a changed month are read. Other sources are
compared row by row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse import schemas
from cardpulse.config import ReportConfig
from cardpulse.functions import month_of
from cardpulse.operators import transactions as txn_ops
from cardpulse.operators.users import source_tester_ids
from cardpulse.plans import datasets
from cardpulse.schemas import CLEAN_TRANSACTION_DDL, TRANSACTION_IDENTITY, struct
from cardpulse.sources.snapshots import Snapshot, SnapshotStore, utc_now
from cardpulse.sources.tables import ParquetSource, Source

CLEAN_TABLE = "clean_transactions_table"
USER_SUMMARY_TABLE = "user_summary_by_month"
# Later than any day a user can join: the stored summary holds all days.
END_OF_TIME = dt.date(9999, 12, 31)

SLICE = "month_slice"
UNDATED = "none"
UNDATED_FOLDER = "__HIVE_DEFAULT_PARTITION__"

INPUT_FILES = "path string, file string, modified timestamp, size bigint, months array<string>"
TESTERS = "user_id bigint"


@dataclass(frozen=True)
class MergeResult:
    table: DataFrame
    added: int
    removed: int
    published: bool


def month_slice(day: str) -> Column:
    """The slice of a row: ``yyyy-MM``, or ``none`` without a date."""
    return F.coalesce(F.date_format(month_of(day), "yyyy-MM"), F.lit(UNDATED))


def in_months(day: str, months: set[str]) -> Column:
    """Rows of these slices, as date ranges that reach the Parquet scan."""
    conditions = [F.col(day).isNull()] if UNDATED in months else []
    for name in sorted(months - {UNDATED}):
        start = dt.date.fromisoformat(f"{name}-01")
        end = (start + dt.timedelta(days=31)).replace(day=1)
        conditions.append((F.col(day) >= F.lit(start)) & (F.col(day) < F.lit(end)))
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


@dataclass(frozen=True)
class SlicedTable:
    """A stored table in month slices of the column ``day``, whose rows are all different."""

    store: SnapshotStore
    dataset: str
    table_id: str
    day: str

    def latest(self) -> Snapshot | None:
        return self.store.latest(self.dataset, self.table_id, None)

    def rows(self, version: Snapshot | None, schema, months: set[str] | None = None) -> DataFrame:
        """Stored rows, of all months or of some."""
        files = (version.files or {}) if version else {}
        slices = {key.removeprefix("rows/"): path for key, path in files.items() if key.startswith("rows/")}
        folders = [path for month, path in sorted(slices.items()) if months is None or month in months]
        if not folders:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*folders)

    def changes(self, old: DataFrame, new: DataFrame) -> dict[str, tuple[int, int]]:
        """Rows added and removed in each month that differs."""
        both = new.withColumn("_change", F.lit(1)).unionByName(old.withColumn("_change", F.lit(-1)))
        changed = both.groupBy(*new.columns).agg(F.sum("_change").alias("_change")).filter("_change != 0")
        counts = changed.groupBy(month_slice(self.day).alias(SLICE)).agg(
            F.count_if(F.col("_change") > 0).alias("added"), F.count_if(F.col("_change") < 0).alias("removed")
        )
        return {row[SLICE]: (row["added"], row["removed"]) for row in counts.collect()}

    def replace_months(
        self, before: Snapshot | None, current: DataFrame, months: set[str] | None, notes: dict[str, DataFrame]
    ) -> MergeResult:
        """Publish a version with ``current`` as the rows of ``months`` (None: all) and ``notes`` beside them."""
        built_at = utc_now()
        root = self.store.folder(self.dataset, self.table_id, None, built_at)
        sliced = current.withColumn(SLICE, F.nullif(month_slice(self.day), F.lit(UNDATED)))
        sliced.hint("rebalance", SLICE).write.partitionBy(SLICE).parquet(f"{root}/rows")
        # As written: the sources may have changed since.
        written = self.store.spark.read.schema(sliced.schema).parquet(f"{root}/rows")
        found = [row[0] for row in written.select(SLICE).distinct().collect()]
        files = {f"rows/{month or UNDATED}": f"{root}/rows/{SLICE}={month or UNDATED_FOLDER}" for month in found}
        changes = self.changes(self.rows(before, current.schema, months), written.drop(SLICE))
        added, removed = (sum(change[i] for change in changes.values()) for i in (0, 1))
        for key, path in ((before.files or {}) if before and months is not None else {}).items():
            if key.startswith("rows/") and key.removeprefix("rows/") not in months:
                files[key] = path
        for name, note in notes.items():
            note.write.parquet(f"{root}/{name}")
            files[f"{name}/all"] = f"{root}/{name}"
        total = (before.row_counts["rows"] if before else 0) + added - removed
        version = self.store.publish(
            Snapshot(self.dataset, self.table_id, None, built_at, root, {"rows": total}, files)
        )
        return MergeResult(self.rows(version, current.schema), added, removed, True)

    def merge(self, current: DataFrame) -> MergeResult:
        """Compare all of ``current`` with the stored rows and replace the months that differ."""
        before = self.latest()
        if before is None:
            return self.replace_months(None, current, None, {})
        stored = self.rows(before, current.schema)
        months = set(self.changes(stored, current))
        if not months:
            return MergeResult(stored, 0, 0, False)
        return self.replace_months(before, current.filter(in_months(self.day, months)), months, {})


def clean_rows_with_identity(exports: DataFrame, testers: DataFrame, config: ReportConfig) -> DataFrame:
    """Clean transactions that keep their nine identity columns, one row per identity."""
    merged = txn_ops.merge_copies(txn_ops.drop_feed(txn_ops.qualifying_exports(exports, config), config))
    return txn_ops.without_testers(merged, testers).select(
        *TRANSACTION_IDENTITY,
        txn_ops.merchant_name("provider_slug", config).alias("merchant"),
        (F.col("spend_amount").cast("double") / F.lit(float(config.minor_units))).alias("spend"),
    )


def clean_transactions_upsert(source: Source, config: ReportConfig, store: SnapshotStore) -> MergeResult:
    """Bring the stored clean-transaction table in line with the current sources."""
    table = SlicedTable(store, CLEAN_TABLE, f"{source.source_id}-{config.rules_id}", "transaction_date")
    if isinstance(source, ParquetSource):
        return _merge_changed_files(table, source, config)
    exports = source.table("export_transactions")
    return table.merge(clean_rows_with_identity(exports, source_tester_ids(source, config), config))


def _merge_changed_files(table: SlicedTable, source: ParquetSource, config: ReportConfig) -> MergeResult:
    spark, before = source.spark, table.latest()
    noted = (before.files or {}) if before else {}
    complete = {"inputs/all", "testers/all"} <= set(noted)

    def note(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(noted[f"{name}/all"]) if complete else spark.createDataFrame([], schema)

    # One row per file; what became of it since the last run.
    identity = ["path", "file", "modified", "size"]
    files, known = source.files("export_transactions"), note("inputs", INPUT_FILES)
    gone = known.join(files, identity, "left_anti")
    new_paths = [row.path for row in files.join(known, identity, "left_anti").select("path").collect()]
    testers = source_tester_ids(source, config).select("user_id").distinct()
    known_testers = note("testers", TESTERS)
    moved = testers.join(known_testers, "user_id", "left_anti").union(known_testers.join(testers, "user_id", "left_anti"))

    found = spark.createDataFrame([], "file string, months array<string>")
    if new_paths:
        rows = txn_ops.qualifying_exports(source.table_files("export_transactions", new_paths), config)
        found = rows.groupBy("file").agg(F.collect_set(month_slice("transaction_date")).alias("months")).checkpoint()
    changed = found.select(F.explode("months")).union(gone.select(F.explode("months")))
    if complete and not moved.isEmpty():
        exports = txn_ops.qualifying_exports(source.table("export_transactions"), config)
        changed = changed.union(exports.join(moved, "user_id", "left_semi").select(month_slice("transaction_date")))
    # At most one value per calendar month.
    months = {row[0] for row in changed.distinct().collect()}

    no_exports = spark.createDataFrame([], schemas.schema("export_transactions"))
    schema = clean_rows_with_identity(no_exports, testers, config).schema
    if complete and not (months or new_paths or not gone.isEmpty() or not moved.isEmpty()):
        return MergeResult(table.rows(before, schema), 0, 0, False)

    same = known.join(files, identity, "left_semi")
    no_months = F.array().cast("array<string>")
    added = files.join(known, identity, "left_anti").join(found, "file", "left")
    added = added.withColumn("months", F.coalesce("months", no_months)).select(same.columns)
    inputs = same.union(added).checkpoint()
    wanted = F.array(*[F.lit(month) for month in sorted(months)]) if months else no_months
    paths = [row.path for row in inputs.filter(F.arrays_overlap("months", wanted)).select("path").collect()]
    current = spark.createDataFrame([], schema)
    if paths:
        exports = source.table_files("export_transactions", paths).filter(in_months("transaction_date", months))
        current = clean_rows_with_identity(exports, testers, config)
    return table.replace_months(before, current, months if complete else None, {"inputs": inputs, "testers": testers})


def stored_clean_transactions(table: DataFrame) -> DataFrame:
    """The clean-transaction columns of a stored table (exact copies stay merged)."""
    columns = [f.name for f in struct(CLEAN_TRANSACTION_DDL).fields]
    projected = table.select(
        "id",
        "transaction_id",
        "transaction_date",
        "merchant",
        F.col("spend").alias("spend_amount"),
        F.col("spend_amount").alias("spend_minor"),
        "loyalty_id",
        "user_id",
    )
    return projected.select(*columns)


def user_summary_merge(source: Source, config: ReportConfig, store: SnapshotStore) -> MergeResult:
    """Bring the stored daily user summary in line with the current sources; return its days before ``as_of``.

    One stored table holds all days and serves every ``as_of``. Groups whose
    count changed are replaced, new groups added and vanished groups deleted;
    days whose users, consents or apps changed later are restated.
    """
    # Computed once; it has a few rows per day.
    current = datasets.user_summary(source, replace(config, as_of=END_OF_TIME)).checkpoint()
    table = SlicedTable(store, USER_SUMMARY_TABLE, f"{source.source_id}-{config.rules_id}", "creation_date")
    merged = table.merge(current)
    return replace(merged, table=merged.table.filter(F.col("creation_date") < F.lit(config.as_of)))
