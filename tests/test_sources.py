"""Sources, extracts and snapshots: schema checks, exact round trips, publication."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardpulse import reports
from cardpulse.config import DEFAULT_CONFIG, resolve_range
from cardpulse.plans import datasets, jobs
from cardpulse.schemas import ACCOUNT_TABLES, schema
from cardpulse.sources import extracts
from cardpulse.sources.snapshots import SnapshotStore
from cardpulse.sources.tables import ParquetSource, SchemaMismatchError, conform
from tests.conftest import data_folder
from tests.helpers import assert_same_rows


def test_conform_rejects_missing_and_mistyped_columns(spark):
    users = ParquetSource(spark, data_folder("sf0.01")).table("users")
    with pytest.raises(SchemaMismatchError, match="missing email"):
        conform(users.drop("email"), "users")
    with pytest.raises(SchemaMismatchError, match="mistyped date_joined"):
        conform(users.withColumn("date_joined", F.col("date_joined").cast("timestamp")), "users")


def test_transaction_extract_round_trip(spark, scratch):
    store = SnapshotStore(spark, scratch)
    source = ParquetSource(spark, data_folder("odd"))
    snapshot = extracts.extract_transactions(source, store)
    copy = extracts.read_transaction_extract(store, snapshot)
    assert copy.schema == schema("export_transactions")
    assert_same_rows(copy.collect(), source.table("export_transactions").collect())
    months = [p for p in os.listdir(snapshot.part_path("export_transactions")) if p.startswith("created_month=")]
    assert len(months) > 1


def test_reports_agree_on_account_extract(spark, scratch):
    store = SnapshotStore(spark, scratch)
    source = ParquetSource(spark, data_folder("odd"))
    accounts = extracts.extract_account_tables(source, store)
    extracts.extract_transactions(source, store)
    assert set(accounts.row_counts) == set(ACCOUNT_TABLES)
    copy = extracts.ExtractSource(spark, store, source.source_id)
    for build in (datasets.user_summary, datasets.loyalty_card_summary, datasets.clean_transactions):
        assert_same_rows(build(copy, DEFAULT_CONFIG).collect(), build(source, DEFAULT_CONFIG).collect())


def test_unpublished_folders_are_ignored(spark, scratch):
    store = SnapshotStore(spark, scratch)
    df = spark.createDataFrame([(1,)], "x INT")
    first = store.write("demo", "src", None, {"rows": df})
    # A build stopped before publication leaves a folder that no manifest row names.
    later = dt.datetime.now() + dt.timedelta(hours=1)
    spark.createDataFrame([(2,), (3,)], "x INT").write.parquet(store.folder("demo", "src", None, later) + "/rows")
    latest = store.latest("demo", "src", None)
    assert latest.path == first.path and latest.row_counts == {"rows": 1}


def test_refresh_if_stale(spark, scratch):
    store = SnapshotStore(spark, scratch)
    source = ParquetSource(spark, data_folder("odd"))
    first = {r.dataset: r for r in jobs.snapshot_refresh_if_stale(source, DEFAULT_CONFIG, store).collect()}
    assert all(r.rebuilt for r in first.values())
    assert first["clean_transactions"].row_count == datasets.clean_transactions(source, DEFAULT_CONFIG).count()
    served = {r.dataset: r for r in jobs.snapshot_refresh_if_stale(source, DEFAULT_CONFIG, store).collect()}
    assert not any(r.rebuilt for r in served.values())
    assert {k: r.row_count for k, r in served.items()} == {k: r.row_count for k, r in first.items()}
    stale = jobs.snapshot_refresh_if_stale(
        source, DEFAULT_CONFIG, store, now=dt.datetime.now() + dt.timedelta(minutes=5)
    ).collect()
    assert all(r.rebuilt for r in stale)


def test_views_read_only_the_snapshot(spark, scratch):
    store = SnapshotStore(spark, scratch)
    source = ParquetSource(spark, data_folder("odd"))
    rng = resolve_range(DEFAULT_CONFIG)
    first = jobs.transaction_stats_view(source, DEFAULT_CONFIG, store, rng).collect()

    class NoSource:
        source_id = source.source_id

        def table(self, name):
            raise AssertionError("a fresh snapshot must be served without reading sources")

    again = jobs.transaction_stats_view(NoSource(), DEFAULT_CONFIG, store, rng, max_age=dt.timedelta(hours=1)).collect()
    assert_same_rows(again, first)


def test_reports_see_changed_files_and_columns(spark, scratch):
    folder = f"{scratch}/tables"
    source = ParquetSource(spark, data_folder("odd"))
    for name in ("export_transactions", "users"):
        source.table(name).write.parquet(f"{folder}/{name}.parquet")
    before = reports.clean_transactions(spark, folder).count()
    shifted = source.table("export_transactions").withColumn("id", F.col("id") + 10**9)
    shifted.write.mode("append").parquet(f"{folder}/export_transactions.parquet")
    assert reports.clean_transactions(spark, folder).count() == 2 * before > 0

    source.table("users").drop("email").write.mode("overwrite").parquet(f"{folder}/users.parquet")
    with pytest.raises(SchemaMismatchError, match="missing email"):
        reports.clean_transactions(spark, folder)


def test_stored_parts_without_rows_can_be_read(spark, scratch):
    rows = spark.createDataFrame([], "month string, amount bigint")
    store = SnapshotStore(spark, scratch)
    store.write("empty", "test", None, {"rows": rows}, partition_by={"rows": ["month"]})
    read = store.read(store.latest("empty", "test", None), "rows")
    assert dict(read.dtypes) == {"month": "string", "amount": "bigint"} and read.count() == 0


def test_a_month_is_written_to_few_files(spark, scratch):
    rows = spark.range(3_000, numPartitions=30).selectExpr("id", "concat('2023-0', 1 + id % 3) AS month")
    store = SnapshotStore(spark, scratch)
    snapshot = store.write("months", "test", None, {"rows": rows}, partition_by={"rows": ["month"]})
    assert len(store.read(snapshot, "rows").inputFiles()) == 3
    assert store.read(snapshot, "rows").filter("month = '2023-02'").count() == 1_000
