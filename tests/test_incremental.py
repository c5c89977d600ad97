"""Merged stored tables equal a rebuild after every change, and re-runs change nothing.

The changed source rows below are made up for the test: a user's email is
rewritten to a tester address and one export row's status is changed.
"""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_CONFIG
from cardpulse.plans import datasets, incremental
from cardpulse.sources.snapshots import SnapshotStore
from cardpulse.sources.tables import DataFrameSource, ParquetSource
from tests.conftest import data_folder
from tests.helpers import assert_same_rows

TABLES = ["users", "client_apps", "consents", "export_transactions"]


def _changed(spark, base):
    users = base.table("users").withColumn(
        "email", F.when(F.col("id") == 2, F.lit("changed@pocketline.example")).otherwise(F.col("email"))
    )
    exports = base.table("export_transactions")
    pending = exports.filter(F.col("status") == "PENDING").limit(1).select("id", "created_at").collect()[0]
    exports = exports.withColumn(
        "status",
        F.when((F.col("id") == pending.id) & (F.col("created_at") == pending.created_at), F.lit("EXPORTED")).otherwise(
            F.col("status")
        ),
    )
    tables = {t: base.table(t) for t in TABLES}
    tables.update(users=users, export_transactions=exports)
    return DataFrameSource(tables, source_id=base.source_id)


def test_clean_transactions_upsert(spark, scratch):
    store = SnapshotStore(spark, scratch)
    base = ParquetSource(spark, data_folder("sf0.01"))
    first = incremental.clean_transactions_upsert(base, DEFAULT_CONFIG, store)
    assert first.published
    expected = datasets.clean_transactions(base, DEFAULT_CONFIG).collect()
    assert_same_rows(incremental.stored_clean_transactions(first.table).collect(), expected)

    again = incremental.clean_transactions_upsert(base, DEFAULT_CONFIG, store)
    assert not again.published and again.added == 0 and again.removed == 0

    first_version = store.latest(incremental.CLEAN_TABLE, f"{base.source_id}-{DEFAULT_CONFIG.rules_id}", None)
    changed = _changed(spark, base)
    merged = incremental.clean_transactions_upsert(changed, DEFAULT_CONFIG, store)
    assert merged.published and merged.removed > 0
    # Only the months holding changed rows were written again.
    second_version = store.latest(incremental.CLEAN_TABLE, f"{base.source_id}-{DEFAULT_CONFIG.rules_id}", None)
    reused = [p for p in second_version.files.values() if p.startswith(first_version.path)]
    rewritten = [p for p in second_version.files.values() if p.startswith(second_version.path)]
    assert reused and rewritten and len(reused) > len(rewritten)
    assert_same_rows(
        incremental.stored_clean_transactions(merged.table).collect(),
        datasets.clean_transactions(changed, DEFAULT_CONFIG).collect(),
    )


def _write_by_month(spark, folder):
    """The tables in ``folder``, with one export file for each month of the rows."""
    base = ParquetSource(spark, data_folder("sf0.01"))
    base.table("users").write.parquet(f"{folder}/users.parquet")
    month = F.date_format("transaction_date", "yyyy-MM")
    exports = base.table("export_transactions").withColumn("month", month).repartition(1).cache()
    for row in exports.select("month").distinct().collect():
        rows = exports.filter(F.col("month").eqNullSafe(row.month)).drop("month")
        rows.write.mode("append").parquet(f"{folder}/export_transactions.parquet")
    exports.unpersist()


def _make_unreadable(files):
    """Spoil files without a trace in their size and time, so that only reading them tells."""
    for file in files:
        before = file.stat()
        file.write_bytes(b"\0" * before.st_size)
        os.utime(file, ns=(before.st_atime_ns, before.st_mtime_ns))


def test_a_new_file_leaves_other_months_unread(spark, scratch):
    store, folder = SnapshotStore(spark, f"{scratch}/store"), f"{scratch}/tables"
    _write_by_month(spark, folder)
    exports = Path(folder, "export_transactions.parquet")
    first = incremental.clean_transactions_upsert(ParquetSource(spark, folder), DEFAULT_CONFIG, store)
    expected = datasets.clean_transactions(ParquetSource(spark, folder), DEFAULT_CONFIG).collect()
    assert_same_rows(incremental.stored_clean_transactions(first.table).collect(), expected)

    # A later delivery: one new purchase in May 2022, and one that is stored already.
    stored = first.table.filter(incremental.in_months("transaction_date", {"2022-05"})).select("id", "created_at").limit(1)
    source = ParquetSource(spark, folder)
    columns = source.table("export_transactions").columns
    known = source.table("export_transactions").join(stored, ["id", "created_at"]).select(columns).limit(1)
    delivery = known.unionByName(known.withColumn("id", F.lit(-5).cast("bigint"))).checkpoint()
    may = {
        Path(r.file).name
        for r in source.table_files("export_transactions", [str(exports)])
        .filter(incremental.in_months("transaction_date", {"2022-05"}))
        .select("file").distinct().collect()
    }
    delivery.coalesce(1).write.mode("append").parquet(str(exports))
    expected = datasets.clean_transactions(ParquetSource(spark, folder), DEFAULT_CONFIG).collect()
    new = max(exports.glob("*.parquet"), key=lambda file: file.stat().st_mtime_ns)
    others = [file for file in exports.glob("*.parquet") if file != new and file.name not in may]
    assert len(others) > 20
    _make_unreadable(others)

    merged = incremental.clean_transactions_upsert(ParquetSource(spark, folder), DEFAULT_CONFIG, store)
    assert (merged.added, merged.removed, merged.published) == (1, 0, True)
    assert_same_rows(incremental.stored_clean_transactions(merged.table).collect(), expected)
    assert not incremental.clean_transactions_upsert(ParquetSource(spark, folder), DEFAULT_CONFIG, store).published


def test_removed_files_and_changed_testers_are_followed(spark, scratch):
    store, folder = SnapshotStore(spark, f"{scratch}/store"), f"{scratch}/tables"
    _write_by_month(spark, folder)
    incremental.clean_transactions_upsert(ParquetSource(spark, folder), DEFAULT_CONFIG, store)
    max(Path(folder, "export_transactions.parquet").glob("*.parquet"), key=lambda file: file.stat().st_size).unlink()
    # Made-up addresses: every third user becomes a tester, all earlier testers are none any more.
    email = F.when(F.col("id") % 3 == 0, "a@pocketline.example").otherwise("b@example.org")
    users = ParquetSource(spark, data_folder("sf0.01")).table("users").withColumn("email", email)
    users.write.mode("overwrite").parquet(f"{folder}/users.parquet")
    merged = incremental.clean_transactions_upsert(ParquetSource(spark, folder), DEFAULT_CONFIG, store)
    expected = datasets.clean_transactions(ParquetSource(spark, folder), DEFAULT_CONFIG).collect()
    assert merged.added > 0 and merged.removed > 0
    assert_same_rows(incremental.stored_clean_transactions(merged.table).collect(), expected)


def test_user_summary_merge(spark, scratch):
    store = SnapshotStore(spark, scratch)
    base = ParquetSource(spark, data_folder("sf0.01"))
    incremental.user_summary_merge(base, DEFAULT_CONFIG, store)
    assert not incremental.user_summary_merge(base, DEFAULT_CONFIG, store).published
    changed = _changed(spark, base)
    merged = incremental.user_summary_merge(changed, DEFAULT_CONFIG, store)
    assert merged.published
    assert_same_rows(merged.table.collect(), datasets.user_summary(changed, DEFAULT_CONFIG).collect())

    # The same table serves other days.
    earlier = DEFAULT_CONFIG.with_as_of(dt.date(2022, 3, 9))
    served = incremental.user_summary_merge(changed, earlier, store)
    assert not served.published
    assert_same_rows(served.table.collect(), datasets.user_summary(changed, earlier).collect())
