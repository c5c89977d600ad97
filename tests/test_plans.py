"""Physical plans: no Python on the row path, filters and columns reach the scan,
testers leave by an anti join, and top-k is limited before its shuffle."""

from __future__ import annotations

import pytest

from cardpulse import reports
from tests.conftest import data_folder

PLAIN_REPORTS = [
    "user_summary",
    "payment_card_summary",
    "loyalty_card_summary",
    "clean_transactions",
    "users_by_day",
    "payment_card_share",
    "loyalty_card_share",
    "total_spend_by_merchant",
    "transactions_by_day",
    "active_users_by_month",
    "spend_by_channel",
    "cross_merchant_users",
    "top_spenders_by_merchant",
    "rolling_7_day_transactions",
    "dangling_references",
    "transaction_exclusion_audit",
    "approx_active_users_by_month",
    "transactions_with_archive",
]


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    # Print pushed filters in full rather than cut at 100 characters.
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_REPORTS)
def test_no_python_on_the_row_path(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_folder("sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_export_filters_reach_the_scan(spark):
    plan = _plan(reports.clean_transactions(spark, data_folder("sf0.01")))
    scan = next(line for line in plan.splitlines() if "export_transactions" in line and "FileScan" in line)
    assert "PushedFilters: [" in scan
    assert "In(provider_slug" in scan and "EqualTo(status,EXPORTED)" in scan and "GreaterThan(spend_amount,0)" in scan


def test_testers_leave_by_anti_join_and_scan_two_columns(spark):
    plan = _plan(reports.clean_transactions(spark, data_folder("sf0.01")))
    assert "LeftAnti" in plan
    users_scan = next(line for line in plan.splitlines() if "users.parquet" in line and "FileScan" in line)
    assert "ReadSchema: struct<id:bigint,email:string>" in users_scan


def test_summary_cut_off_reaches_the_scan(spark):
    plan = _plan(reports.user_summary(spark, data_folder("sf0.01")))
    users_scan = next(line for line in plan.splitlines() if "users.parquet" in line and "FileScan" in line)
    assert "LessThan(date_joined," in users_scan


def test_top_k_is_limited_before_the_shuffle(spark):
    df = reports.top_spenders_by_merchant(spark, data_folder("sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name",
    [
        "active_users_by_month",
        "active_users_month_over_month",
        "daily_active_users_by_merchant",
        "cross_merchant_users",
        "signup_cohort_activity",
        "merchant_retention_by_cohort",
        "new_users_by_day",
    ],
)
def test_distinct_users_are_counted_without_merging_copies(spark, name):
    # Copies are told by the export time too, so a plan that merges them groups by it.
    plan = _plan(getattr(reports, name)(spark, data_folder("sf0.01")))
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "created_at" in line]
