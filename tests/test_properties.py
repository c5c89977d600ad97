"""Properties the reports must keep whatever the data looks like.

Results do not depend on partitioning; repeating wallet, link, consent or
export rows changes nothing; transactions of testers change nothing; shares
add up to 1; the merchant mix over everything equals the all-time headline.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_CONFIG, resolve_range
from cardpulse.plans import datasets
from cardpulse.plans import transaction_reports as tx
from cardpulse.plans import user_reports as ur
from cardpulse.schemas import ALL_TABLES
from cardpulse.sources.tables import DataFrameSource, ParquetSource
from tests.conftest import data_folder
from tests.helpers import assert_same_rows

OPEN = resolve_range(DEFAULT_CONFIG, start=None, end=None, channels=())


@pytest.fixture(scope="module")
def base(spark):
    return ParquetSource(spark, data_folder("sf0.01"))


def _tables(base):
    return {t: base.table(t) for t in ALL_TABLES}


def _all_reports(source):
    config = DEFAULT_CONFIG
    clean = datasets.clean_transactions(source, config)
    return {
        "user_summary": datasets.user_summary(source, config),
        "payment_card_summary": datasets.payment_card_summary(source, config),
        "loyalty_card_summary": datasets.loyalty_card_summary(source, config),
        "total_spend": tx.total_spend_by_merchant(clean, config),
        "active_users": tx.active_users_by_month(clean, OPEN),
    }


def _assert_same_reports(left, right):
    a, b = _all_reports(left), _all_reports(right)
    for name in a:
        assert_same_rows(a[name].collect(), b[name].collect())


def test_partitioning_does_not_change_results(base):
    one = DataFrameSource({t: df.coalesce(1) for t, df in _tables(base).items()}, "one")
    many = DataFrameSource({t: df.repartition(13) for t, df in _tables(base).items()}, "many")
    _assert_same_reports(one, many)


def test_repeated_rows_change_nothing(base):
    tables = _tables(base)
    repeated = dict(tables)
    for name in ("payment_wallets", "loyalty_wallets", "card_links", "consents", "export_transactions"):
        repeated[name] = tables[name].unionAll(tables[name])
    _assert_same_reports(DataFrameSource(tables, "base"), DataFrameSource(repeated, "repeated"))


def test_tester_transactions_change_nothing(base):
    tables = _tables(base)
    tester_ids = [r.id for r in tables["users"].filter(F.col("email").contains("@pocketline")).limit(3).collect()]
    pick = F.element_at(F.array(*[F.lit(i) for i in tester_ids]), (F.col("id") % len(tester_ids) + 1).cast("int"))
    # Made-up extra export rows: copies of real rows moved onto tester accounts.
    extra = (
        tables["export_transactions"]
        .limit(500)
        .withColumn("user_id", pick)
        .withColumn("id", F.col("id") + F.lit(10**12))
    )
    more = dict(tables)
    more["export_transactions"] = tables["export_transactions"].unionByName(extra)
    config = DEFAULT_CONFIG
    a = datasets.clean_transactions(DataFrameSource(tables, "a"), config)
    b = datasets.clean_transactions(DataFrameSource(more, "b"), config)
    assert_same_rows(a.collect(), b.collect())


def test_shares_add_up_to_one(base):
    rng = resolve_range(DEFAULT_CONFIG)
    payment = ur.payment_card_share(datasets.payment_card_summary(base, DEFAULT_CONFIG), rng).collect()
    loyalty = ur.loyalty_card_share(datasets.loyalty_card_summary(base, DEFAULT_CONFIG), OPEN).collect()
    spend = tx.merchant_spend_share(datasets.clean_transactions(base, DEFAULT_CONFIG), OPEN, DEFAULT_CONFIG).collect()
    for rows in (payment, loyalty, spend):
        assert rows
        assert sum(r.share for r in rows) == pytest.approx(1.0)


def test_open_merchant_mix_equals_headline(base):
    summary = datasets.loyalty_card_summary(base, DEFAULT_CONFIG)
    mix = {r.merchant: r.card_count for r in ur.loyalty_card_share(summary, OPEN).collect()}
    headline = {r.merchant: r.card_count for r in ur.active_linked_cards_by_merchant(summary).collect()}
    assert mix == headline
