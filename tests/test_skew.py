"""A key holding a third of all rows: the shuffle joins split it and results stay whole.

The skewed tables are made up for the test from the sf0.01 tables: a third
of export rows are moved onto one user, and a third of wallet rows onto one
card. Thresholds are lowered so that adaptive execution treats the hot
partition as skewed at this size, and broadcasts are switched off so that
the shuffle path is the one under test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_CONFIG
from cardpulse.functions import matches_any
from cardpulse.operators import cards
from cardpulse.plans import datasets
from cardpulse.schemas import ALL_TABLES
from cardpulse.sources.tables import DataFrameSource, ParquetSource
from tests.conftest import data_folder
from tests.helpers import assert_same_rows

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture()
def skew_session(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in saved.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def skewed(spark):
    base = ParquetSource(spark, data_folder("sf0.01"))
    tables = {t: base.table(t) for t in ALL_TABLES}
    hot_user = tables["users"].filter(~F.coalesce(matches_any("email", DEFAULT_CONFIG.tester_patterns), F.lit(False)))
    hot_user_id = hot_user.agg(F.min("id")).first()[0]
    hot_card = tables["loyalty_cards"].agg(F.min("id")).first()[0]
    tables["export_transactions"] = tables["export_transactions"].withColumn(
        "user_id", F.when(F.col("id") % 3 == 0, F.lit(hot_user_id)).otherwise(F.col("user_id"))
    )
    tables["loyalty_wallets"] = tables["loyalty_wallets"].withColumn(
        "scheme_account_id", F.when(F.col("id") % 3 == 0, F.lit(hot_card)).otherwise(F.col("scheme_account_id"))
    )
    return DataFrameSource({t: df.cache() for t, df in tables.items()}, "skewed")


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_user_in_the_tester_anti_join(spark, skewed, skew_session):
    config = DEFAULT_CONFIG
    expected = datasets.clean_transactions(skewed, config).collect()
    testers = skewed.table("users").filter(matches_any("email", config.tester_patterns)).select(
        F.col("id").alias("user_id")
    )
    shuffled = datasets.clean_transactions_from(skewed.table("export_transactions"), testers, config)
    plan = _executed(shuffled)
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "skew=true" in plan
    assert_same_rows(shuffled.collect(), expected)


def test_hot_card_in_the_holder_join(spark, skewed, skew_session):
    rows = datasets.loyalty_card_holders(skewed, DEFAULT_CONFIG)
    assert "skew=true" in _executed(rows)
    skew_session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        plain = datasets.loyalty_card_holders(skewed, DEFAULT_CONFIG).collect()
    finally:
        skew_session.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    assert_same_rows(rows.collect(), plain)


def test_summary_meets_a_hot_card_once(spark, skewed):
    tables = [skewed.table(t) for t in ("loyalty_wallets", "users", "client_apps")]
    channels = cards.channels_by_card(cards.holders(*tables, DEFAULT_CONFIG), DEFAULT_CONFIG)
    assert channels.groupBy("card_id").count().filter("count > 1").isEmpty()
    by_channel = (
        datasets.loyalty_card_holders(skewed, DEFAULT_CONFIG)
        .groupBy("merchant", "creation_date", "active", "channel")
        .agg(F.count_distinct("card_id").alias("card_count"))
    )
    # Without links every card has one link state, so the summary is this count.
    unlinked = DataFrameSource(
        {t: skewed.table(t).limit(0) if t == "card_links" else skewed.table(t) for t in ALL_TABLES}, "unlinked"
    )
    summary = datasets.loyalty_card_summary(unlinked, DEFAULT_CONFIG).select(by_channel.columns)
    assert_same_rows(summary.collect(), by_channel.collect())
