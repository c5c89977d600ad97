"""Approximate reports: distinct counts and spend quantiles from mergeable sketches.

Each group keeps a HyperLogLog sketch or a quantile summary instead of the
set of values, so the work per group stays bounded however many rows a group
holds, and partial sketches merge across partitions before the shuffle.

A sketch lists its values while they are few, so small groups are counted all
but exactly; full sketches have a relative standard deviation below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import between_midnights, day_of, month_of
from cardpulse.operators.cards import unexpired_cards

# Binary logarithm of the number of registers in a sketch.
SKETCH_SIZE = 14
QUANTILE_ACCURACY = 10_000


def estimate_distinct(df: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    """Per group of ``keys``: an estimate of the distinct non-NULL ``column`` values, in one pass."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_SIZE))
    return df.groupBy(*keys).agg(estimate.cast("double").alias(alias))


def approx_active_users_by_month(clean: DataFrame, config: ReportConfig) -> DataFrame:
    """Estimated distinct users per month and merchant, over the open report range.

    As in the exact monthly report with no bounds: rows dated from the
    fallback start to the fallback end midnight.
    """
    rows = clean.filter(between_midnights("transaction_date", config.fallback_start, config.fallback_end)).select(
        month_of("transaction_date").alias("transaction_month"), "merchant", "user_id"
    )
    return estimate_distinct(rows, ["transaction_month", "merchant"], "user_id", "user_count").orderBy(
        "merchant", "transaction_month"
    )


def approx_daily_active_users(clean: DataFrame) -> DataFrame:
    """Estimated distinct users per day and merchant."""
    rows = clean.filter(F.col("transaction_date").isNotNull()).select(
        day_of("transaction_date").alias("transaction_day"), "merchant", "user_id"
    )
    return estimate_distinct(rows, ["transaction_day", "merchant"], "user_id", "user_count").orderBy(
        "merchant", "transaction_day"
    )


def approx_distinct_fingerprints_by_issuer(payment_cards: DataFrame, issuers: DataFrame, config: ReportConfig) -> DataFrame:
    """Estimated distinct active, unexpired card fingerprints per issuer (NULL for unknown)."""
    cards = unexpired_cards(payment_cards, config)
    names = issuers.select(F.col("id").alias("issuer_id"), F.col("name").alias("issuer"))
    rows = cards.join(names, cards["payment_card_id"] == names["issuer_id"], "left").select("issuer", "fingerprint")
    return estimate_distinct(rows, ["issuer"], "fingerprint", "card_count").orderBy("issuer")


def approx_spend_quantiles_by_merchant(clean: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of spend per clean row, per merchant.

    Each value is a spend that occurs among the merchant's rows, with a rank
    error of at most 1/``QUANTILE_ACCURACY`` of the row count.
    """
    quantiles = F.percentile_approx("spend_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        clean.groupBy("merchant")
        .agg(quantiles.alias("_q"))
        .select("merchant", F.col("_q")[0].alias("p50_spend"), F.col("_q")[1].alias("p90_spend"))
        .orderBy("merchant")
    )
