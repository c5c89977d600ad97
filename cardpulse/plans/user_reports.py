"""Reports of the user page: users, payment cards and loyalty cards.

Each report takes a prepared summary (see :mod:`cardpulse.plans.datasets`)
and re-sums its daily distinct counts over fewer keys. Grouping drops NULL
keys only where a report says so: the summaries keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import ReportRange
from cardpulse.functions import between_days, in_channels


def _share(measure: str) -> F.Column:
    # The window runs after aggregation, over one row per merchant or issuer.
    total = F.sum(measure).over(Window.partitionBy())
    return F.when(total != 0, F.col(measure) / total)


def _select_range(summary: DataFrame, rng: ReportRange) -> DataFrame:
    kept = summary.filter(between_days("creation_date", rng.start, rng.end))
    channel_filter = in_channels("channel", rng.channels)
    return kept if channel_filter is None else kept.filter(channel_filter)


def consented_users_by_channel(user_summary: DataFrame) -> DataFrame:
    """Headline: all-time consented users per channel (sum of daily distinct counts)."""
    return (
        user_summary.filter(F.col("consented"))
        .groupBy("channel")
        .agg(F.sum("user_count").cast("bigint").alias("user_count"))
        .orderBy("channel")
    )


def users_by_day(user_summary: DataFrame, rng: ReportRange) -> DataFrame:
    """Sign-ups per channel and day, consented or not; NULL channel dropped."""
    return (
        _select_range(user_summary, rng)
        .filter(F.col("channel").isNotNull())
        .groupBy("channel", "creation_date")
        .agg(F.sum("user_count").cast("bigint").alias("user_count"))
        .orderBy("channel", "creation_date")
    )


def consent_rate_by_channel_day(user_summary: DataFrame) -> DataFrame:
    """Share of counted identities that are consented, per channel and day."""
    return (
        user_summary.filter(F.col("channel").isNotNull())
        .groupBy("creation_date", "channel")
        .agg(
            F.sum(F.when(F.col("consented"), F.col("user_count")).otherwise(F.lit(0))).cast("bigint").alias(
                "consented_count"
            ),
            F.sum("user_count").cast("bigint").alias("total_count"),
        )
        .withColumn(
            "rate",
            F.when(F.col("total_count") != 0, F.col("consented_count").cast("double") / F.col("total_count")),
        )
        .orderBy("creation_date", "channel")
    )


def payment_cards_by_issuer_by_day(payment_card_summary: DataFrame, rng: ReportRange) -> DataFrame:
    """Cards per creation day and issuer in a range and channel selection."""
    return (
        _select_range(payment_card_summary, rng)
        .filter(F.col("issuer").isNotNull())
        .groupBy("creation_date", "issuer")
        .agg(F.sum("card_count").cast("bigint").alias("card_count"))
        .orderBy("creation_date", "issuer")
    )


def payment_card_share(payment_card_summary: DataFrame, rng: ReportRange) -> DataFrame:
    """Issuer mix of active, unexpired cards with each issuer's share."""
    return (
        _select_range(payment_card_summary, rng)
        .filter(F.col("issuer").isNotNull())
        .groupBy("issuer")
        .agg(F.sum("card_count").cast("bigint").alias("card_count"))
        .withColumn("share", _share("card_count"))
        .orderBy("issuer")
    )


def active_linked_cards_by_merchant(loyalty_card_summary: DataFrame) -> DataFrame:
    """Headline: all-time active cards with an active link, per merchant, NULL channel included."""
    return (
        loyalty_card_summary.filter(F.col("linked") & F.col("active"))
        .groupBy("merchant")
        .agg(F.sum("card_count").cast("bigint").alias("card_count"))
        .orderBy("merchant")
    )


def loyalty_cards_by_day(loyalty_card_summary: DataFrame, rng: ReportRange) -> DataFrame:
    """Loyalty cards created per day and merchant, in any link or active state."""
    return (
        _select_range(loyalty_card_summary, rng)
        .groupBy("creation_date", "merchant")
        .agg(F.sum("card_count").cast("bigint").alias("card_count"))
        .orderBy("merchant", "creation_date")
    )


def loyalty_card_share(loyalty_card_summary: DataFrame, rng: ReportRange) -> DataFrame:
    """Merchant mix of active, linked loyalty cards with each merchant's share."""
    return (
        _select_range(loyalty_card_summary.filter(F.col("linked") & F.col("active")), rng)
        .groupBy("merchant")
        .agg(F.sum("card_count").cast("bigint").alias("card_count"))
        .withColumn("share", _share("card_count"))
        .orderBy("merchant")
    )


def linked_share_by_merchant(loyalty_card_summary: DataFrame) -> DataFrame:
    """Active cards with an active link against all active cards, per merchant."""
    return (
        loyalty_card_summary.filter(F.col("active"))
        .groupBy("merchant")
        .agg(
            F.sum(F.when(F.col("linked"), F.col("card_count")).otherwise(F.lit(0))).cast("bigint").alias(
                "linked_count"
            ),
            F.sum("card_count").cast("bigint").alias("active_count"),
        )
        .withColumn(
            "share",
            F.when(F.col("active_count") != 0, F.col("linked_count").cast("double") / F.col("active_count")),
        )
        .orderBy("merchant")
    )
