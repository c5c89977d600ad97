"""Reports over clean transactions: spend headlines, daily and monthly activity.

Money is summed in integer minor units (``spend_minor``) and divided last,
so results do not depend on partitioning. Per-user work is pre-aggregated
before any join on the user id, so an account that owns a large share of all
transactions collapses to one row per group before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig, ReportRange
from cardpulse.functions import between_midnights, day_of, money_label, month_of, to_major_units


def _money(total_minor: F.Column, config: ReportConfig) -> F.Column:
    return to_major_units(total_minor, config.minor_units)


def total_spend_by_merchant(clean: DataFrame, config: ReportConfig) -> DataFrame:
    """Headline: all-time spend per merchant in pounds, with a display label."""
    return (
        clean.groupBy("merchant")
        .agg(_money(F.sum("spend_minor"), config).alias("total_spend"))
        .withColumn("label", money_label("total_spend", config.currency_symbol))
        .orderBy("merchant")
    )


def average_spend_by_merchant(clean: DataFrame, config: ReportConfig) -> DataFrame:
    """Headline: all-time mean spend per clean row per merchant, with a display label."""
    return (
        clean.groupBy("merchant")
        .agg(
            (F.sum("spend_minor").cast("double") / F.count(F.lit(1)) / F.lit(float(config.minor_units))).alias(
                "average_spend"
            )
        )
        .withColumn("label", money_label("average_spend", config.currency_symbol))
        .orderBy("merchant")
    )


def spend_headlines(clean: DataFrame, config: ReportConfig) -> DataFrame:
    """Total and average spend per merchant with both labels, in one aggregation."""
    return (
        clean.groupBy("merchant")
        .agg(F.sum("spend_minor").alias("_minor"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "merchant",
            _money(F.col("_minor"), config).alias("total_spend"),
            (F.col("_minor").cast("double") / F.col("_rows") / F.lit(float(config.minor_units))).alias(
                "average_spend"
            ),
        )
        .select(
            "merchant",
            "total_spend",
            money_label("total_spend", config.currency_symbol).alias("total_label"),
            "average_spend",
            money_label("average_spend", config.currency_symbol).alias("average_label"),
        )
        .orderBy("merchant")
    )


def in_range(clean: DataFrame, rng: ReportRange) -> DataFrame:
    """Rows dated from the start midnight to the end midnight, both inclusive."""
    return clean.filter(between_midnights("transaction_date", rng.start, rng.end))


def transactions_by_day(clean: DataFrame, rng: ReportRange) -> DataFrame:
    """Clean transactions per day and merchant: rows with a transaction id."""
    return (
        in_range(clean, rng)
        .groupBy(day_of("transaction_date").alias("transaction_day"), "merchant")
        .agg(F.count("transaction_id").alias("transaction_count"))
        .orderBy("merchant", "transaction_day")
    )


def active_users_by_month(clean: DataFrame, rng: ReportRange) -> DataFrame:
    """Distinct users with a clean transaction per month and merchant (edge months partial)."""
    return (
        in_range(clean, rng)
        .groupBy(month_of("transaction_date").alias("transaction_month"), "merchant")
        .agg(F.count_distinct("user_id").alias("user_count"))
        .orderBy("merchant", "transaction_month")
    )


def active_users_month_over_month(monthly: DataFrame) -> DataFrame:
    """Monthly active users with the previous calendar month's value and the change."""
    previous = monthly.select(
        F.add_months("transaction_month", 1).alias("transaction_month"),
        "merchant",
        F.col("user_count").alias("previous_count"),
    )
    return (
        monthly.join(previous, ["transaction_month", "merchant"], "left")
        .select(
            "transaction_month",
            "merchant",
            "user_count",
            F.coalesce("previous_count", F.lit(0)).cast("bigint").alias("previous_count"),
        )
        .withColumn("change", F.col("user_count") - F.col("previous_count"))
        .orderBy("merchant", "transaction_month")
    )


def rolling_7_day_transactions(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day transaction count per merchant.

    The window is partitioned by merchant over one row per day, so its size
    is bounded by the calendar, not by the number of transactions.
    """
    day_number = F.unix_date("transaction_day")
    window = Window.partitionBy("merchant").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "transaction_day",
        "merchant",
        "transaction_count",
        F.sum("transaction_count").over(window).cast("bigint").alias("rolling_count"),
    ).orderBy("merchant", "transaction_day")


def daily_spend_by_merchant(clean: DataFrame, config: ReportConfig) -> DataFrame:
    """Total clean spend and row count per day and merchant."""
    return (
        clean.filter(F.col("transaction_date").isNotNull())
        .groupBy(day_of("transaction_date").alias("transaction_day"), "merchant")
        .agg(_money(F.sum("spend_minor"), config).alias("total_spend"), F.count(F.lit(1)).alias("row_count"))
        .orderBy("merchant", "transaction_day")
    )


def monthly_spend_by_merchant(clean: DataFrame, config: ReportConfig) -> DataFrame:
    """Total and average clean spend per month and merchant."""
    return (
        clean.filter(F.col("transaction_date").isNotNull())
        .groupBy(month_of("transaction_date").alias("transaction_month"), "merchant")
        .agg(F.sum("spend_minor").alias("_minor"), F.count(F.lit(1)).alias("row_count"))
        .select(
            "transaction_month",
            "merchant",
            _money(F.col("_minor"), config).alias("total_spend"),
            (F.col("_minor").cast("double") / F.col("row_count") / F.lit(float(config.minor_units))).alias(
                "average_spend"
            ),
            "row_count",
        )
        .orderBy("merchant", "transaction_month")
    )


def daily_active_users_by_merchant(clean: DataFrame) -> DataFrame:
    """Exact distinct users per day and merchant."""
    return (
        clean.filter(F.col("transaction_date").isNotNull())
        .groupBy(day_of("transaction_date").alias("transaction_day"), "merchant")
        .agg(F.count_distinct("user_id").alias("user_count"))
        .orderBy("merchant", "transaction_day")
    )


def merchant_spend_share(clean: DataFrame, rng: ReportRange, config: ReportConfig) -> DataFrame:
    """Each merchant's share of clean spend in a date range."""
    per_merchant = in_range(clean, rng).groupBy("merchant").agg(F.sum("spend_minor").alias("_minor"))
    total = F.sum("_minor").over(Window.partitionBy())
    return per_merchant.select(
        "merchant",
        _money(F.col("_minor"), config).alias("total_spend"),
        (F.col("_minor").cast("double") / total.cast("double")).alias("share"),
    ).orderBy("merchant")


def spend_by_channel(clean: DataFrame, users: DataFrame, client_apps: DataFrame, config: ReportConfig) -> DataFrame:
    """Clean spend, rows and distinct spenders per merchant and the spender's channel.

    Rows are first summed per (merchant, user), so the join to users moves one
    row per spender rather than one per transaction.
    """
    per_user = clean.groupBy("merchant", "user_id").agg(
        F.sum("spend_minor").alias("_minor"), F.count(F.lit(1)).alias("_rows")
    )
    apps = client_apps.select("client_id", F.col("name").alias("channel"))
    user_channel = users.select(F.col("id").alias("user_id"), "client_id").join(apps, "client_id", "left")
    joined = per_user.join(user_channel.select("user_id", "channel"), "user_id", "left")
    return (
        joined.groupBy("merchant", "channel")
        .agg(
            _money(F.sum("_minor"), config).alias("total_spend"),
            F.sum("_rows").cast("bigint").alias("row_count"),
            F.count("user_id").alias("user_count"),
        )
        .orderBy("merchant", "channel")
    )


def first_transaction_by_user(clean: DataFrame) -> DataFrame:
    """Each user's first and latest clean transaction time and row count per merchant."""
    return clean.filter(F.col("user_id").isNotNull()).groupBy("user_id", "merchant").agg(
        F.min("transaction_date").alias("first_at"),
        F.max("transaction_date").alias("last_at"),
        F.count(F.lit(1)).alias("row_count"),
    )


def top_spenders_by_merchant(clean: DataFrame, config: ReportConfig, k: int = 10) -> DataFrame:
    """The users with the k highest clean spends per merchant; ties share a rank.

    ``rank() <= k`` lets Spark limit each map-side partition to its own top
    rows per merchant before the shuffle, so a merchant's users are never
    gathered into one task.
    """
    totals = clean.filter(F.col("user_id").isNotNull()).groupBy("merchant", "user_id").agg(
        F.sum("spend_minor").alias("_minor")
    )
    window = Window.partitionBy("merchant").orderBy(F.col("_minor").desc())
    return (
        totals.withColumn("rank", F.rank().over(window))
        .filter(F.col("rank") <= k)
        .select("merchant", "user_id", _money(F.col("_minor"), config).alias("total_spend"), F.col("rank").cast("int"))
        .orderBy("merchant", "rank", "user_id")
    )


def repeated_transaction_ids(clean: DataFrame) -> DataFrame:
    """Transaction references on two or more clean rows."""
    return (
        clean.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            F.count_distinct("merchant").alias("merchant_count"),
        )
        .filter(F.col("row_count") >= 2)
    )


def users_with_many_loyalty_ids(clean: DataFrame) -> DataFrame:
    """Users whose clean rows at one merchant carry two or more loyalty account numbers."""
    return (
        clean.filter(F.col("user_id").isNotNull() & F.col("loyalty_id").isNotNull())
        .groupBy("user_id", "merchant")
        .agg(F.count_distinct("loyalty_id").alias("loyalty_id_count"), F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("loyalty_id_count") >= 2)
    )


def cross_merchant_users(clean: DataFrame) -> DataFrame:
    """Users with clean transactions at both merchants of each merchant pair.

    The per-user merchant set is bounded by the reported merchants, so the
    pairs per user are few.
    """
    sets = (
        clean.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("merchant")).alias("merchants"))
    )
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "merchants",
                    lambda a, i: F.transform(
                        F.slice("merchants", i + 2, F.size("merchants")),
                        lambda b: F.struct(a.alias("merchant_a"), b.alias("merchant_b")),
                    ),
                )
            )
        ).alias("pair")
    )
    return (
        pairs.groupBy(F.col("pair.merchant_a").alias("merchant_a"), F.col("pair.merchant_b").alias("merchant_b"))
        .agg(F.count(F.lit(1)).alias("shared_users"))
        .orderBy("merchant_a", "merchant_b")
    )


def signup_cohort_activity(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Active users per sign-up month and transaction month.

    Transactions are reduced to distinct (user, month) before the join to
    users, so each user crosses the shuffle once per active month.
    """
    active = (
        clean.filter(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("user_id", month_of("transaction_date").alias("activity_month"))
        .distinct()
    )
    cohorts = users.filter(F.col("date_joined").isNotNull()).select(
        F.col("id").alias("user_id"), month_of("date_joined").alias("cohort_month")
    )
    return (
        active.join(cohorts, "user_id", "inner")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .orderBy("cohort_month", "activity_month")
    )



def merchant_retention_by_cohort(clean: DataFrame) -> DataFrame:
    """Per merchant and first-purchase month: users active again in each later month.

    A user's cohort at a merchant is the month of their first clean
    transaction there. For every later month with activity, ``active_users``
    counts the cohort's users with a clean transaction at that merchant in
    that month, and ``retention`` divides it by the cohort's size. Months are
    first reduced to distinct (merchant, user, month), so a heavy user is a
    handful of rows before any shuffle.
    """
    months = (
        clean.filter(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("merchant", "user_id", month_of("transaction_date").alias("activity_month"))
        .distinct()
    )
    firsts = months.groupBy("merchant", "user_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = firsts.groupBy("merchant", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    later = (
        months.join(firsts, ["merchant", "user_id"])
        .filter(F.col("activity_month") > F.col("cohort_month"))
        .groupBy("merchant", "cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return (
        later.join(sizes, ["merchant", "cohort_month"])
        .select(
            "merchant",
            "cohort_month",
            "activity_month",
            "cohort_size",
            "active_users",
            (F.col("active_users") / F.col("cohort_size")).alias("retention"),
        )
        .orderBy("merchant", "cohort_month", "activity_month")
    )


def new_users_by_day(clean: DataFrame) -> DataFrame:
    """Per merchant and day: users whose first dated clean transaction at the merchant falls on that day.

    Each user's first day per merchant is an aggregate over their rows, so a
    heavy user is one row before the count by day.
    """
    firsts = (
        clean.filter(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("merchant", "user_id")
        .agg(F.min("transaction_date").alias("first_at"))
    )
    return (
        firsts.groupBy(day_of("first_at").alias("first_day"), "merchant")
        .agg(F.count(F.lit(1)).alias("new_users"))
        .orderBy("merchant", "first_day")
    )
