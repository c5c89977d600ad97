"""Transactions and export days that stand out from the merchant's usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import created_before, day_of, to_major_units
from cardpulse.operators.medians import exact_medians
from cardpulse.operators.transactions import merchant_name
from cardpulse.sources.tables import Source

# A day is compared with the same weekday of the eight weeks before, if four of them are known.
WEEKS_BEFORE, LEAST_WEEKS = 8, 4


def implausible_spend(clean: DataFrame, config: ReportConfig, factor: int = 1000) -> DataFrame:
    """Clean transactions of more than ``factor`` times the merchant's exact median, with their share of its total.

    The limit is reckoned in whole pence. Nothing is removed from other reports.
    """
    totals = clean.groupBy("merchant").agg(F.sum("spend_minor").alias("total"))
    # One row per reported merchant.
    usual = F.broadcast(exact_medians(clean, ["merchant"], "spend_minor").join(totals, "merchant"))
    beyond = clean.join(usual, "merchant").filter(F.col("spend_minor") * 2 > F.col("twice_median") * factor)
    return beyond.select(
        "id",
        "merchant",
        "user_id",
        "spend_amount",
        to_major_units("twice_median", 2 * config.minor_units).alias("median_spend"),
        (F.col("spend_amount") / to_major_units("total", config.minor_units)).alias("share_of_total"),
    )


def export_feed_alerts(source: Source, config: ReportConfig) -> DataFrame:
    """Exported rows per merchant and day, with days on which exports stopped, collapsed or jumped.

    Covers every day from the merchant's first export to the day before
    ``as_of``, those without rows included. ``expected`` is the median of the
    same weekday in the eight weeks before; less than half of it is ``low``,
    more than twice ``high``. Exports of one id count once a day.
    """
    exports = source.table("export_transactions").filter(
        F.col("provider_slug").isin(list(config.slugs)) & created_before("created_at", config.as_of)
    )
    merchant = merchant_name("provider_slug", config).alias("merchant")
    counts = exports.groupBy(day_of("created_at").alias("export_day"), merchant).agg(F.count_distinct("id").alias("row_count"))
    last_day = F.date_sub(F.lit(config.as_of), 1)
    days = counts.groupBy("merchant").agg(F.explode(F.sequence(F.min("export_day"), last_day)).alias("export_day"))
    calendar = days.join(counts, ["export_day", "merchant"], "left").fillna(0, ["row_count"])
    weeks = Window.partitionBy("merchant", F.dayofweek("export_day")).orderBy("export_day").rowsBetween(-WEEKS_BEFORE, -1)
    before = calendar.withColumn("before", F.array_sort(F.collect_list("row_count").over(weeks)))
    middle = F.expr("(before[(size(before) - 1) div 2] + before[size(before) div 2]) / 2")
    expected = before.withColumn("expected", F.when(F.size("before") >= LEAST_WEEKS, middle))
    alert = (
        F.when(F.col("row_count") < F.col("expected") / 2, "low")
        .when(F.col("row_count") > F.col("expected") * 2, "high")
        .when(F.col("expected").isNotNull(), "none")
    )
    return expected.select("export_day", "merchant", "row_count", "expected", alert.alias("alert")).orderBy("merchant", "export_day")
