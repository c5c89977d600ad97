"""Forecast of daily clean transactions per merchant for the weeks after ``as_of``.

Model per merchant, fitted on all days from its first clean transaction to
the day before ``as_of`` (days without transactions count as zero). A day's
weight halves every ``HALF_LIFE_DAYS`` back in time:

* a straight-line trend of the daily count, by weighted least squares, halved,
  and kept only when it stands out from the noise;
* a day-of-week factor: the mean count on that weekday over the mean of all
  days, shrunk towards 1 when the weekdays differ no more than noise would;
* forecast(day) = max(0, trend(day) x factor(weekday)), with a band of
  1.96 residual standard deviations.

Every step is a grouped aggregation over one row per (merchant, day), so the
work per merchant is bounded by the calendar, not by transaction volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import day_of, midnight

HALF_LIFE_DAYS = 14
# Share of a trend that is carried on: growth slows more often than it lasts.
TREND_KEPT = 0.5
HORIZON_DAYS = 28


def daily_counts(clean: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Clean rows with a transaction id per merchant and day, zero-filled from the merchant's first day to ``end``."""
    counts = (
        clean.filter(
            (F.col("transaction_date") >= midnight(start)) & (F.col("transaction_date") < midnight(end + dt.timedelta(days=1)))
        )
        .groupBy("merchant", day_of("transaction_date").alias("day"))
        .agg(F.count("transaction_id").cast("double").alias("count"))
    )
    # One entry per calendar day, however many transactions a merchant has.
    calendar = counts.groupBy("merchant").agg(
        F.min("day").alias("first"), F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("known")
    )
    days = calendar.select("merchant", "known", F.explode(F.sequence("first", F.lit(end))).alias("day"))
    return days.select("merchant", "day", F.coalesce(F.col("known")[F.col("day")], F.lit(0.0)).alias("count"))


def weighted(history: DataFrame, end: dt.date, half_life: float) -> DataFrame:
    """Adds each day's ``weight``; a merchant's weights add up to the number of equal days they are worth."""
    raw = F.pow(F.lit(0.5), F.datediff(F.lit(end), "day") / half_life)
    merchant = Window.partitionBy("merchant")
    return history.withColumn("weight", raw).withColumn(
        "weight", F.col("weight") * F.sum("weight").over(merchant) / F.sum(F.col("weight") ** 2).over(merchant)
    )


def fit(history: DataFrame, origin: dt.date) -> tuple[DataFrame, DataFrame]:
    """Per-merchant trend (intercept, slope, residual sd) and weekday factors of weighted days.

    The trend is kept only when its slope is at least two standard errors
    from zero; otherwise the level is the plain mean. Weekday factors are
    shrunk towards 1 by how much of their spread exceeds what day-to-day
    noise alone would give (an empirical-Bayes weight).
    """
    x, y, w = F.datediff("day", F.lit(origin)).cast("double"), F.col("count"), F.col("weight")
    points = history.withColumn("x", x).withColumn("weekday", F.dayofweek("day"))
    sums = points.groupBy("merchant").agg(
        F.sum(w).alias("n"),
        F.sum(w * F.col("x")).alias("sx"),
        F.sum(w * y).alias("sy"),
        F.sum(w * F.col("x") * y).alias("sxy"),
        F.sum(w * F.col("x") * F.col("x")).alias("sxx"),
        F.sum(w * y * y).alias("syy"),
    )
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    syy_c = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    raw_slope = F.when(sxx_c > 0, sxy_c / sxx_c).otherwise(0.0)
    rss = F.greatest(syy_c - raw_slope * sxy_c, F.lit(0.0))
    slope_se = F.sqrt(rss / F.greatest(F.col("n") - 2, F.lit(1.0)) / F.when(sxx_c > 0, sxx_c))
    slope = F.when(F.abs(raw_slope) >= 2 * slope_se, TREND_KEPT * raw_slope).otherwise(0.0)
    trend = sums.select(
        "merchant",
        slope.alias("slope"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
        (F.col("sy") / F.col("n")).alias("mean"),
    )
    mean = F.sum(w * y) / F.sum(w)
    variance = F.greatest(F.sum(w * y * y) / F.sum(w) - mean * mean, F.lit(0.0))
    weekday = points.groupBy("merchant", "weekday").agg(
        mean.alias("weekday_mean"), variance.alias("weekday_var"), F.sum(w).alias("k")
    )
    spread = weekday.groupBy("merchant").agg(
        F.coalesce(F.var_pop("weekday_mean"), F.lit(0.0)).alias("between"),
        (F.avg("weekday_var") / F.avg("k")).alias("noise"),
    )
    signal = F.greatest(F.col("between") - F.col("noise"), F.lit(0.0))
    weight = F.when(F.col("between") > 0, signal / F.col("between")).otherwise(0.0)
    factors = (
        weekday.join(trend.select("merchant", "mean"), "merchant")
        .join(spread, "merchant")
        .select(
            "merchant",
            "weekday",
            F.when(F.col("mean") > 0, 1 + weight * (F.col("weekday_mean") / F.col("mean") - 1))
            .otherwise(1.0)
            .alias("factor"),
        )
    )
    fitted = (
        points.join(trend, "merchant")
        .join(factors, ["merchant", "weekday"])
        .withColumn("fit", (F.col("intercept") + F.col("slope") * F.col("x")) * F.col("factor"))
    )
    residual = fitted.groupBy("merchant").agg(
        F.sqrt(F.sum(w * (y - F.col("fit")) ** 2) / F.greatest(F.sum(w) - 2, F.lit(1.0))).alias("residual_sd")
    )
    return trend.join(residual, "merchant"), factors


def merchant_volume_forecast(
    clean: DataFrame, config: ReportConfig, half_life: float = HALF_LIFE_DAYS, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Expected clean transactions per merchant for each of the ``horizon_days`` after ``as_of``."""
    end = config.as_of - dt.timedelta(days=1)
    history = weighted(daily_counts(clean, config.fallback_start, end), end, half_life)
    trend, factors = fit(history, config.as_of)
    future = trend.select(
        "merchant",
        "intercept",
        "slope",
        "residual_sd",
        F.explode(
            F.sequence(F.lit(config.as_of + dt.timedelta(days=1)), F.lit(config.as_of + dt.timedelta(days=horizon_days)))
        ).alias("forecast_day"),
    ).withColumn("weekday", F.dayofweek("forecast_day"))
    x = F.datediff("forecast_day", F.lit(config.as_of)).cast("double")
    expected = F.greatest((F.col("intercept") + F.col("slope") * x) * F.col("factor"), F.lit(0.0))
    return (
        future.join(factors, ["merchant", "weekday"], "left")
        .withColumn("factor", F.coalesce("factor", F.lit(1.0)))
        .select(
            "merchant",
            "forecast_day",
            expected.alias("expected_count"),
            F.greatest(expected - 1.96 * F.col("residual_sd"), F.lit(0.0)).alias("lower_count"),
            (expected + 1.96 * F.col("residual_sd")).alias("upper_count"),
        )
        .orderBy("merchant", "forecast_day")
    )
