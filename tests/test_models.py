"""The forecast matches a direct re-computation of its model and beats a flat guess on
held-out weeks; the lapse model ranks held-out users better than chance."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardpulse import reports
from cardpulse.config import DEFAULT_CONFIG
from cardpulse.plans import forecast, lapse
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def clean(spark):
    return reports.clean_transactions(spark, data_folder("sf0.1")).cache()


def _daily(clean, start, end):
    rows = (
        clean.filter(F.col("transaction_date").isNotNull())
        .groupBy("merchant", F.to_date("transaction_date").alias("day"))
        .agg(F.count("transaction_id").alias("n"))
        .filter(F.col("day").between(F.lit(start), F.lit(end)))
        .collect()
    )
    return {(r.merchant, r.day): r.n for r in rows}


def test_forecast_matches_direct_computation(spark, clean):
    config = DEFAULT_CONFIG.with_as_of(dt.date(2023, 4, 1))
    got = {(r.merchant, r.forecast_day): r.expected_count for r in forecast.merchant_volume_forecast(clean, config).collect()}
    counts = _daily(clean, config.fallback_start, config.as_of - dt.timedelta(days=1))
    merchants = {m for (m, _) in got}
    assert merchants == {m for (m, _) in counts}
    for merchant in merchants:
        first = min(day for (m, day) in counts if m == merchant)
        days = [first + dt.timedelta(days=i) for i in range((config.as_of - first).days)]
        y = np.array([counts.get((merchant, d), 0) for d in days], dtype=float)
        x = np.array([(d - config.as_of).days for d in days], dtype=float)
        w = 0.5 ** (-(x + 1) / forecast.HALF_LIFE_DAYS)
        w *= w.sum() / (w**2).sum()
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(w))
        centre, mean = np.average(x, weights=w), np.average(y, weights=w)
        error = (w * (y - intercept - slope * x) ** 2).sum() / (w.sum() - 2)
        if abs(slope) < 2 * np.sqrt(error / (w * (x - centre) ** 2).sum()):
            slope = 0.0
        slope *= forecast.TREND_KEPT
        groups = [np.array([d.weekday() == wd for d in days]) for wd in range(7)]
        means = np.array([np.average(y[g], weights=w[g]) for g in groups])
        spreads = [np.average((y[g] - m) ** 2, weights=w[g]) for g, m in zip(groups, means)]
        noise = np.mean(spreads) / np.mean([w[g].sum() for g in groups])
        weight = max(means.var() - noise, 0.0) / means.var()
        for h in range(1, forecast.HORIZON_DAYS + 1):
            day = config.as_of + dt.timedelta(days=h)
            factor = 1 + weight * (means[day.weekday()] / mean - 1)
            expected = max(0.0, (mean + slope * (h - centre)) * factor)
            assert got[(merchant, day)] == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_forecast_beats_flat_guess_on_held_out_weeks(spark, clean):
    model_error = flat_error = 0.0
    for as_of in (dt.date(2022, 7, 1), dt.date(2022, 12, 1), dt.date(2023, 4, 1)):
        config = DEFAULT_CONFIG.with_as_of(as_of)
        horizon_end = as_of + dt.timedelta(days=forecast.HORIZON_DAYS)
        actual = _daily(clean, as_of + dt.timedelta(days=1), horizon_end)
        history = _daily(clean, as_of - dt.timedelta(days=28), as_of - dt.timedelta(days=1))
        for r in forecast.merchant_volume_forecast(clean, config).collect():
            truth = actual.get((r.merchant, r.forecast_day), 0)
            flat = sum(v for (m, _), v in history.items() if m == r.merchant) / 28
            model_error += abs(r.expected_count - truth)
            flat_error += abs(flat - truth)
    assert model_error < flat_error


def test_lapse_model_ranks_held_out_users(spark, clean):
    cutoff = dt.date(2023, 3, 1)
    model = lapse.train(clean, cutoff - dt.timedelta(days=lapse.WINDOW_DAYS))
    held_out = model.transform(lapse.training_set(clean, cutoff))
    auc = BinaryClassificationEvaluator(labelCol="lapsed", rawPredictionCol="rawPrediction").evaluate(held_out)
    # Better than chance by several standard errors (thousands of held-out users).
    assert auc > 0.53


def test_lapse_scores_every_active_user(spark, clean):
    scores = reports.user_lapse_risk(spark, data_folder("sf0.01"))
    rows = scores.collect()
    assert rows and all(0.0 <= r.lapse_probability <= 1.0 for r in rows)
    assert len({r.user_id for r in rows}) == len(rows)
