"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from cardpulse import reports
from cardpulse.config import DEFAULT_CONFIG
from cardpulse.plans.statements import report_sql
from tests.conftest import data_folder
from tests.helpers import duck_over


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_folder(request.param)


def _within(estimate, exact, tolerance=0.05):
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) / exact <= tolerance


def test_monthly_and_daily_distinct_users(spark, folder):
    duck = duck_over(folder)
    clean = report_sql("clean_transactions")
    exact_month = {
        (m, merchant): n
        for m, merchant, n in duck.execute(
            f"""SELECT CAST(date_trunc('month', transaction_date) AS DATE), merchant, COUNT(DISTINCT user_id)
                FROM ({clean})
                WHERE transaction_date BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2200-01-01 00:00:00'
                GROUP BY 1, 2"""
        ).fetchall()
    }
    monthly = reports.approx_active_users_by_month(spark, folder).collect()
    assert {(r.transaction_month, r.merchant) for r in monthly} == set(exact_month)
    for r in monthly:
        assert _within(r.user_count, exact_month[(r.transaction_month, r.merchant)])
    exact_daily = {
        (day, merchant): n
        for day, merchant, n in duck.execute(
            f"""SELECT CAST(transaction_date AS DATE), merchant, COUNT(DISTINCT user_id)
                FROM ({clean}) WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    }
    daily = reports.approx_daily_active_users(spark, folder).collect()
    assert {(r.transaction_day, r.merchant) for r in daily} == set(exact_daily)
    for r in daily:
        assert _within(r.user_count, exact_daily[(r.transaction_day, r.merchant)])


def test_distinct_fingerprints_by_issuer(spark, folder):
    duck = duck_over(folder)
    exact = dict(
        duck.execute(
            f"""SELECT i.name, COUNT(DISTINCT c.fingerprint) FROM payment_cards c
                LEFT JOIN issuers i ON i.id = c.payment_card_id
                WHERE c.status = 1 AND make_date(c.expiry_year, c.expiry_month, 1) > DATE '{DEFAULT_CONFIG.as_of}'
                GROUP BY 1"""
        ).fetchall()
    )
    got = reports.approx_distinct_fingerprints_by_issuer(spark, folder).collect()
    assert {r.issuer for r in got} == set(exact)
    for r in got:
        assert _within(r.card_count, exact[r.issuer])


def test_spend_quantiles_rank_condition(spark, folder):
    spends = {}
    for r in reports.clean_transactions(spark, folder).select("merchant", "spend_amount").collect():
        spends.setdefault(r.merchant, []).append(r.spend_amount)
    got = reports.approx_spend_quantiles_by_merchant(spark, folder).collect()
    assert {r.merchant for r in got} == set(spends)
    for r in got:
        values = sorted(spends[r.merchant])
        n = len(values)
        assert r.p50_spend <= r.p90_spend
        for q, v in ((0.5, r.p50_spend), (0.9, r.p90_spend)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, "quantile must be a value that occurs"
            assert any(abs(p / n - q) <= 0.01 for p in positions)
