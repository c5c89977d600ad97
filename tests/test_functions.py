"""Column helpers: money labels round like Python's format, dates and filters behave at their edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardpulse.functions import (
    between_midnights,
    is_tester,
    money_label,
    month_start,
    not_equal_null_safe,
)


def test_money_label_matches_python_on_half_penny_steps(spark):
    values = [k / 1000 for k in range(0, 2_000_000, 5)] + [1234.565, 2.675, 0.125, 1e9 + 0.005]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = {r.x: r.label for r in df.select("x", money_label("x").alias("label")).collect()}
    mismatches = [(v, got[v]) for v in values if got[v] != f"£{v:,.2f}"]
    assert mismatches == []


def test_end_bound_keeps_only_midnight(spark):
    rows = [(dt.datetime(2023, 6, 15, 0, 0),), (dt.datetime(2023, 6, 15, 0, 0, 0, 1),), (dt.datetime(2023, 6, 1),), (None,)]
    df = spark.createDataFrame(rows, "t TIMESTAMP_NTZ")
    kept = df.filter(between_midnights("t", dt.date(2023, 6, 1), dt.date(2023, 6, 15))).collect()
    assert sorted(r.t for r in kept) == [dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 15)]


def test_expiry_month_start_takes_the_year_literally(spark):
    df = spark.createDataFrame([(2023, 6), (25, 1), (None, 3)], "y INT, m INT")
    got = [r.d for r in df.select(month_start("y", "m").alias("d")).collect()]
    assert got == [dt.date(2023, 6, 1), dt.date(25, 1, 1), None]


def test_tester_match_is_case_sensitive_and_null_safe(spark):
    # Made-up email addresses for the test.
    emails = [" a@pocketline.example", "b@POCKETLINE.example", "c.pocketline@mail.example", None, "d@testpocketline.x"]
    df = spark.createDataFrame([(e,) for e in emails], "email STRING")
    flags = [r.t for r in df.select(is_tester("email", ["%@pocketline%", "%@testpocketline%"]).alias("t")).collect()]
    assert flags == [True, False, False, False, True]


def test_dropped_feed_keeps_null_and_other_case(spark):
    df = spark.createDataFrame([("AUTH",), ("auth",), (None,), ("SETTLED",)], "feed STRING")
    kept = [r.feed for r in df.filter(not_equal_null_safe("feed", "AUTH")).collect()]
    assert kept == ["auth", None, "SETTLED"]
    assert df.filter(F.col("feed") != "AUTH").count() == 2
