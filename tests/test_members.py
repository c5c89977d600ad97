"""Hand-worked rows for the reports on take-up, recovery, alerts and erasure.

All people, cards and amounts are made up for the test. ``as_of`` is 2022-06-15.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from cardpulse.config import Merchant, ReportConfig
from cardpulse.operators import medians
from cardpulse.plans import alerts, datasets, erasure, members
from cardpulse.schemas import schema
from cardpulse.sources.snapshots import SnapshotStore
from cardpulse.sources.tables import DataFrameSource
from tests.helpers import assert_same_rows

CONFIG = ReportConfig(
    as_of=dt.date(2022, 6, 15),
    partner_channel="Partner",
    direct_channel="Direct",
    tester_patterns=("%@corp%",),
    merchants=(Merchant("Alpha", "alpha-card"), Merchant("Beta", "beta-card")),
)
DAY = dt.datetime(2022, 6, 1, 9)
LATE = dt.datetime(2022, 6, 15)


def sale(number, user, pence, slug="alpha-card", loyalty="L1", created=DAY, status="EXPORTED", feed="SETTLED"):
    return (number, f"t{number}", feed, DAY, created, slug, pence, loyalty, user, status)


TABLES = {
    "client_apps": [("cp", "Partner"), ("cd", "Direct"), ("co", "Other")],
    "schemes": [(1, "Alpha", "alpha-card"), (2, "Beta", "beta-card"), (3, "Gamma", "gamma-card")],
    # 1-4 count; 5 is a tester, 6 joined on as_of, 7 uses another app.
    "users": [
        (1, None, "cd", "a@mail.example", DAY),
        (2, "X", "cp", None, DAY),
        (3, "Y", "cp", "c@mail.example", DAY),
        (4, None, "cd", "d@mail.example", dt.datetime(2022, 5, 31, 23)),
        (5, None, "cd", "e@corp.example", DAY),
        (6, None, "cd", "f@mail.example", LATE),
        (7, None, "co", "g@mail.example", DAY),
    ],
    "consents": [(1, 2, DAY), (2, 2, DAY), (3, 99, DAY)],
    # Card 2 is pending, card 3 expired, card 5 held by nobody.
    "payment_cards": [
        (1, "f1", 1, 1, 2022, 8, DAY),
        (2, "f2", 1, 0, 2030, 1, DAY),
        (3, "f3", 1, 1, 2022, 6, DAY),
        (4, "f4", 1, 1, 2023, 2, DAY),
        (5, "f5", None, 1, 2024, 1, DAY),
    ],
    "payment_wallets": [(1, 1, 1), (2, 1, 1), (3, 2, 2), (4, 3, 4), (5, 4, 5), (6, 1, 5)],
    # Card 13 is pending, card 14 of another merchant.
    "loyalty_cards": [(11, 1, 1, DAY), (12, 1, 1, DAY), (13, 1, 2, DAY), (14, 3, 1, DAY), (15, 2, 1, DAY), (16, 1, 1, DAY)],
    "loyalty_wallets": [(1, 11, 1), (2, 11, 2), (3, 12, 3), (4, 12, 3), (5, 13, 4), (6, 14, 4), (7, 15, 5), (8, 12, 98)],
    # Card 11 works until 2023-02, card 12 has no active link, card 15 is a tester's, card 16 in no wallet.
    "card_links": [
        (1, 1, 11, True),
        (2, 4, 11, True),
        (3, 4, 11, True),
        (4, 1, 12, False),
        (5, 1, 15, True),
        (6, 1, 16, True),
        (7, 3, 16, True),
    ],
    "export_transactions": [
        sale(1, 1, 100),
        sale(1, 1, 100),
        sale(2, 1, 300),
        sale(3, 2, 1000, loyalty="L2"),
        sale(4, 3, 50, loyalty="L3"),
        sale(5, None, 70, loyalty="L1"),
        sale(6, 77, 70, loyalty="L2"),
        sale(7, None, 70, loyalty="L5"),
        sale(8, None, 70, loyalty=None),
        sale(9, None, 70, loyalty="L6"),
        sale(10, 5, 10, loyalty="L5", status="PENDING"),
        sale(11, 4, 10, slug="beta-card", loyalty="L6"),
        sale(12, 4, 900, feed="AUTH", loyalty="L9"),
    ],
    "export_archive": [sale(50, 3, 20, loyalty="L2", status=None), sale(51, 4, 500, loyalty="L9")],
}


@pytest.fixture(scope="module")
def source(spark):
    return DataFrameSource({name: spark.createDataFrame(rows, schema(name)) for name, rows in TABLES.items()}, "made-up")


def test_onboarding_funnel(source):
    june, may = dt.date(2022, 6, 1), dt.date(2022, 5, 1)
    expected = [(may, "Direct", 1, 1, 1, 0, 0), (june, "Direct", 1, 1, 1, 1, 1), (june, "Partner", 2, 1, 0, 0, 0)]
    assert_same_rows(members.onboarding_funnel(source, CONFIG).collect(), expected)


def test_links_lost_to_expiry(source):
    expected = [(dt.date(2023, 2, 1), "Alpha", 1, 2), (dt.date(2022, 8, 1), "Alpha", 1, 0)]
    assert_same_rows(members.links_lost_to_expiry(source, CONFIG).collect(), expected)


def test_linked_member_spend(source):
    """Users 1 (4.00) and 2 (10.00) hold the linked card, user 3 (0.50) the other one."""
    expected = [("Alpha", True, 2, 2, 14.0, 7.0), ("Alpha", False, 1, 1, 0.5, 0.5)]
    assert_same_rows(members.linked_member_spend(source, CONFIG).collect(), expected)


def test_transaction_user_recovery(source):
    expected = [
        (5, "Alpha", "L1", "recovered", 1, False),
        (6, "Alpha", "L2", "ambiguous", None, None),
        (7, "Alpha", "L5", "recovered", 5, True),
        (8, "Alpha", None, "unknown", None, None),
        (9, "Alpha", "L6", "unknown", None, None),
    ]
    assert_same_rows(members.transaction_user_recovery(source, CONFIG).collect(), expected)


def test_implausible_spend(source):
    """Nine clean rows at Alpha, in pence: 50, five of 70, 100, 300 and 1000. A row at the limit itself is left out."""
    clean = datasets.clean_transactions(source, CONFIG)
    got = alerts.implausible_spend(clean, CONFIG, factor=4).collect()
    total = sum(row.spend_minor for row in clean.filter("merchant = 'Alpha'").collect())
    assert_same_rows(got, [(2, "Alpha", 1, 3.0, 0.7, 300 / total), (3, "Alpha", 2, 10.0, 0.7, 1000 / total)])
    at_the_limit = clean.filter("id IN (1, 2)")
    assert alerts.implausible_spend(at_the_limit.union(at_the_limit.filter("id = 1")), CONFIG, factor=3).count() == 0


def test_export_feed_alerts(spark, source):
    """Ten rows every Wednesday for five weeks, then 4, 21 and none."""
    first = dt.datetime(2022, 4, 20, 8)
    rows = []
    for week, count in enumerate([10, 10, 10, 10, 10, 4, 21]):
        rows += [sale(1000 * week + i, 1, 5, created=first + dt.timedelta(weeks=week)) for i in range(count)]
    exports = spark.createDataFrame(rows + rows[:5], schema("export_transactions"))
    config = CONFIG.with_as_of(dt.date(2022, 6, 9))
    got = alerts.export_feed_alerts(DataFrameSource({"export_transactions": exports}), config).collect()
    assert len(got) == 50 and {row.merchant for row in got} == {"Alpha"}
    wednesdays = [(row.row_count, row.expected, row.alert) for row in got if row.export_day.weekday() == 2]
    unknown, usual = (10, None, None), (10, 10.0, "none")
    assert wednesdays == [unknown, unknown, unknown, unknown, usual, (4, 10.0, "low"), (21, 10.0, "high"), (0, 10.0, "low")]
    assert [row.alert for row in got if row.export_day == dt.date(2022, 6, 7)] == ["none"]


@pytest.mark.parametrize("bits", [2, 20])
def test_exact_medians(spark, monkeypatch, bits):
    """Odd and even groups, negative and repeated values, nulls, and middles in two ranges."""
    monkeypatch.setattr(medians, "RANGE_BITS", bits)
    rng = random.Random(bits)
    groups = {key: [rng.randint(-40, 40) for _ in range(rng.randint(1, 30))] for key in range(40)}
    groups[None] = [7, 9000]
    rows = [(key, value) for key, own in groups.items() for value in own] + [(1, None), (99, None)]
    got = medians.exact_medians(spark.createDataFrame(rows, "key int, value long"), ["key"], "value")
    assert {row.key: row.twice_median / 2 for row in got.collect()} == {k: statistics.median(v) for k, v in groups.items()}


def test_erasure(spark, source, scratch, monkeypatch):
    """Users 5 and 1 go, with payment cards 1 and 4 and loyalty card 15 and their links; card 11 stays with user 2."""
    store = SnapshotStore(spark, scratch)
    first = erasure.store_tables(source, store)
    ids = spark.createDataFrame([(5,), (1,), (5,), (None,), (1234,)], "user_id long")

    # A run that stops midway leaves the earlier version in use.
    write = SnapshotStore._publish
    monkeypatch.setattr(SnapshotStore, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_users(source.source_id, ids, store)
    monkeypatch.setattr(SnapshotStore, "_publish", write)
    assert store.latest(erasure.DATASET, source.source_id, None).path == first.path
    assert store.read(first, "users").count() == 7

    removed = {
        "users": 2, "consents": 0, "payment_wallets": 4, "loyalty_wallets": 2, "export_transactions": 4,
        "export_archive": 0, "payment_cards": 2, "loyalty_cards": 1, "card_links": 6,
    }
    got = erasure.erase_users(source.source_id, ids, store).collect()
    assert_same_rows(got, [(name, n, len(TABLES[name]) - n) for name, n in removed.items()])
    latest = store.latest(erasure.DATASET, source.source_id, None)
    assert_same_rows(store.read(latest, "card_links").collect(), [(7, 3, 16, True)])
    assert_same_rows(store.read(latest, "loyalty_cards").select("id").collect(), [(11,), (12,), (13,), (14,), (16,)])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{first.path}/users")

    # Another run removes nothing, and leaves alone what it has not written itself.
    later = SnapshotStore(spark, scratch)
    assert erasure.erase_users(source.source_id, ids, later).agg(F.sum("removed_rows")).first()[0] == 0
    assert erasure.outdated_versions(source.source_id, later) and spark.read.parquet(f"{latest.path}/users").count() == 5
