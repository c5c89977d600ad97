"""Hand-worked expected rows for a tiny platform.

All names, emails and amounts are made up for the test. ``as_of`` is
2022-06-15; "default" is 03-17 to 06-15 with both named channels and
"open" is no bounds with an empty channel list.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cardpulse.config import Merchant, ReportConfig, resolve_range
from cardpulse.plans import archive, datasets
from cardpulse.plans import transaction_reports as tx
from cardpulse.plans import user_reports as ur
from cardpulse.schemas import schema
from cardpulse.sources.tables import DataFrameSource
from tests.helpers import assert_same_rows

CONFIG = ReportConfig(
    as_of=dt.date(2022, 6, 15),
    partner_channel="Partner",
    direct_channel="Direct",
    tester_patterns=("%@corp%", "%@testcorp%", "%@e2e.corp.example%"),
    merchants=(
        Merchant("Alpha", "alpha-card"),
        Merchant("Beta", "beta-card"),
        Merchant("Gamma", "gamma-card"),
        Merchant("Delta", "delta-card"),
    ),
)


def ts(month, day, hour=0, minute=0):
    return dt.datetime(2022, month, day, hour, minute)


def d(month, day):
    return dt.date(2022, month, day)


DEFAULT = resolve_range(CONFIG)
OPEN = resolve_range(CONFIG, start=None, end=None, channels=[])


@pytest.fixture(scope="module")
def source(spark):
    users = [
        (1, None, "cd", "a@mail.example", ts(6, 1, 9)),
        (2, "X", "cp", None, ts(6, 1, 10)),
        (3, "X", "cp", "c@mail.example", ts(6, 1, 11)),
        (4, "X", "cp", "d@mail.example", ts(6, 2, 9)),
        (5, "Y", "cp", "e@CORP.example", ts(6, 2, 10)),
        (6, None, "cd", "f@corp.example", ts(6, 1, 9)),
        (7, "Z", "co", "g@mail.example", ts(6, 1, 9)),
        (8, None, "cd", "h@mail.example", ts(6, 15)),
        (9, "W", "cx", "i@mail.example", ts(6, 1, 9)),
    ]
    client_apps = [("cd", "Direct"), ("cp", "Partner"), ("co", "Other")]
    consents = [(1, 2, ts(6, 1)), (2, 3, ts(6, 1)), (3, 4, ts(6, 2))]
    issuers = [(1, "Red"), (2, "Blue")]
    card = ts(6, 1, 12)
    payment_cards = [
        (10, "fa", 1, 1, 2023, 1, card),
        (11, "fa", 1, 1, 2023, 1, card),
        (12, "fb", 2, 1, 2022, 6, card),
        (13, "fc", 2, 1, 2022, 7, card),
        (14, "fd", 2, 1, 2023, 1, card),
        (15, "fe", 2, 1, 2023, 1, card),
        (16, "ff", 1, 0, 2023, 1, card),
        (17, "fg", 9, 1, 2023, 1, card),
    ]
    payment_holders = {10: [1, 2], 11: [1], 12: [1], 14: [6], 15: [6, 1], 16: [1], 17: [1]}
    payment_wallets = [
        (i, card_id, user) for i, (card_id, user) in enumerate(
            (c, u) for c, us in payment_holders.items() for u in us
        )
    ]
    schemes = [(1, "Alpha", "alpha-card"), (2, "Beta", "beta-card"), (3, "Omega", "omega-card")]
    loyalty_cards = [(20, 1, 1, card), (21, 1, 1, card), (22, 2, 0, card), (23, 2, 1, card),
                     (24, 3, 1, card), (25, 2, 1, card), (26, 2, 1, card)]
    links = {20: [True, True, False], 21: [True], 22: [True], 24: [True], 25: [True], 26: [True]}
    card_links = [(i, 0, c, flag) for i, (c, flag) in enumerate((c, f) for c, fs in links.items() for f in fs)]
    loyalty_holders = {20: [1], 22: [2], 23: [2], 24: [1], 25: [6], 26: [7]}
    loyalty_wallets = [
        (i, c, u) for i, (c, u) in enumerate((c, u) for c, us in loyalty_holders.items() for u in us)
    ]

    def txn(id_, tid, feed, when, slug, amount, user, status="EXPORTED"):
        return (id_, tid, feed, when, when, slug, amount, f"L{id_}", user, status)

    archive = [
        (101, "t1", "SETTLED", ts(5, 31, 12), ts(5, 30, 23), "alpha-card", 1000, "L1", 1, "EXPORTED"),
        (102, "t1", "SETTLED", ts(5, 31, 12), ts(5, 31, 6), "alpha-card", 1000, "L1", 1, "EXPORTED"),
    ]
    exports = [
        txn(1, "t1", "SETTLED", ts(5, 31, 12), "alpha-card", 1000, 1),
        txn(1, "t1", "SETTLED", ts(5, 31, 12), "alpha-card", 1000, 1),
        txn(2, "t1", None, ts(5, 31, 13), "alpha-card", 250, 1),
        txn(3, None, "SETTLED", ts(6, 1, 9), "alpha-card", 150, None),
        txn(4, "t4", "AUTH", ts(6, 1, 9), "alpha-card", 900, 1),
        txn(5, "t5", "SETTLED", ts(6, 1, 9), "alpha-card", -500, 1),
        txn(6, "t6", "SETTLED", ts(6, 1, 9), "alpha-card", 900, 1, "PENDING"),
        txn(7, "t7", "SETTLED", ts(6, 1, 9), "alpha-card", 900, 6),
        txn(8, "t8", "SETTLED", ts(6, 15), "beta-card", 100000, 2),
        txn(9, "t9", "SETTLED", ts(6, 15, 0, 1), "beta-card", 23456, 99),
        txn(10, "t10", "SETTLED", ts(6, 1, 9), "omega-card", 900, 1),
    ]
    # loyalty ids in the worked example are "L" + id, except that row 2 gives
    # user 1 a second loyalty id at the same merchant.
    rows = {
        "users": users,
        "client_apps": client_apps,
        "consents": consents,
        "issuers": issuers,
        "payment_cards": payment_cards,
        "payment_wallets": payment_wallets,
        "schemes": schemes,
        "loyalty_cards": loyalty_cards,
        "card_links": card_links,
        "loyalty_wallets": loyalty_wallets,
        "export_transactions": exports,
        "export_archive": archive,
    }
    return DataFrameSource({name: spark.createDataFrame(data, schema(name)) for name, data in rows.items()})


def test_user_summary(source):
    got = datasets.user_summary(source, CONFIG).collect()
    assert_same_rows(
        got,
        [
            (d(6, 1), "Direct", True, 1),
            (d(6, 1), "Partner", True, 1),
            (d(6, 2), "Partner", True, 1),
            (d(6, 2), "Partner", False, 1),
            (d(6, 1), "Other", False, 0),
            (d(6, 1), None, None, 0),
        ],
    )


def test_user_reports(source):
    summary = datasets.user_summary(source, CONFIG)
    assert_same_rows(ur.consented_users_by_channel(summary).collect(), [("Direct", 1), ("Partner", 2)])
    assert_same_rows(
        ur.users_by_day(summary, DEFAULT).collect(),
        [("Direct", d(6, 1), 1), ("Partner", d(6, 1), 1), ("Partner", d(6, 2), 2)],
    )
    assert_same_rows(
        ur.users_by_day(summary, OPEN).collect(),
        [("Direct", d(6, 1), 1), ("Partner", d(6, 1), 1), ("Partner", d(6, 2), 2), ("Other", d(6, 1), 0)],
    )


def test_payment_cards(source):
    summary = datasets.payment_card_summary(source, CONFIG)
    assert_same_rows(
        summary.collect(),
        [
            (d(6, 1), "Red", "Direct", 1),
            (d(6, 1), "Red", "Partner", 1),
            (d(6, 1), "Blue", "Direct", 1),
            (d(6, 1), "Blue", None, 1),
            (d(6, 1), None, "Direct", 1),
        ],
    )
    assert_same_rows(ur.payment_card_share(summary, DEFAULT).collect(), [("Blue", 1, 1 / 3), ("Red", 2, 2 / 3)])
    assert_same_rows(ur.payment_card_share(summary, OPEN).collect(), [("Blue", 2, 0.5), ("Red", 2, 0.5)])


def test_loyalty_cards(source):
    summary = datasets.loyalty_card_summary(source, CONFIG)
    assert_same_rows(
        summary.collect(),
        [
            (d(6, 1), "Alpha", True, True, "Direct", 1),
            (d(6, 1), "Alpha", False, True, "Direct", 1),
            (d(6, 1), "Alpha", True, True, None, 1),
            (d(6, 1), "Beta", True, False, "Partner", 1),
            (d(6, 1), "Beta", None, True, "Partner", 1),
            (d(6, 1), "Beta", True, True, None, 1),
        ],
    )
    assert_same_rows(ur.active_linked_cards_by_merchant(summary).collect(), [("Alpha", 2), ("Beta", 1)])
    assert_same_rows(ur.loyalty_cards_by_day(summary, DEFAULT).collect(), [(d(6, 1), "Alpha", 2), (d(6, 1), "Beta", 2)])
    assert_same_rows(ur.loyalty_cards_by_day(summary, OPEN).collect(), [(d(6, 1), "Alpha", 3), (d(6, 1), "Beta", 3)])
    assert_same_rows(ur.loyalty_card_share(summary, DEFAULT).collect(), [("Alpha", 1, 1.0)])
    assert_same_rows(ur.loyalty_card_share(summary, OPEN).collect(), [("Alpha", 2, 2 / 3), ("Beta", 1, 1 / 3)])


def test_clean_transactions_and_reports(source):
    clean = datasets.clean_transactions(source, CONFIG)
    assert sorted(r.id for r in clean.collect()) == [1, 2, 3, 8, 9]
    assert_same_rows(
        tx.total_spend_by_merchant(clean, CONFIG).collect(),
        [("Alpha", 14.0, "£14.00"), ("Beta", 1234.56, "£1,234.56")],
    )
    assert_same_rows(
        tx.average_spend_by_merchant(clean, CONFIG).collect(),
        [("Alpha", 14 / 3, "£4.67"), ("Beta", 617.28, "£617.28")],
    )
    assert_same_rows(
        tx.transactions_by_day(clean, DEFAULT).collect(),
        [(d(5, 31), "Alpha", 2), (d(6, 1), "Alpha", 0), (d(6, 15), "Beta", 1)],
    )
    assert_same_rows(
        tx.transactions_by_day(clean, OPEN).collect(),
        [(d(5, 31), "Alpha", 2), (d(6, 1), "Alpha", 0), (d(6, 15), "Beta", 2)],
    )
    assert_same_rows(
        tx.active_users_by_month(clean, DEFAULT).collect(),
        [(d(5, 1), "Alpha", 1), (d(6, 1), "Alpha", 0), (d(6, 1), "Beta", 1)],
    )
    assert_same_rows(
        tx.active_users_by_month(clean, OPEN).collect(),
        [(d(5, 1), "Alpha", 1), (d(6, 1), "Alpha", 0), (d(6, 1), "Beta", 2)],
    )


def test_archive_stitching(source):
    cutover = archive.archive_cutover_day(source.table("export_transactions"), CONFIG).collect()
    assert cutover == [(d(5, 31),)]
    stitched = archive.transactions_with_archive(source, CONFIG)
    # Archive row 101 was created before the cut-over day; 102 on that day, so it is lost.
    assert sorted(r.id for r in stitched.collect()) == [1, 2, 3, 8, 9, 101]
