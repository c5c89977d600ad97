"""Account groups agree with a union-find over the same ties, built in Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardpulse import reports
from cardpulse.operators.components import connected_components
from tests.conftest import data_folder


def union_find_groups(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in vertices:
        members.setdefault(find(v), []).append(v)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            for v in group:
                out[v] = (min(group), len(group))
    return out


def _ties(rows):
    """All pairs within each group of holders, fine for test-sized data."""
    by_key = {}
    for key, user in rows:
        by_key.setdefault(key, set()).add(user)
    pairs = []
    for users in by_key.values():
        users = sorted(users)
        pairs.extend((users[0], u) for u in users[1:])
    return pairs


def test_components_on_a_path_and_a_cycle(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    df = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_card_sharing_groups(spark, name):
    folder = data_folder(name)
    users = {r.id for r in spark.read.parquet(f"{folder}/users.parquet").select("id").collect()}
    cards = {r.id: r.fingerprint for r in spark.read.parquet(f"{folder}/payment_cards.parquet").collect()}
    loyalty = {r.id for r in spark.read.parquet(f"{folder}/loyalty_cards.parquet").select("id").collect()}
    ties = [
        (cards[r.payment_card_account_id], r.user_id)
        for r in spark.read.parquet(f"{folder}/payment_wallets.parquet").collect()
        if r.user_id in users and r.payment_card_account_id in cards
    ]
    loyalty_ties = [
        (("L", r.scheme_account_id), r.user_id)
        for r in spark.read.parquet(f"{folder}/loyalty_wallets.parquet").collect()
        if r.user_id in users and r.scheme_account_id in loyalty
    ]
    expected = union_find_groups(_ties(ties) + _ties(loyalty_ties), users)
    got = {r.user_id: (r.group_id, r.group_size) for r in reports.card_sharing_user_groups(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_identity_groups(spark, name):
    folder = data_folder(name)
    user_rows = spark.read.parquet(f"{folder}/users.parquet").collect()
    users = {r.id for r in user_rows}
    ties = [(r.external_id, r.id) for r in user_rows if r.external_id is not None]
    clean = reports.clean_transactions(spark, folder).filter(F.col("loyalty_id").isNotNull() & F.col("user_id").isNotNull())
    account_ties = [((r.merchant, r.loyalty_id), r.user_id) for r in clean.collect() if r.user_id in users]
    expected = union_find_groups(_ties(ties) + _ties(account_ties), users)
    got = {r.user_id: (r.group_id, r.group_size) for r in reports.identity_user_groups(spark, folder).collect()}
    assert got == expected
