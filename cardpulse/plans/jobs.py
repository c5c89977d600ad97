"""Whole jobs: build prepared datasets once, store them, serve reports from them.

The user page and the transaction page each have a refresh job, which
builds the page's datasets and publishes them as one snapshot, and a view
job, which serves the page's reports from the newest complete snapshot and
refreshes it first when it is missing or older than ``max_age``. Serving a
view reads only the snapshot's Parquet files, never the sources.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig, ReportRange
from cardpulse.functions import month_of
from cardpulse.plans import datasets
from cardpulse.plans import transaction_reports as tx
from cardpulse.plans import user_reports as ur
from cardpulse.sources.snapshots import Snapshot, SnapshotStore, utc_now
from cardpulse.sources.tables import Source

def stored_id(source: Source, config: ReportConfig) -> str:
    """Names stored results by the data they read and the rules they applied."""
    return f"{source.source_id}-{config.rules_id}"


USER_STATS = "user_stats"
TRANSACTION_STATS = "transaction_stats"
DEFAULT_MAX_AGE = dt.timedelta(seconds=60)
CLEAN_COLUMNS = [
    "id",
    "transaction_id",
    "transaction_date",
    "merchant",
    "spend_amount",
    "spend_minor",
    "loyalty_id",
    "user_id",
]


def build_user_stats(source: Source, config: ReportConfig, store: SnapshotStore) -> Snapshot:
    """Write the three user-page summaries and the active-linked slice as one snapshot.

    For a live database, point ``source`` at an account extract (see
    :func:`cardpulse.sources.extracts.extract_account_tables`) so that all
    summaries come from one database state.
    """
    parts = {
        "user_summary": datasets.user_summary(source, config),
        "payment_card_summary": datasets.payment_card_summary(source, config),
        "loyalty_card_summary": datasets.loyalty_card_summary(source, config),
        # Derived from the stored loyalty summary, so the two agree exactly.
        "active_linked_card_slice": lambda read: datasets.active_linked_card_slice(read("loyalty_card_summary")),
    }
    return store.write(USER_STATS, stored_id(source, config), config.as_of, parts)


def user_headlines(snapshot: Snapshot, store: SnapshotStore) -> DataFrame:
    """The user page's two headlines as (headline, name, value) rows."""
    users = ur.consented_users_by_channel(store.read(snapshot, "user_summary")).select(
        F.lit("consented_users").alias("headline"), F.col("channel").alias("name"), F.col("user_count").alias("value")
    )
    cards = ur.active_linked_cards_by_merchant(store.read(snapshot, "loyalty_card_summary")).select(
        F.lit("active_linked_cards").alias("headline"), F.col("merchant").alias("name"), F.col("card_count").alias("value")
    )
    return users.unionByName(cards)


def user_stats_refresh(source: Source, config: ReportConfig, store: SnapshotStore) -> DataFrame:
    """Build and store the user snapshot; return its headlines."""
    return user_headlines(build_user_stats(source, config, store), store)


def current_snapshot(
    store: SnapshotStore,
    dataset: str,
    source_id: str,
    as_of: dt.date,
    build,
    max_age: dt.timedelta = DEFAULT_MAX_AGE,
    now: dt.datetime | None = None,
) -> tuple[Snapshot, bool]:
    """The newest complete snapshot, rebuilt first when missing or stale."""
    latest = store.latest(dataset, source_id, as_of)
    if store.is_fresh(latest, max_age, now):
        return latest, False
    return build(), True


def user_stats_view(
    source: Source,
    config: ReportConfig,
    store: SnapshotStore,
    rng: ReportRange,
    max_age: dt.timedelta = DEFAULT_MAX_AGE,
) -> DataFrame:
    """The user page's four range reports in long form, served from the user snapshot."""
    snapshot, _ = current_snapshot(
        store, USER_STATS, stored_id(source, config), config.as_of, lambda: build_user_stats(source, config, store), max_age
    )
    users = store.read(snapshot, "user_summary")
    payment = store.read(snapshot, "payment_card_summary")
    loyalty = store.read(snapshot, "loyalty_card_summary")
    parts = [
        ur.loyalty_cards_by_day(loyalty, rng).select(
            F.lit("loyalty_cards_by_day").alias("report"),
            F.col("creation_date").alias("day"),
            F.col("merchant").alias("name"),
            F.col("card_count").alias("count"),
            F.lit(None).cast("double").alias("share"),
        ),
        ur.loyalty_card_share(loyalty, rng).select(
            F.lit("loyalty_card_share").alias("report"),
            F.lit(None).cast("date").alias("day"),
            F.col("merchant").alias("name"),
            F.col("card_count").alias("count"),
            "share",
        ),
        ur.users_by_day(users, rng).select(
            F.lit("users_by_day").alias("report"),
            F.col("creation_date").alias("day"),
            F.col("channel").alias("name"),
            F.col("user_count").alias("count"),
            F.lit(None).cast("double").alias("share"),
        ),
        ur.payment_card_share(payment, rng).select(
            F.lit("payment_card_share").alias("report"),
            F.lit(None).cast("date").alias("day"),
            F.col("issuer").alias("name"),
            F.col("card_count").alias("count"),
            "share",
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def build_transaction_stats(source: Source, config: ReportConfig, store: SnapshotStore) -> Snapshot:
    """Write clean transactions as a snapshot partitioned by transaction month."""
    clean = datasets.clean_transactions(source, config).withColumn(
        "transaction_month", month_of("transaction_date")
    )
    return store.write(
        TRANSACTION_STATS,
        stored_id(source, config),
        config.as_of,
        {"clean_transactions": clean},
        partition_by={"clean_transactions": ["transaction_month"]},
    )


def read_clean(snapshot: Snapshot, store: SnapshotStore, rng: ReportRange | None = None) -> DataFrame:
    """Clean transactions from a snapshot; a range prunes the month partitions it cannot touch."""
    df = store.read(snapshot, "clean_transactions")
    if rng is not None:
        first = rng.start.replace(day=1)
        df = df.filter(F.col("transaction_month").between(F.lit(first), F.lit(rng.end)))
    return df.select(*CLEAN_COLUMNS)


def transaction_stats_refresh(source: Source, config: ReportConfig, store: SnapshotStore) -> DataFrame:
    """Build and store the transaction snapshot; return spend headlines per merchant."""
    snapshot = build_transaction_stats(source, config, store)
    return tx.spend_headlines(read_clean(snapshot, store), config)


def transaction_stats_view(
    source: Source,
    config: ReportConfig,
    store: SnapshotStore,
    rng: ReportRange,
    max_age: dt.timedelta = DEFAULT_MAX_AGE,
) -> DataFrame:
    """Daily transaction counts and monthly active users in long form, from the snapshot."""
    snapshot, _ = current_snapshot(
        store,
        TRANSACTION_STATS,
        stored_id(source, config),
        config.as_of,
        lambda: build_transaction_stats(source, config, store),
        max_age,
    )
    clean = read_clean(snapshot, store, rng)
    daily = tx.transactions_by_day(clean, rng).select(
        F.lit("transactions_by_day").alias("report"),
        F.col("transaction_day").alias("period"),
        "merchant",
        F.col("transaction_count").alias("value"),
    )
    monthly = tx.active_users_by_month(clean, rng).select(
        F.lit("active_users_by_month").alias("report"),
        F.col("transaction_month").alias("period"),
        "merchant",
        F.col("user_count").alias("value"),
    )
    return daily.unionByName(monthly)


PREPARED = {
    "user_summary": datasets.user_summary,
    "payment_card_summary": datasets.payment_card_summary,
    "loyalty_card_summary": datasets.loyalty_card_summary,
    "clean_transactions": datasets.clean_transactions,
}


def snapshot_refresh_if_stale(
    source: Source,
    config: ReportConfig,
    store: SnapshotStore,
    max_age: dt.timedelta = DEFAULT_MAX_AGE,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild each prepared dataset whose snapshot is missing or older than ``max_age``.

    Returns one row per dataset: whether it was rebuilt and the rows of the
    snapshot served afterwards.
    """
    now = now or utc_now()
    results = []
    for name, build in PREPARED.items():
        latest = store.latest(name, stored_id(source, config), config.as_of)
        if store.is_fresh(latest, max_age, now):
            results.append((name, False, latest.row_counts[name]))
            continue
        snapshot = store.write(name, stored_id(source, config), config.as_of, {name: build(source, config)})
        results.append((name, True, snapshot.row_counts[name]))
    return store.spark.createDataFrame(results, "dataset STRING, rebuilt BOOLEAN, row_count BIGINT")
