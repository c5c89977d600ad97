"""The four prepared datasets every report is built from.

* ``user_summary`` - distinct sign-up identities per day, channel and consent.
* ``payment_card_summary`` - distinct active, unexpired card fingerprints per
  day, issuer and holder channel.
* ``loyalty_card_summary`` - distinct loyalty cards of the reported merchants
  per day, link state, active flag and holder channel.
* ``clean_transactions`` - exported, positive, non-AUTH transactions of the
  reported merchants without test users.

The summaries are *daily distinct counts*; reports add them up over days and
channels, so an identity seen on two days, or a card held in two channels,
counts once per day or channel. That two-stage count is the platform's
definition and is kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import created_before, day_of
from cardpulse.operators import cards as card_ops
from cardpulse.operators import transactions as txn_ops
from cardpulse.operators.users import source_tester_ids, user_identities
from cardpulse.sources.tables import Source


def user_summary(source: Source, config: ReportConfig) -> DataFrame:
    """Daily count of distinct non-tester identities per channel and consent state.

    Users who joined on a day before ``as_of`` (NULL drops) and are not
    testers. One row per (creation_date, channel, consented) with a kept
    user, NULL keys included; ``user_count`` is 0 when every identity in the
    group is NULL (users of other apps, or of no known app).
    """
    users = source.table("users").filter(created_before("date_joined", config.as_of))
    people = user_identities(users, source.table("client_apps"), source.table("consents"), config)
    return (
        people.filter(~F.col("is_tester"))
        .groupBy(day_of("date_joined").alias("creation_date"), "channel", "consented")
        .agg(F.count_distinct("identity").alias("user_count"))
    )


def _qualifying_payment_cards(source: Source, config: ReportConfig) -> DataFrame:
    """Active, unexpired payment cards created before ``as_of``, with their issuer."""
    cards = card_ops.unexpired_cards(source.table("payment_cards"), config).filter(
        created_before("created", config.as_of)
    )
    issuers = source.table("issuers").select(F.col("id").alias("issuer_id"), F.col("name").alias("issuer"))
    return cards.join(issuers, cards["payment_card_id"] == issuers["issuer_id"], "left")


def _holders(source: Source, wallets: str, config: ReportConfig) -> DataFrame:
    return card_ops.holders(source.table(wallets), source.table("users"), source.table("client_apps"), config)


def payment_card_holders(source: Source, config: ReportConfig) -> DataFrame:
    """Qualifying payment cards with each non-tester holder and channel, one row per (card, holder).

    Status 1, expiry month starting after ``as_of``, created before
    ``as_of``. A card with no wallet row, or held by users unknown to the
    users table, has a NULL holder.
    """
    cards = _qualifying_payment_cards(source, config)
    rows = card_ops.with_holders(cards, _holders(source, "payment_wallets", config), config)
    return rows.select(
        F.col("id").alias("card_id"),
        "fingerprint",
        "issuer",
        day_of("created").alias("creation_date"),
        "holder_user_id",
        "channel",
    ).distinct()


def payment_card_summary(source: Source, config: ReportConfig) -> DataFrame:
    """Daily count of distinct card fingerprints per issuer and holder channel."""
    channels = card_ops.channels_by_card(_holders(source, "payment_wallets", config), config)
    return (
        card_ops.with_channels(_qualifying_payment_cards(source, config), channels)
        .groupBy(day_of("created").alias("creation_date"), "issuer", "channel")
        .agg(F.count_distinct("fingerprint").alias("card_count"))
    )


def _reported_loyalty_cards(source: Source, config: ReportConfig) -> DataFrame:
    schemes = (
        source.table("schemes")
        .filter(F.col("company").isin(list(config.companies)))
        .select(F.col("id").alias("scheme_key"), F.col("company").alias("merchant"))
    )
    cards = source.table("loyalty_cards").filter(created_before("created", config.as_of))
    return cards.join(schemes, cards["scheme_id"] == schemes["scheme_key"], "inner").drop("scheme_key")


def loyalty_card_holders(source: Source, config: ReportConfig) -> DataFrame:
    """Loyalty cards of the reported merchants with each non-tester holder and channel."""
    cards = _reported_loyalty_cards(source, config)
    rows = card_ops.with_holders(cards, _holders(source, "loyalty_wallets", config), config)
    return rows.select(
        F.col("id").alias("card_id"),
        "merchant",
        day_of("created").alias("creation_date"),
        (F.col("status") == F.lit(config.active_card_status)).alias("active"),
        "holder_user_id",
        "channel",
    ).distinct()


def loyalty_card_summary(source: Source, config: ReportConfig) -> DataFrame:
    """Daily count of distinct loyalty cards per merchant, link state, active flag and channel.

    A card with both true and false links counts under both; a card with no
    link row has ``linked`` NULL. Inactive cards stay, flagged ``active``
    false (NULL for a NULL status).
    """
    cards = _reported_loyalty_cards(source, config)
    states = card_ops.link_states(source.table("card_links"))
    cards = card_ops.with_link_states(cards, states)
    channels = card_ops.channels_by_card(_holders(source, "loyalty_wallets", config), config)
    rows = card_ops.with_channels(cards, channels)
    return rows.groupBy(
        day_of("created").alias("creation_date"),
        "merchant",
        "linked",
        (F.col("status") == F.lit(config.active_card_status)).alias("active"),
        "channel",
    ).agg(F.count_distinct("id").alias("card_count"))


def active_linked_card_slice(loyalty_summary: DataFrame) -> DataFrame:
    """Rows of the loyalty summary with an active link on an active card, by merchant."""
    return loyalty_summary.filter(F.col("linked") & F.col("active")).orderBy("merchant", "creation_date", "channel")


def clean_transactions_from(exports: DataFrame, testers: DataFrame, config: ReportConfig) -> DataFrame:
    """Clean transactions from an export table and the tester ids.

    Filter (merchant slug, exported status, positive spend), merge exact
    copies on the nine identity columns, drop AUTH feeds (NULL stays), drop
    rows of tester users (NULL or unknown users stay), relabel slugs to
    company names and convert pence to pounds.
    """
    merged = txn_ops.merge_copies(txn_ops.qualifying_exports(exports, config))
    kept = txn_ops.without_testers(txn_ops.drop_feed(merged, config), testers)
    return txn_ops.clean_columns(kept, config)


def clean_transactions(source: Source, config: ReportConfig) -> DataFrame:
    """Exported, positive, non-AUTH transactions of the reported merchants, without testers."""
    return clean_transactions_from(source.table("export_transactions"), source_tester_ids(source, config), config)


def clean_activity(source: Source, config: ReportConfig) -> DataFrame:
    """Clean transactions in which exact copies of export rows still stand side by side.

    For reports that only ask who was active when: copies cannot change a
    distinct count of users or a first day, and merging them would shuffle
    every export row by nine columns.
    """
    kept = txn_ops.drop_feed(txn_ops.qualifying_exports(source.table("export_transactions"), config), config)
    return txn_ops.clean_columns(txn_ops.without_testers(kept, source_tester_ids(source, config)), config)
