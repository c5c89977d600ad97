"""User-level building blocks: channels, counted identities, consent and testers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import is_tester, matches_any
from cardpulse.operators.joins import KEY_SET_MAX_ROWS, broadcast_if_small


def tester_users(users: DataFrame, config: ReportConfig) -> DataFrame:
    """Users whose email matches a tester pattern: ``user_id, email``.

    Matching is a case-sensitive substring test with no trimming; a NULL
    email never matches.
    """
    return users.filter(matches_any("email", config.tester_patterns)).select(
        F.col("id").alias("user_id"), "email"
    )


def tester_ids(users: DataFrame, config: ReportConfig) -> DataFrame:
    """Ids of tester users, broadcast when their number is provably small."""
    ids = users.filter(matches_any("email", config.tester_patterns)).select(F.col("id").alias("user_id"))
    return broadcast_if_small(ids, KEY_SET_MAX_ROWS)


def source_tester_ids(source, config: ReportConfig) -> DataFrame:
    """:func:`tester_ids` of a source's users, checked once per source when it can remember it."""
    if hasattr(source, "memo"):
        return source.memo(("tester_ids", config.tester_patterns), lambda: tester_ids(source.table("users"), config))
    return tester_ids(source.table("users"), config)


def with_channel(users: DataFrame, client_apps: DataFrame, names=None) -> DataFrame:
    """Add ``channel``: the name of the user's client app, NULL when unknown.

    With ``names``, apps outside that list also give NULL (the card reports
    only distinguish the partner and direct channels).
    """
    apps = client_apps.select("client_id", F.col("name").alias("channel"))
    if names is not None:
        apps = apps.filter(F.col("channel").isin(list(names)))
    # A dimension of a handful of rows: Spark broadcasts it by its file size.
    return users.join(apps, "client_id", "left")


def consenting_user_ids(consents: DataFrame) -> DataFrame:
    """One row per user with at least one consent row, flagged ``has_consent``."""
    return consents.groupBy("user_id").agg(F.lit(True).alias("has_consent"))


def identity_columns(config: ReportConfig):
    """Expressions for the counted identity and the consent flag of a user row.

    The partner channel counts ``external_id`` and needs a consent row; the
    direct channel counts the user id and is always consented. Other named
    channels count nothing and are not consented; a NULL channel leaves
    consent NULL (SQL three-valued logic).
    """
    partner = F.col("channel") == F.lit(config.partner_channel)
    direct = F.col("channel") == F.lit(config.direct_channel)
    identity = F.when(partner, F.col("external_id")).when(direct, F.col("id").cast("string"))
    consented = (partner & F.col("has_consent")) | direct
    return identity, consented


def user_identities(
    users: DataFrame, client_apps: DataFrame, consents: DataFrame, config: ReportConfig
) -> DataFrame:
    """Every user with channel, counted identity, consent state and tester flag.

    Keeps ``date_joined`` and ``email`` for the summaries built on top.
    """
    joined = with_channel(users, client_apps).join(consenting_user_ids(consents), users["id"] == F.col("user_id"), "left")
    joined = joined.withColumn("has_consent", F.coalesce(F.col("has_consent"), F.lit(False)))
    identity, consented = identity_columns(config)
    return joined.select(
        F.col("id").alias("user_id"),
        "channel",
        identity.alias("identity"),
        consented.alias("consented"),
        is_tester("email", config.tester_patterns).alias("is_tester"),
        "date_joined",
        "email",
    )
