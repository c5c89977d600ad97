"""Groups of user accounts tied together by shared cards or shared identities.

Two reports find accounts that probably belong to one person or household:
users holding the same physical payment card (same fingerprint) or the same
loyalty card, and users sharing a partner identity or a merchant loyalty
account number. Ties are transitive, so groups are the connected components
of the tie graph (:mod:`cardpulse.operators.components`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.components import connected_components, group_members, star_edges
from cardpulse.sources.tables import Source


def _groups(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges)
    return group_members(labels).select(
        F.col("vertex").alias("user_id"), F.col("component").alias("group_id"), F.col("size").alias("group_size")
    )


def card_sharing_user_groups(source: Source) -> DataFrame:
    """Users tied by holding payment cards with one fingerprint, or one loyalty card.

    Wallet rows of users or cards missing from their tables are ignored;
    testers are kept.
    """
    users = source.table("users").select(F.col("id").alias("user_id"))
    payment = (
        source.table("payment_wallets")
        .select(F.col("payment_card_account_id").alias("card_id"), "user_id")
        .join(users, "user_id", "left_semi")
        .join(source.table("payment_cards").select(F.col("id").alias("card_id"), "fingerprint"), "card_id")
        .select("fingerprint", "user_id")
        .distinct()
    )
    loyalty = (
        source.table("loyalty_wallets")
        .select(F.col("scheme_account_id").alias("card_id"), "user_id")
        .join(users, "user_id", "left_semi")
        .join(source.table("loyalty_cards").select(F.col("id").alias("card_id")), "card_id", "left_semi")
        .distinct()
    )
    edges = star_edges(payment, ["fingerprint"], "user_id").unionByName(star_edges(loyalty, ["card_id"], "user_id"))
    return _groups(edges)


def identity_user_groups(users: DataFrame, clean: DataFrame) -> DataFrame:
    """Users tied by one partner identity, or one loyalty account number at one merchant.

    Transactions of users missing from the users table are ignored.
    """
    identities = users.filter(F.col("external_id").isNotNull()).select(
        "external_id", F.col("id").alias("user_id")
    )
    known = users.select(F.col("id").alias("user_id"))
    accounts = (
        clean.filter(F.col("loyalty_id").isNotNull() & F.col("user_id").isNotNull())
        .select("merchant", "loyalty_id", "user_id")
        .distinct()
        .join(known, "user_id", "left_semi")
    )
    edges = star_edges(identities, ["external_id"], "user_id").unionByName(
        star_edges(accounts, ["merchant", "loyalty_id"], "user_id")
    )
    return _groups(edges)
