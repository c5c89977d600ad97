"""Card-level building blocks: unexpired cards, holders and link states.

Cards are tied to users through many-to-many wallet tables. To keep the
joins cheap at scale, wallet rows are first resolved against users (a
shuffle on the user id, where every key is non-NULL), and only then joined
to the cards on the card id. Joining
cards to wallets first would carry the NULL user of every holderless card
into one hot partition of the user join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import is_tester, month_start
from cardpulse.operators.users import with_channel


def unexpired_cards(payment_cards: DataFrame, config: ReportConfig, as_of: dt.date | None = None) -> DataFrame:
    """Active payment cards whose expiry month starts after ``as_of``.

    A card is expired from the first day of its expiry month. NULL status or
    expiry parts drop the card; the expiry year is taken literally, so a
    two-digit year lies in the first century. Adds ``expiry_start``.
    """
    as_of = as_of or config.as_of
    expiry_start = month_start("expiry_year", "expiry_month")
    return payment_cards.filter(
        (F.col("status") == F.lit(config.active_card_status))
        & F.col("expiry_year").isNotNull()
        & F.col("expiry_month").isNotNull()
    ).withColumn("expiry_start", expiry_start).filter(F.col("expiry_start") > F.lit(as_of))


def holders(wallets: DataFrame, users: DataFrame, client_apps: DataFrame, config: ReportConfig) -> DataFrame:
    """Wallet rows resolved against users: one row per wallet row.

    Columns: ``card_id``, ``holder_user_id`` (NULL when the wallet's user is
    not in users), ``channel`` (the holder's app name, only for the partner
    or direct channel) and ``email``. Repeated wallet rows are not merged
    here: the summaries count distinct cards or fingerprints, so copies
    cannot change them, and merging would cost a shuffle of every wallet row.
    """
    pairs = wallets.select(F.col(_card_column(wallets)).alias("card_id"), F.col("user_id").alias("wallet_user_id"))
    people = with_channel(users.select("id", "client_id", "email"), client_apps, config.channels).select(
        F.col("id").alias("holder_user_id"), "channel", "email"
    )
    resolved = pairs.join(people, pairs["wallet_user_id"] == people["holder_user_id"], "left")
    return resolved.select("card_id", "holder_user_id", "channel", "email")


def _card_column(wallets: DataFrame) -> str:
    for name in ("payment_card_account_id", "scheme_account_id"):
        if name in wallets.columns:
            return name
    raise ValueError("wallet table has no card column")


def with_holders(cards: DataFrame, card_holders: DataFrame, config: ReportConfig) -> DataFrame:
    """Each card once per holder; a card with no wallet row keeps one row without holder.

    Rows whose holder is a tester are dropped afterwards, so a card held only
    by testers vanishes while one shared with a real user stays.

    Written as an inner join plus the cards no wallet names, rather than a
    left join: a card held by a huge number of users then sits on a side of
    an inner join, which adaptive execution can split, and the check for
    holderless cards meets each card id once after a map-side distinct.
    """
    held = cards.join(card_holders, cards["id"] == card_holders["card_id"], "inner").drop("card_id")
    named = card_holders.select(F.col("card_id").alias("_held_id")).distinct()
    unheld = cards.join(named, cards["id"] == named["_held_id"], "left_anti").select(
        *cards.columns,
        F.lit(None).cast("bigint").alias("holder_user_id"),
        F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("string").alias("email"),
    )
    rows = held.unionByName(unheld.select(*held.columns))
    return rows.filter(~is_tester("email", config.tester_patterns))


def channels_by_card(card_holders: DataFrame, config: ReportConfig) -> DataFrame:
    """One row per held card: ``card_id`` and the ``channels`` of its holders who are not testers.

    There are only as many channels as client apps (a holder without a known
    one counts as a NULL channel), so a card with a huge number of holders
    shrinks to a short list before it is shuffled. The list of a card that
    only testers hold is empty.
    """
    known = F.when(~is_tester("email", config.tester_patterns), F.struct("channel"))
    return card_holders.groupBy("card_id").agg(F.collect_set(known).alias("channels"))


def with_channels(cards: DataFrame, card_channels: DataFrame) -> DataFrame:
    """Each card once per channel of its holders; a card with no wallet row keeps a NULL channel."""
    joined = cards.join(card_channels, cards["id"] == card_channels["card_id"], "left")
    unheld = F.array(F.struct(F.lit(None).cast("string").alias("channel")))
    held = F.explode(F.coalesce("channels", unheld)).alias("_holder")
    return joined.select(*cards.columns, held).select(*cards.columns, "_holder.channel")


def link_states(card_links: DataFrame) -> DataFrame:
    """Distinct ``active_link`` values per loyalty card: ``card_id, linked``.

    A card whose link rows hold both true and false gets two rows; a NULL
    link value is a state of its own. Grouping by the card alone keeps the
    result partitioned by card id, ready for the join to the cards.
    """
    flags = card_links.groupBy(F.col("scheme_account_id").alias("card_id")).agg(
        F.max(F.col("active_link") == F.lit(True)).alias("has_true"),
        F.max(F.col("active_link") == F.lit(False)).alias("has_false"),
        F.max(F.col("active_link").isNull()).alias("has_null"),
    )
    return flags.select(
        "card_id",
        F.expr(
            "stack(3, true, coalesce(has_true, false), false, coalesce(has_false, false), "
            "cast(null as boolean), has_null) as (linked, present)"
        ),
    ).filter("present").drop("present")


def with_link_states(cards: DataFrame, states: DataFrame) -> DataFrame:
    """Each card once per link state; a card with no link row gets ``linked`` NULL."""
    return cards.join(states, cards["id"] == states["card_id"], "left").drop("card_id")
