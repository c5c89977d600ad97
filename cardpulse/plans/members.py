"""Reports on how users take up cards and links, and what becomes of them.

Each step reduces its table to one row per user, card or loyalty account before
it meets another, so an account that holds a large share of all rows stays small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import created_before, is_tester, month_of, to_major_units
from cardpulse.operators import transactions as txn_ops
from cardpulse.operators.cards import unexpired_cards
from cardpulse.operators.medians import exact_medians
from cardpulse.operators.users import source_tester_ids, user_identities
from cardpulse.plans import datasets
from cardpulse.sources.tables import Source


def active_loyalty_cards(source: Source, config: ReportConfig) -> DataFrame:
    """``card_id, merchant`` of the active loyalty cards of the reported merchants."""
    schemes = source.table("schemes").filter(F.col("company").isin(list(config.companies)))
    schemes = schemes.select(F.col("id").alias("scheme_id"), F.col("company").alias("merchant"))
    cards = source.table("loyalty_cards").filter(F.col("status") == config.active_card_status)
    return cards.join(schemes, "scheme_id").select(F.col("id").alias("card_id"), "merchant")


def linked_cards(source: Source) -> DataFrame:
    """``card_id`` of every loyalty card with an active link."""
    return source.table("card_links").filter("active_link").select(F.col("scheme_account_id").alias("card_id")).distinct()


def onboarding_funnel(source: Source, config: ReportConfig) -> DataFrame:
    """How far users get, per sign-up month and channel.

    Counts the users of the two channels who joined before ``as_of`` and are no
    testers; of these, those who gave consent; of these, those who hold an
    active payment card; then an active loyalty card with an active link; then
    those with a clean transaction in the live table or the archive. What a
    user has ever reached is gathered as one set of flags per user.
    """
    paying = source.table("payment_cards").filter(F.col("status") == config.active_card_status)
    paying = paying.select(F.col("id").alias("payment_card_account_id"))
    with_payment_card = source.table("payment_wallets").join(paying, "payment_card_account_id", "left_semi")
    linked = active_loyalty_cards(source, config).join(linked_cards(source), "card_id", "left_semi")
    linked = linked.withColumnRenamed("card_id", "scheme_account_id")
    with_linked_card = source.table("loyalty_wallets").join(linked, "scheme_account_id", "left_semi")
    exports = source.table("export_transactions").unionByName(source.table("export_archive"))
    purchased = txn_ops.drop_feed(txn_ops.qualifying_exports(exports, config), config)
    steps = {"with_payment_card": with_payment_card, "with_linked_card": with_linked_card, "purchased": purchased}
    flags = [
        rows.filter("user_id IS NOT NULL").select("user_id", *[F.lit(name == own).alias(name) for name in steps])
        for own, rows in steps.items()
    ]
    reached = reduce(DataFrame.unionByName, flags).groupBy("user_id").agg(*[F.max(name).alias(name) for name in steps])

    joined = source.table("users").filter(created_before("date_joined", config.as_of))
    people = user_identities(joined, source.table("client_apps"), source.table("consents"), config)
    people = people.filter(~F.col("is_tester") & F.col("channel").isin(*config.channels)).join(reached, "user_id", "left")
    passed, counts = F.lit(True), []
    for name in ("consented", *steps):
        passed = passed & F.coalesce(name, F.lit(False))
        counts.append(F.count_if(passed).alias(name))
    months = people.groupBy(month_of("date_joined").alias("signup_month"), "channel")
    return months.agg(F.count("*").alias("joined"), *counts).orderBy("signup_month", "channel")


def links_lost_to_expiry(source: Source, config: ReportConfig) -> DataFrame:
    """When active loyalty cards lose their last working payment card to expiry, per month and merchant.

    A link works while its payment card is active and not expired. The month is
    that of the last expiry among a card's working links. Cards that only
    testers hold are left out, cards in no wallet stay; ``holder_count`` counts
    the known users, testers aside, who hold any of the cards.
    """
    working = unexpired_cards(source.table("payment_cards"), config).select(
        F.col("id").alias("payment_card_account_id"), "expiry_start"
    )
    links = source.table("card_links").filter("active_link").select("scheme_account_id", "payment_card_account_id")
    last = links.join(working, "payment_card_account_id").groupBy(F.col("scheme_account_id").alias("card_id"))
    losing = active_loyalty_cards(source, config).join(last.agg(F.max("expiry_start").alias("lost_month")), "card_id")

    users = source.table("users").select(
        F.col("id").alias("user_id"), F.lit(True).alias("known"), is_tester("email", config.tester_patterns).alias("tests")
    )
    wallets = source.table("loyalty_wallets").select(F.col("scheme_account_id").alias("card_id"), "user_id")
    held = wallets.join(users, "user_id", "left").withColumn("tests", F.coalesce("tests", F.lit(False)))
    only_testers = held.groupBy("card_id").agg(F.min("tests").alias("all")).filter("all").select("card_id")
    losing = losing.join(only_testers, "card_id", "left_anti")
    keys = ["lost_month", "merchant"]
    cards = losing.groupBy(*keys).agg(F.count("*").alias("card_count"))
    holders = losing.join(held.filter("known AND NOT tests"), "card_id").groupBy(*keys)
    holders = holders.agg(F.count_distinct("user_id").alias("holder_count"))
    return cards.join(holders, keys, "left").fillna(0, ["holder_count"]).orderBy(*keys)


def linked_member_spend(source: Source, config: ReportConfig) -> DataFrame:
    """Buyers and spend of members with a linked loyalty card against members without one, per merchant.

    Members are known users, testers aside, who hold an active loyalty card of
    the merchant. ``median_buyer_spend`` is the exact median of what each buyer
    spent there in all.
    """
    cards = active_loyalty_cards(source, config).join(linked_cards(source).withColumn("linked", F.lit(True)), "card_id", "left")
    wallets = source.table("loyalty_wallets").select(F.col("scheme_account_id").alias("card_id"), "user_id")
    members = cards.join(wallets, "card_id").groupBy("merchant", "user_id")
    members = members.agg(F.max(F.coalesce("linked", F.lit(False))).alias("linked"))
    customers = source.table("users").filter(~is_tester("email", config.tester_patterns)).select(F.col("id").alias("user_id"))
    spent = datasets.clean_transactions(source, config).groupBy("merchant", "user_id").agg(F.sum("spend_minor").alias("spent"))
    members = members.join(customers, "user_id", "left_semi").join(spent, ["merchant", "user_id"], "left")
    groups = members.groupBy("merchant", "linked").agg(
        F.count("*").alias("member_count"), F.count("spent").alias("buyer_count"), F.coalesce(F.sum("spent"), F.lit(0)).alias("spent")
    )
    medians = exact_medians(members, ["merchant", "linked"], "spent")
    return (
        groups.join(medians, ["merchant", "linked"], "left")
        .select(
            "merchant",
            "linked",
            "member_count",
            "buyer_count",
            to_major_units("spent", config.minor_units).alias("total_spend"),
            to_major_units("twice_median", 2 * config.minor_units).alias("median_buyer_spend"),
        )
        .orderBy("merchant", "linked")
    )


def transaction_user_recovery(source: Source, config: ReportConfig) -> DataFrame:
    """The likely user of each clean transaction without a known one.

    Every export row, live or archived, that names a known user is a witness
    for its loyalty account, whatever its state. An account with one such user
    gives ``recovered``, one with several ``ambiguous``, any other
    ``unknown``. A recovered tester's rows should leave the reports.
    """
    users = source.table("users").select(F.col("id").alias("user_id"))
    lost = datasets.clean_transactions(source, config).join(users, "user_id", "left_anti")
    account = [txn_ops.merchant_name("provider_slug", config).alias("merchant"), "loyalty_id"]
    seen = source.table("export_transactions").unionByName(source.table("export_archive"))
    seen = seen.filter(F.col("provider_slug").isin(list(config.slugs)) & F.col("loyalty_id").isNotNull())
    # Each user once per account before users are looked up, and one row per account after.
    witnesses = seen.select(*account, "user_id").distinct().join(users, "user_id", "left_semi").groupBy("merchant", "loyalty_id")
    witnesses = witnesses.agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
    testers = source_tester_ids(source, config).select(F.col("user_id").alias("recovered_user_id"), F.lit(True).alias("tests"))
    outcome = F.when(F.col("first") == F.col("last"), "recovered").when(F.col("first") < F.col("last"), "ambiguous")
    found = lost.join(witnesses, ["merchant", "loyalty_id"], "left").select(
        "id",
        "merchant",
        "loyalty_id",
        F.coalesce(outcome, F.lit("unknown")).alias("outcome"),
        F.when(F.col("first") == F.col("last"), F.col("first")).alias("recovered_user_id"),
    )
    tests = F.when(F.col("recovered_user_id").isNotNull(), F.coalesce("tests", F.lit(False)))
    return found.join(testers, "recovered_user_id", "left").select(
        "id", "merchant", "loyalty_id", "outcome", "recovered_user_id", tests.alias("is_tester")
    )
