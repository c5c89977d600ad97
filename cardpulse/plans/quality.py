"""Data-quality and audit reports over the source tables.

These explain the numbers of the main reports: which rows a rule removed,
which references dangle, which export rows repeat or carry dates that no
range report can show.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import created_before, day_of, is_tester, midnight, not_equal_null_safe
from cardpulse.operators import cards as card_ops
from cardpulse.operators import users as user_ops
from cardpulse.operators.transactions import qualifying_exports
from cardpulse.schemas import TRANSACTION_IDENTITY, schema
from cardpulse.sources.tables import Source


def tester_users(source: Source, config: ReportConfig) -> DataFrame:
    """Users whose email matches any tester pattern, email unchanged."""
    return user_ops.tester_users(source.table("users"), config)


def user_identities(source: Source, config: ReportConfig) -> DataFrame:
    """Per user: channel, counted identity, consent state and tester flag."""
    return user_ops.user_identities(
        source.table("users"), source.table("client_apps"), source.table("consents"), config
    ).select("user_id", "channel", "identity", "consented", "is_tester")


# References between source tables: (table, column, target table, target column).
REFERENCES = (
    ("users", "client_id", "client_apps", "client_id"),
    ("consents", "user_id", "users", "id"),
    ("payment_cards", "payment_card_id", "issuers", "id"),
    ("payment_wallets", "payment_card_account_id", "payment_cards", "id"),
    ("payment_wallets", "user_id", "users", "id"),
    ("loyalty_cards", "scheme_id", "schemes", "id"),
    ("card_links", "payment_card_account_id", "payment_cards", "id"),
    ("card_links", "scheme_account_id", "loyalty_cards", "id"),
    ("loyalty_wallets", "scheme_account_id", "loyalty_cards", "id"),
    ("loyalty_wallets", "user_id", "users", "id"),
    ("export_transactions", "user_id", "users", "id"),
)


def dangling_references(source: Source) -> DataFrame:
    """Per reference: rows whose key is NULL, and rows whose key points at nothing.

    All referencing columns of one key type are read as one tagged union and
    counted per (reference, key) value before meeting the target keys, so a
    key held by a third of all rows is one row at the join, and the whole
    check is a few stages rather than a join per reference.
    """
    spark = source.table("users").sparkSession
    counted = []
    for key_type in ("string", "bigint"):
        refs = [r for r in REFERENCES if _key_type(source, r[2], r[3]) == key_type]
        if not refs:
            continue
        keys = reduce(
            DataFrame.unionByName,
            [
                source.table(table).select(
                    F.lit(f"{table}.{column}").alias("reference"),
                    F.lit(f"{target}.{target_column}").alias("target"),
                    F.col(column).cast(key_type).alias("key"),
                )
                for table, column, target, target_column in refs
            ],
        )
        counts = keys.groupBy("reference", "target", "key").agg(F.count(F.lit(1)).alias("n"))
        target_names = sorted({(t, c) for _, _, t, c in refs})
        targets = reduce(
            DataFrame.unionByName,
            [
                source.table(t).select(F.lit(f"{t}.{c}").alias("target"), F.col(c).cast(key_type).alias("key"))
                for t, c in target_names
            ],
        ).distinct().withColumn("found", F.lit(True))
        counted.append(counts.join(targets, ["target", "key"], "left").select("reference", "key", "n", "found"))
    # Every reference gets a row, even when its table is empty.
    names = spark.createDataFrame([(f"{t}.{c}",) for t, c, _, _ in REFERENCES], "reference STRING").select(
        "reference", F.lit(None).cast("string").alias("key"), F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("found")
    )
    rows = reduce(DataFrame.unionByName, [c.withColumn("key", F.col("key").cast("string")) for c in counted] + [names])
    return rows.groupBy("reference").agg(
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("null_rows"),
        F.sum(F.when(F.col("key").isNotNull() & F.col("found").isNull(), F.col("n")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("dangling_rows"),
    )


def _key_type(source: Source, table: str, column: str) -> str:
    return source.table(table).schema[column].dataType.simpleString()


def duplicate_transaction_rows(source: Source) -> DataFrame:
    """Groups of export rows equal in all ten columns (NULL equal to NULL), with their copies."""
    columns = [f.name for f in schema("export_transactions").fields]
    return (
        source.table("export_transactions")
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def transaction_date_outliers(source: Source) -> DataFrame:
    """Export rows whose transaction date is missing, before 2000 or after their export."""
    txn = F.col("transaction_date")
    reason = (
        F.when(txn.isNull(), F.lit("undated"))
        .when(txn < midnight(dt.date(2000, 1, 1)), F.lit("before_2000"))
        .when(txn > F.col("created_at"), F.lit("after_export"))
    )
    return (
        source.table("export_transactions")
        .select("id", "created_at", "transaction_date", "provider_slug", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def late_transaction_arrivals(source: Source, lateness_days: int = 7) -> DataFrame:
    """Per export day: rows, rows later than ``lateness_days``, undated rows and rows dated ahead."""
    txn = F.col("transaction_date")
    created = F.col("created_at")
    late = txn < created - F.make_dt_interval(F.lit(lateness_days))
    return (
        source.table("export_transactions")
        .groupBy(day_of("created_at").alias("export_day"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(late, F.lit(1))).alias("late_rows"),
            F.count(F.when(txn.isNull(), F.lit(1))).alias("undated_rows"),
            F.count(F.when(txn > created, F.lit(1))).alias("ahead_rows"),
        )
        .orderBy("export_day")
    )


def exclusion_reasons(source: Source, config: ReportConfig) -> DataFrame:
    """Export rows with the first rule that excludes them, or ``kept``.

    One row per rejected export row (``excluded_rows`` 1), and one row per
    group of exact copies that pass the merchant, status and spend rules:
    the group's surviving row takes the later rules (``auth_feed``,
    ``tester`` or ``kept``) and, when the group has copies, a second row
    with reason ``duplicate`` carries their number in ``excluded_rows``.
    Copies are counted, never re-emitted, so a group holding a third of all
    rows stays one row.
    """
    exports = source.table("export_transactions")
    slug_ok = F.col("provider_slug").isin(list(config.slugs))
    status_ok = F.col("status") == F.lit(config.exported_status)
    spend_ok = F.col("spend_amount") > 0
    early = (
        F.when(~F.coalesce(slug_ok, F.lit(False)), F.lit("merchant"))
        .when(~F.coalesce(status_ok, F.lit(False)), F.lit("status"))
        .when(~F.coalesce(spend_ok, F.lit(False)), F.lit("spend"))
    )
    columns = [f.name for f in schema("export_transactions").fields]
    rejected = exports.select(*columns, early.alias("reason"), F.lit(1).cast("bigint").alias("excluded_rows")).filter(
        F.col("reason").isNotNull()
    )

    groups = qualifying_exports(exports, config).groupBy(*TRANSACTION_IDENTITY).agg(
        F.count(F.lit(1)).alias("_copies"), F.first("status").alias("status")
    )
    testers = user_ops.source_tester_ids(source, config).withColumn("_tester", F.lit(True))
    survivors = groups.join(testers, "user_id", "left")
    late = (
        F.when(~not_equal_null_safe("feed_type", config.dropped_feed_type), F.lit("auth_feed"))
        .when(F.col("_tester").isNotNull(), F.lit("tester"))
        .otherwise(F.lit("kept"))
    )
    survivor_rows = survivors.select(*columns, late.alias("reason"), F.lit(1).cast("bigint").alias("excluded_rows"))
    duplicate_rows = groups.filter(F.col("_copies") > 1).select(
        *columns, F.lit("duplicate").alias("reason"), (F.col("_copies") - 1).cast("bigint").alias("excluded_rows")
    )
    return rejected.unionByName(survivor_rows).unionByName(duplicate_rows)


def transaction_exclusion_audit(source: Source, config: ReportConfig, quarantine_path: str | None = None) -> DataFrame:
    """Export rows counted by the first rule that excludes them, plus those kept.

    With ``quarantine_path`` the excluded rows are also written there,
    partitioned by reason (copies as one row with their number).
    """
    reasons = exclusion_reasons(source, config)
    if quarantine_path is not None:
        reasons.filter(F.col("reason") != "kept").write.mode("errorifexists").partitionBy("reason").parquet(
            quarantine_path
        )
    return (
        reasons.groupBy("reason")
        .agg(F.sum("excluded_rows").cast("bigint").alias("row_count"))
        .orderBy("reason")
    )


def loyalty_card_link_states(source: Source) -> DataFrame:
    """For each loyalty card, the distinct link states it has; NULL when it has no link row."""
    cards = source.table("loyalty_cards").select("id")
    states = card_ops.link_states(source.table("card_links"))
    return card_ops.with_link_states(cards, states).select(F.col("id").alias("card_id"), "linked")


def unexpired_payment_cards(source: Source, config: ReportConfig) -> DataFrame:
    """Active payment cards whose expiry month starts after ``as_of``."""
    return card_ops.unexpired_cards(source.table("payment_cards"), config).select(
        F.col("id").alias("card_id"), "fingerprint", "payment_card_id", "expiry_start"
    )


def _issuer_names(source: Source) -> DataFrame:
    return source.table("issuers").select(F.col("id").alias("issuer_id"), F.col("name").alias("issuer"))


def payment_cards_by_expiry_month(source: Source, config: ReportConfig) -> DataFrame:
    """Distinct active card fingerprints per issuer and expiry month."""
    cards = source.table("payment_cards").filter(
        (F.col("status") == F.lit(config.active_card_status))
        & F.col("expiry_year").isNotNull()
        & F.col("expiry_month").isNotNull()
    )
    issuers = _issuer_names(source)
    return (
        cards.join(issuers, cards["payment_card_id"] == issuers["issuer_id"], "left")
        .groupBy(F.make_date("expiry_year", "expiry_month", F.lit(1)).alias("expiry_start"), "issuer")
        .agg(F.count_distinct("fingerprint").alias("card_count"))
        .orderBy("expiry_start", "issuer")
    )


def loyalty_cards_per_user(source: Source, config: ReportConfig) -> DataFrame:
    """How many users hold each number of distinct loyalty cards of the reported merchants."""
    schemes = (
        source.table("schemes").filter(F.col("company").isin(list(config.companies))).select(F.col("id").alias("scheme_id"))
    )
    cards = source.table("loyalty_cards").select(F.col("id").alias("scheme_account_id"), "scheme_id").join(
        schemes, "scheme_id", "inner"
    )
    held = source.table("loyalty_wallets").select("scheme_account_id", "user_id").distinct().join(
        cards.select("scheme_account_id"), "scheme_account_id", "left_semi"
    )
    people = source.table("users").filter(~is_tester("email", config.tester_patterns)).select(
        F.col("id").alias("user_id")
    )
    per_user = held.join(people, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("card_count"))
    return per_user.groupBy("card_count").agg(F.count(F.lit(1)).alias("user_count")).orderBy("card_count")


def payment_card_link_coverage(source: Source, config: ReportConfig) -> DataFrame:
    """Per issuer: active, unexpired payment cards, and how many are linked to a loyalty card.

    A card counts as linked when it has at least one link row with an active
    link to a loyalty card of the reported merchants. Cards are those of the
    payment card summary's rules (status 1, expiry month after ``as_of``,
    created before ``as_of``), counted per card account; an unknown issuer
    is NULL.
    """
    schemes = source.table("schemes").filter(F.col("company").isin(list(config.companies))).select(
        F.col("id").alias("scheme_id")
    )
    reported = (
        source.table("loyalty_cards")
        .join(schemes, "scheme_id", "left_semi")
        .select(F.col("id").alias("scheme_account_id"))
    )
    linked = (
        source.table("card_links")
        .filter(F.col("active_link"))
        .join(reported, "scheme_account_id", "left_semi")
        .groupBy(F.col("payment_card_account_id").alias("card_id"))
        .agg(F.lit(True).alias("linked"))
    )
    cards = card_ops.unexpired_cards(source.table("payment_cards"), config).filter(
        F.col("created") < midnight(config.as_of)
    )
    issuers = _issuer_names(source)
    rows = cards.join(issuers, cards["payment_card_id"] == issuers["issuer_id"], "left").join(
        linked, F.col("id") == linked["card_id"], "left"
    )
    return (
        rows.groupBy("issuer")
        .agg(
            F.count(F.lit(1)).alias("card_count"),
            F.count(F.when(F.col("linked"), F.lit(1))).alias("linked_count"),
        )
        .withColumn("share", F.col("linked_count") / F.col("card_count"))
        .orderBy("issuer")
    )


def consent_lag_by_day(source: Source, config: ReportConfig) -> DataFrame:
    """Per sign-up day of partner-channel users: how many gave consent and how soon.

    Non-tester users of the partner channel who joined before ``as_of``.
    ``consented`` counts those with a consent row, ``same_day`` those whose
    first consent falls on their joining day, and ``avg_lag_days`` is the mean
    number of days from joining to first consent over the consented users.
    Consents are reduced to one first time per user before the join.
    """
    users = source.table("users").filter(
        created_before("date_joined", config.as_of) & ~is_tester("email", config.tester_patterns)
    )
    partner = user_ops.with_channel(users, source.table("client_apps")).filter(
        F.col("channel") == F.lit(config.partner_channel)
    )
    firsts = source.table("consents").groupBy("user_id").agg(F.min("created").alias("first_consent"))
    joined = partner.join(firsts, partner["id"] == firsts["user_id"], "left")
    lag = F.datediff(F.to_date("first_consent"), F.to_date("date_joined"))
    return (
        joined.groupBy(day_of("date_joined").alias("creation_date"))
        .agg(
            F.count(F.lit(1)).alias("signups"),
            F.count("first_consent").alias("consented"),
            F.count(F.when(lag == 0, F.lit(1))).alias("same_day"),
            F.avg(lag).alias("avg_lag_days"),
        )
        .orderBy("creation_date")
    )
