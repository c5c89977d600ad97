"""Declared schemas of the source tables.

The account database holds users, client apps, consents, cards, wallets and
links; the transaction database holds the export tables. Sources are read
with these schemas and a source that lacks a column, or types it otherwise,
is rejected rather than coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

_DDL = {
    "users": "id BIGINT, external_id STRING, client_id STRING, email STRING, date_joined TIMESTAMP_NTZ",
    "client_apps": "client_id STRING, name STRING",
    "consents": "id BIGINT, user_id BIGINT, created TIMESTAMP_NTZ",
    "issuers": "id BIGINT, name STRING",
    "payment_cards": (
        "id BIGINT, fingerprint STRING, payment_card_id BIGINT, status INT, "
        "expiry_year INT, expiry_month INT, created TIMESTAMP_NTZ"
    ),
    "payment_wallets": "id BIGINT, payment_card_account_id BIGINT, user_id BIGINT",
    "schemes": "id BIGINT, company STRING, slug STRING",
    "loyalty_cards": "id BIGINT, scheme_id BIGINT, status INT, created TIMESTAMP_NTZ",
    "card_links": "id BIGINT, payment_card_account_id BIGINT, scheme_account_id BIGINT, active_link BOOLEAN",
    "loyalty_wallets": "id BIGINT, scheme_account_id BIGINT, user_id BIGINT",
    "export_transactions": (
        "id BIGINT, transaction_id STRING, feed_type STRING, transaction_date TIMESTAMP_NTZ, "
        "created_at TIMESTAMP_NTZ, provider_slug STRING, spend_amount BIGINT, loyalty_id STRING, "
        "user_id BIGINT, status STRING"
    ),
}
_DDL["export_archive"] = _DDL["export_transactions"]

ACCOUNT_TABLES = (
    "users",
    "client_apps",
    "consents",
    "payment_cards",
    "issuers",
    "payment_wallets",
    "loyalty_cards",
    "schemes",
    "card_links",
    "loyalty_wallets",
)
TRANSACTION_TABLES = ("export_transactions", "export_archive")
ALL_TABLES = ACCOUNT_TABLES + TRANSACTION_TABLES

# The nine export columns that identify a transaction row once the status
# filter has been applied: exact copies on all nine are one transaction.
TRANSACTION_IDENTITY = (
    "id",
    "transaction_id",
    "feed_type",
    "transaction_date",
    "created_at",
    "provider_slug",
    "spend_amount",
    "loyalty_id",
    "user_id",
)

CLEAN_TRANSACTION_DDL = (
    "id BIGINT, transaction_id STRING, transaction_date TIMESTAMP_NTZ, merchant STRING, "
    "spend_amount DOUBLE, spend_minor BIGINT, loyalty_id STRING, user_id BIGINT"
)


def ddl(table: str) -> str:
    return _DDL[table]


def schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(_DDL[table])


def struct(ddl_text: str) -> T.StructType:
    return T.StructType.fromDDL(ddl_text)
