"""Erasing users from the stored copies of the source tables.

The tables are stored together as one version. An erasure writes all of them
anew without the users' rows and puts the new version in use only when it is
complete, so a run that stops midway leaves the earlier version in use and can
be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.joins import broadcast_if_small
from cardpulse.sources.snapshots import Snapshot, SnapshotStore
from cardpulse.sources.tables import Source

DATASET = "source_tables"
# Tables whose rows name their user, and the column that does.
OWNED_ROWS = {
    "users": "id",
    "consents": "user_id",
    "payment_wallets": "user_id",
    "loyalty_wallets": "user_id",
    "export_transactions": "user_id",
    "export_archive": "user_id",
}
# Tables of cards, with the wallet that tells who holds them and the card column of wallets and links.
CARDS = {
    "payment_cards": ("payment_wallets", "payment_card_account_id"),
    "loyalty_cards": ("loyalty_wallets", "scheme_account_id"),
}
TABLES = (*OWNED_ROWS, *CARDS, "card_links")


def store_tables(source: Source, store: SnapshotStore) -> Snapshot:
    """Store the tables that hold personal data as one version."""
    return store.write(DATASET, source.source_id, None, {name: source.table(name) for name in TABLES})


def cards_of_only(wallets: DataFrame, card: str, user_ids: DataFrame) -> DataFrame:
    """Cards (column ``card``) that users in ``user_ids`` hold and nobody else does, known or not."""
    marked = wallets.filter("user_id IS NOT NULL").join(user_ids.withColumn("erased", F.lit(True)), "user_id", "left")
    return marked.groupBy(card).agg(F.count_if(F.col("erased").isNull()).alias("others")).filter("others = 0").select(card)


def without_users(tables: dict[str, DataFrame], user_ids: DataFrame) -> dict[str, DataFrame]:
    """The tables without the rows of ``user_ids``, the cards that only they held and the links of these cards.

    All other rows stay as they are: cards in no wallet, rows without a user
    and repeated rows too.
    """
    user_ids = broadcast_if_small(user_ids.select("user_id").filter("user_id IS NOT NULL").distinct())
    kept = {
        name: tables[name].join(user_ids.withColumnRenamed("user_id", key), key, "left_anti").select(tables[name].columns)
        for name, key in OWNED_ROWS.items()
    }
    links = tables["card_links"]
    for name, (wallet, card) in CARDS.items():
        gone = cards_of_only(tables[wallet], card, user_ids)
        kept[name] = tables[name].join(gone, F.col("id") == F.col(card), "left_anti")
        links = links.join(gone, card, "left_anti")
    return kept | {"card_links": links.select(tables["card_links"].columns)}


def erase_users(source_id: str, user_ids: DataFrame, store: SnapshotStore) -> DataFrame:
    """Erase ``user_ids`` (column ``user_id``) from the tables stored for ``source_id``; report rows removed and kept.

    When the new version is in use, earlier versions that ``store`` has written
    in this run are deleted. Those of earlier runs are not this run's to delete:
    ``outdated_versions`` lists them for whoever keeps the folder. Erasing the
    same users again removes nothing.
    """
    before = store.latest(DATASET, source_id, None)
    if before is None:
        raise LookupError(f"no stored tables of {source_id}")
    after = store.write(DATASET, source_id, None, without_users({name: store.read(before, name) for name in TABLES}, user_ids))
    for path in outdated_versions(source_id, store):
        store.discard(path)
    rows = [(name, before.row_counts[name] - after.row_counts[name], after.row_counts[name]) for name in TABLES]
    return store.spark.createDataFrame(rows, "table_name string, removed_rows bigint, kept_rows bigint")


def outdated_versions(source_id: str, store: SnapshotStore) -> list[str]:
    """Folders of all versions but the one in use, which may still hold erased users."""
    manifest, latest = store.manifest(), store.latest(DATASET, source_id, None)
    if manifest is None or latest is None:
        return []
    own = manifest.filter((F.col("dataset") == DATASET) & (F.col("source_id") == source_id))
    return [row.path for row in own.filter(F.col("path") != latest.path).select("path").distinct().collect()]
