"""Reading the source tables from a live database over JDBC.

Each table is read in parallel: the reader asks the database for the
smallest and largest value of a numeric split column and lets Spark issue
range queries of ``ids_per_read`` ids, so a large table is never one task.
Timestamps are read without a zone (``preferTimestampNTZ``) so that they
arrive exactly as stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cardpulse.sources.tables import conform

# Column used to split each table into parallel range reads.
SPLIT_COLUMNS = {
    "users": "id",
    "consents": "id",
    "payment_cards": "id",
    "payment_wallets": "id",
    "loyalty_cards": "id",
    "card_links": "id",
    "loyalty_wallets": "id",
    "issuers": "id",
    "schemes": "id",
    "export_transactions": "id",
    "export_archive": "id",
}


class JdbcSource:
    """Source tables in a database reached through a JDBC URL.

    ``table_names`` maps our table names to the database's (for example
    ``{"users": '"user"'}``); unmapped names are used as they are.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict | None = None,
        table_names: dict[str, str] | None = None,
        ids_per_read: int = 1_000_000,
        fetch_size: int = 10_000,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.table_names = dict(table_names or {})
        self.ids_per_read = ids_per_read
        self.fetch_size = fetch_size
        self.source_id = "jdbc-" + hashlib.sha1(url.encode()).hexdigest()[:12]
        self._cache: dict[str, DataFrame] = {}

    def _reader(self):
        reader = (
            self.spark.read.format("jdbc")
            .option("url", self.url)
            .option("fetchsize", str(self.fetch_size))
            .option("preferTimestampNTZ", "true")
        )
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def db_name(self, table: str) -> str:
        return self.table_names.get(table, table)

    def split_bounds(self, table: str, column: str) -> tuple[int, int] | None:
        """Smallest and largest split value, read with one small query."""
        bounds = (
            self._reader()
            .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.db_name(table)}")
            .load()
            .first()
        )
        if bounds is None or bounds[0] is None:
            return None
        return int(bounds[0]), int(bounds[1])

    def table(self, name: str) -> DataFrame:
        if name in self._cache:
            return self._cache[name]
        reader = self._reader().option("dbtable", self.db_name(name))
        column = SPLIT_COLUMNS.get(name)
        bounds = self.split_bounds(name, column) if column else None
        if bounds is not None and bounds[1] > bounds[0]:
            reader = (
                reader.option("partitionColumn", column)
                .option("lowerBound", str(bounds[0]))
                .option("upperBound", str(bounds[1] + 1))
                .option("numPartitions", str((bounds[1] - bounds[0]) // self.ids_per_read + 1))
            )
        df = conform(reader.load(), name)
        self._cache[name] = df
        return df


def read_query(
    spark: SparkSession,
    url: str,
    sql: str,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Run a caller-supplied SQL statement at the database and load its result.

    The statement runs as one query (one task); use :class:`JdbcSource` for
    whole tables, which are split into parallel range reads.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", sql)
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
