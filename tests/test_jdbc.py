"""The JDBC source asks for split bounds and reads each table in parallel ranges.

No database is started: a stand-in reader records the options it is given
and serves the table from Parquet, so the test checks what the source asks
the database for, and that the result is conformed like any other source.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from cardpulse.sources.jdbc import JdbcSource
from tests.conftest import data_folder


class RecordingReader:
    def __init__(self, spark, log):
        self.spark = spark
        self.log = log
        self.options = {}

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        self.log.append(dict(self.options))
        if "query" in self.options:
            table = self.options["query"].split(" FROM ")[1].strip()
            column = self.options["query"].split("MIN(")[1].split(")")[0]
            df = self.spark.read.parquet(f"{data_folder('sf0.01')}/{table}.parquet")
            return df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
        return self.spark.read.parquet(f"{data_folder('sf0.01')}/{self.options['dbtable']}.parquet")


class StandInSession:
    """Passes ``read.format("jdbc")`` to a recording reader; the host name is made up."""

    def __init__(self, spark, log):
        self.spark = spark
        self.log = log
        self.read = self

    def format(self, name):
        assert name == "jdbc"
        return RecordingReader(self.spark, self.log)


def test_tables_are_read_in_id_ranges(spark):
    log = []
    session = StandInSession(spark, log)
    source = JdbcSource(session, "jdbc:postgresql://db.invalid/accounts", {"user": "reporter"}, ids_per_read=200)
    users = source.table("users")
    assert users.columns == ["id", "external_id", "client_id", "email", "date_joined"]
    bounds_query, table_read = log
    assert bounds_query["query"] == "SELECT MIN(id) AS lo, MAX(id) AS hi FROM users"
    assert table_read["dbtable"] == "users" and table_read["partitionColumn"] == "id"
    ids = int(table_read["upperBound"]) - int(table_read["lowerBound"])
    assert ids > 200 and int(table_read["numPartitions"]) == -(-ids // 200)
    assert table_read["preferTimestampNTZ"] == "true" and table_read["user"] == "reporter"
    assert table_read["url"] == "jdbc:postgresql://db.invalid/accounts" and "fetchsize" in table_read
    assert users.count() == spark.read.parquet(f"{data_folder('sf0.01')}/users.parquet").count()


def test_table_names_map_to_database_names(spark):
    source = JdbcSource(spark, "jdbc:postgresql://db.invalid/accounts", table_names={"users": '"user"'})
    assert source.db_name("users") == '"user"' and source.db_name("consents") == "consents"
