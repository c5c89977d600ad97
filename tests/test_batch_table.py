"""A stream's table keeps every row once through compactions, stops and restarts. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from cardpulse.sources.snapshots import SnapshotStore
from cardpulse.streaming import batch_table
from cardpulse.streaming.batch_table import BatchTable, compaction_report
from tests.helpers import assert_same_rows

SCHEMA = StructType().add("id", LongType()).add("sold", TimestampNTZType()).add("pence", LongType())


def rows(numbers, month):
    return [(i, dt.datetime(2022, month, 1 + i % 28) if month else None, 100 + i) for i in numbers]


@pytest.fixture()
def feed(spark, scratch):
    """Lets rows arrive as a file and the stream take them in, with the table opened anew as after a restart."""
    spark.range(0).selectExpr("id", "CAST(NULL AS TIMESTAMP_NTZ) sold", "id pence").write.parquet(f"{scratch}/in")

    def arrive(new, table=None):
        spark.createDataFrame(new, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        table = table or BatchTable(spark, f"{scratch}/table", SCHEMA, "sold")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
        table.start(stream, f"{scratch}/checkpoint").awaitTermination()
        return table

    return arrive


def months_in_use(table):
    return table._latest().files


def test_rows_stay_whole(feed, monkeypatch):
    monkeypatch.setattr(batch_table, "BATCHES_PER_GROUP", 2)
    held = []
    for part in (rows(range(5), 1), rows(range(5, 9), 2), rows(range(5, 9), 2), rows([90], None)):
        held += part
        table = feed(part)
    assert_same_rows(table.read().collect(), held)

    # Stopped before the new months are published: nothing is lost or doubled.
    publish = SnapshotStore._publish
    monkeypatch.setattr(SnapshotStore, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        table.compact()
    monkeypatch.setattr(SnapshotStore, "_publish", publish)
    assert_same_rows(table.read().collect(), held)

    assert table.compact() >= 4 and table.compact() == 0
    assert_same_rows(table.read().collect(), held)
    assert {row.files for row in table.files_by_month().collect()} == {1}

    # The stream goes on; only the month with new rows is written again.
    before = months_in_use(table)
    held += rows([50, 51], 2)
    table = feed(rows([50, 51], 2))
    assert_same_rows(table.read().collect(), held)
    assert table.compact() == 1
    after = months_in_use(table)
    assert {name for name in after if after[name] != before[name]} == {"2022-02"}
    assert_same_rows(table.read().collect(), held)

    # This run has written the last batch; the replaced month is an earlier run's.
    assert table.remove_replaced() == [before["2022-02"]]
    assert_same_rows(table.read().collect(), held)


def test_report(feed):
    table = feed(rows(range(3), 3))
    feed(rows(range(3, 5), 3), table)
    got = compaction_report(table, "pence", 100).collect()
    assert_same_rows(got, [(dt.date(2022, 3, 1), 5, 5.1, 2, 1)])
    again = compaction_report(table, "pence", 100)
    assert_same_rows(again.collect(), [(dt.date(2022, 3, 1), 5, 5.1, 1, 1)])
    assert table.read().agg(F.count("*")).first()[0] == 5


def test_nothing_has_arrived(spark, scratch):
    table = BatchTable(spark, f"{scratch}/table", SCHEMA, "sold")
    assert table.compact() == 0 and table.read().collect() == [] and compaction_report(table, "pence", 100).collect() == []
