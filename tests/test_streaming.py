"""Streams over export files that arrive in two parts, with a restart between them,
end with exactly the batch results: nothing lost, nothing counted twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_CONFIG, resolve_range
from cardpulse.plans import datasets
from cardpulse.plans import transaction_reports as tx
from cardpulse.sources.tables import ParquetSource
from cardpulse.streaming import exports as stream
from tests.conftest import data_folder
from tests.helpers import assert_same_rows

OPEN = resolve_range(DEFAULT_CONFIG, start=None, end=None, channels=())


@pytest.fixture(scope="module")
def arrivals(spark):
    source = ParquetSource(spark, data_folder("sf0.01"))
    exports = source.table("export_transactions")
    cut = exports.approxQuantile("id", [0.5], 0.0)[0]
    first = exports.filter(F.col("id") <= cut)
    # The second delivery repeats a slice of the first: copies that arrive far apart.
    second = exports.filter(F.col("id") > cut).unionByName(first.limit(200))
    return source, first, second


def _deliver(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_clean_stream_survives_restart(spark, scratch, arrivals):
    source, first, second = arrivals
    landing, sink, checkpoint = (os.path.join(scratch, d) for d in ("landing", "sink", "checkpoint"))
    os.makedirs(landing)

    def run():
        merged = stream.clean_export_stream(
            stream.read_export_stream(spark, landing + "/*/*.parquet"), source.table("users"), DEFAULT_CONFIG
        )
        stream.start_append(stream.clean_rows(merged, DEFAULT_CONFIG), sink, checkpoint).awaitTermination()

    _deliver(first, landing, "part-1")
    run()
    _deliver(second, landing, "part-2")
    run()
    run()
    expected = datasets.clean_transactions(source, DEFAULT_CONFIG).collect()
    assert_same_rows(spark.read.parquet(sink).collect(), expected)


def test_keyed_counts_survive_restart(spark, scratch, arrivals):
    source, first, second = arrivals
    landing, result, checkpoint = (os.path.join(scratch, d) for d in ("landing", "result", "checkpoint"))
    os.makedirs(landing)

    def run():
        merged = stream.clean_export_stream(
            stream.read_export_stream(spark, landing + "/*/*.parquet"), source.table("users"), DEFAULT_CONFIG
        )
        counts = stream.transactions_by_day_stream(merged, DEFAULT_CONFIG)
        stream.start_keyed_updates(counts, result, checkpoint).awaitTermination()

    _deliver(first, landing, "part-1")
    run()
    _deliver(second, landing, "part-2")
    run()
    got = stream.read_keyed_results(spark, result, ["transaction_day", "merchant"], ["transaction_count"])
    expected = tx.transactions_by_day(datasets.clean_transactions(source, DEFAULT_CONFIG), OPEN)
    assert_same_rows(got.collect(), expected.collect())


def test_keyed_results_before_any_batch(spark, scratch):
    schema = "transaction_day DATE, merchant STRING, transaction_count BIGINT"
    empty = stream.read_keyed_results(
        spark, os.path.join(scratch, "nothing-yet"), ["transaction_day", "merchant"], ["transaction_count"],
        spark.createDataFrame([], schema).schema,
    )
    assert empty.collect() == [] and empty.columns == ["transaction_day", "merchant", "transaction_count"]
