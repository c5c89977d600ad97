"""The corpus operations over whole tables, with production settings.

Each function takes a session and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm import (
    decontamination,
    near_duplicates,
    nearest,
    packing,
    quality,
    sharding,
    substring_dedup,
    suffix_index,
    toxicity,
    url_filter,
)
from cardpulse.llm.frames import table

# A document is predicted to have a label from this score on.
PREDICTED_FROM = 0.3
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))
PAGE_RULES = (
    url_filter.Rule(url_filter.ALLOW, "org/"),
    url_filter.Rule(url_filter.BLOCK, "example.org/es/"),
    url_filter.Rule(url_filter.BLOCK, "example.org/en/1"),
    url_filter.Rule(url_filter.ALLOW, "com/fr/"),
    url_filter.Rule(url_filter.BLOCK, "com/de/"),
)


def fold(folds: int) -> Column:
    """A fixed fold number for each document."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of the labels is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return _judged(quality.quality_scores(docs, labels, fold(5) != 0), fold(5) == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending spans of every document; one fold of the labels is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    tagged = toxicity.tag(docs, toxicity.fit(docs, labels, fold(4) != 2))
    return tagged.select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"),
        "spans",
    )


def _digest(found: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` of each document, among them counts and a checksum of what is left."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    digests = {
        "n_removed": length,
        "n_spans": F.size("removed").cast("long"),
        "kept_sha256": F.sha2("kept", 256),
    }
    return found.withColumns(digests).select("doc_id", *columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because an earlier one has the same passage."""
    found = substring_dedup.remove_repeated_passages(table(spark, folder, "documents"))
    return _digest(found, "n_words", "n_removed", "kept_sha256", "n_spans")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with all its columns and its shard, by its id."""
    return sharding.assign_shards(table(spark, folder, "documents"), "doc_id", SHARDS)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page is allowed or blocked."""
    return url_filter.judge_pages(table(spark, folder, "pages"), PAGE_RULES)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because they occur elsewhere in a long string."""
    found = suffix_index.remove_repeated_strings(table(spark, folder, "documents"))
    return _digest(found, "n_bytes", "n_removed", "n_spans", "kept_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return nearest.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
