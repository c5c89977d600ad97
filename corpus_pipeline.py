"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and returns those to go on with; the last returns the packing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm import decontamination, near_duplicates, packing, quality, queries, suffix_index
from cardpulse.llm.frames import table, use_checkpoint_folder


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for the id and text of every row, and the name of that column, which no other has.

    Rows share a number only if both are equal, so whatever is decided by text can be told by it.
    """
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64("doc_id", "text")), name


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Repeated ids share the best score."""
    scores = quality.quality_scores(docs, table(spark, sf_dir, "labels"), queries.fold(5) != 0)
    rejected = scores.groupBy("doc_id").agg(F.max("score").alias("score")).filter(F.col("score") < queries.PREDICTED_FROM)
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group: one row, also where rows share a ``doc_id`` or have none."""
    rows, key = keyed(docs)
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col(key).alias("doc_id"), "text")).distinct()
    own_ids = rows.select(F.col(key).alias("key"), F.col("doc_id").alias("own_id")).distinct()
    grouped = groups.join(own_ids, groups["doc_id"] == own_ids["key"])
    firsts = grouped.groupBy("group_id").agg(F.min(F.struct("own_id", "key")).alias("first")).select(F.col("first.key").alias(key))
    return rows.dropDuplicates([key]).join(firsts, key, "left_semi").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that several places share."""
    cut = suffix_index.without_repeated_strings(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item, judged row by row."""
    rows, key = keyed(docs)
    texts = rows.select(F.col(key).alias("doc_id"), "text")
    found = decontamination.benchmark_matches(texts, table(spark, sf_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated string removal", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    What a stage returns is written to the shared checkpoint folder and read
    back, so a lost executor never repeats an earlier stage.
    """
    use_checkpoint_folder(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
