"""Small DataFrame helpers shared by the corpus operations."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_checkpoint_folder(spark: SparkSession) -> None:
    """Make sure checkpoints go to the folder the cluster names in ``spark.checkpoint.dir``.

    A purely local session without the setting gets a fresh scratch folder;
    on a cluster the setting is required, because executors share no disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named and not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="corpus-checkpoints-"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later jobs read it back."""
    use_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Stands for a missing document id inside a task, where numbers have no null.
NO_ID = -(2**63)


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long, ``NO_ID`` for null) and ``text`` (empty for null) of documents, nothing else."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def with_null_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("doc_id", F.nullif(F.col("doc_id"), F.lit(NO_ID)))
