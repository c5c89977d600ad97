"""Spark session settings and the shared working folder.

Jobs that write tables of their own (snapshots, extracts, stream sinks and
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees them and a lost
executor loses nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (merged export rows, distinct users per month) lives in
    # RocksDB on local disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def sized_conf(
    shuffle_bytes: int,
    total_cores: int,
    target_partition_bytes: int = 128 * 1024 * 1024,
) -> dict[str, str]:
    """Shuffle and scan settings for a job that shuffles about ``shuffle_bytes``.

    Enough shuffle partitions for ``target_partition_bytes`` each (and at
    least two per core), so every partition fits in an executor's memory;
    adaptive execution then merges partitions that turn out small and splits
    skewed ones. Scans read splits of the same size.
    """
    partitions = max(2 * total_cores, math.ceil(shuffle_bytes / target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def build_session(
    app_name: str = "cardpulse",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's ``spark.checkpoint.dir``.

    Raises when the setting is missing: a machine-local temporary folder is
    not visible to other executors and would not survive losing one.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), "cardpulse", *parts])
