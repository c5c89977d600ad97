"""Stored snapshots of prepared datasets and source extracts.

A snapshot is a set of Parquet tables written once to a new folder named by
dataset, source, ``as_of`` and build time, and never appended to. It
becomes visible only when a row describing it is appended to the store's
manifest, after every table has been written; a build stopped midway leaves
a folder no manifest row points at, which readers never see. Readers take
the newest complete snapshot for a (dataset, source, as_of).

The manifest is itself a small Parquet table: each publication writes one
entry folder in one job, whose file appears only at commit.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST_SCHEMA = (
    "dataset STRING, source_id STRING, as_of DATE, built_at TIMESTAMP_NTZ, path STRING, "
    "row_counts MAP<STRING, BIGINT>, files MAP<STRING, STRING>, schemas MAP<STRING, STRING>"
)


@dataclass(frozen=True)
class Snapshot:
    dataset: str
    source_id: str
    as_of: dt.date | None
    built_at: dt.datetime
    path: str
    row_counts: dict
    # Optional: the folders that make up each part, keyed "part/slice", for
    # tables whose versions share unchanged slices with earlier versions.
    files: dict | None = None
    # Optional: each part's columns as JSON, so that a part without rows can be read.
    schemas: dict | None = None

    def part_path(self, part: str) -> str:
        return f"{self.path}/{part}"

    def part_folders(self, part: str) -> list[str] | None:
        if not self.files:
            return None
        prefix = f"{part}/"
        return [path for key, path in sorted(self.files.items()) if key.startswith(prefix)]

    def age(self, now: dt.datetime) -> dt.timedelta:
        return now - self.built_at


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _columns(schema: str) -> StructType:
    return StructType.fromJson(json.loads(schema))


class SnapshotStore:
    """Snapshots under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Snapshot folders written by this object, the only ones it may delete.
        self._written: set[str] = set()

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def folder(self, dataset: str, source_id: str, as_of: dt.date | None, built_at: dt.datetime) -> str:
        day = as_of.isoformat() if as_of else "none"
        return f"{self.root}/data/{dataset}/source={source_id}/as_of={day}/built={built_at:%Y%m%dT%H%M%S%f}"

    def write(
        self,
        dataset: str,
        source_id: str,
        as_of: dt.date | None,
        parts: dict,
        partition_by: dict[str, list[str]] | None = None,
        built_at: dt.datetime | None = None,
    ) -> Snapshot:
        """Write every part to a new folder, then publish the snapshot.

        A part is a DataFrame, or a function that receives a reader of the
        parts already written (``read(name) -> DataFrame``) and returns one,
        for parts derived from stored ones.
        """
        built_at = built_at or utc_now()
        path = self.folder(dataset, source_id, as_of, built_at)
        self._written.add(path)
        counts, schemas = {}, {}

        def read(name: str) -> DataFrame:
            return self.spark.read.schema(_columns(schemas[name])).parquet(f"{path}/{name}")

        for part, df in parts.items():
            if callable(df):
                df = df(read)
            schemas[part] = df.schema.json()
            columns = (partition_by or {}).get(part)
            if columns:
                # Rows of one folder meet before the write, so it gets few files.
                df.hint("rebalance", *columns).write.partitionBy(*columns).parquet(f"{path}/{part}")
            else:
                df.write.parquet(f"{path}/{part}")
            counts[part] = read(part).count()
        # Age counts from completion: a long build is fresh when it is published.
        snapshot = Snapshot(dataset, source_id, as_of, max(built_at, utc_now()), path, counts, schemas=schemas)
        self._publish(snapshot)
        return snapshot

    def _publish(self, snapshot: Snapshot) -> None:
        # Each entry is its own small folder, so concurrent publications never
        # share a commit directory.
        entry = f"{self.manifest_path}/entry={snapshot.built_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        row = [
            (
                snapshot.dataset,
                snapshot.source_id,
                snapshot.as_of,
                snapshot.built_at,
                snapshot.path,
                snapshot.row_counts,
                snapshot.files,
                snapshot.schemas,
            )
        ]
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(entry)

    def manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.manifest_path}/entry=*")
        except AnalysisException:
            return None

    def latest(self, dataset: str, source_id: str, as_of: dt.date | None) -> Snapshot | None:
        """The newest published snapshot for this dataset, source and ``as_of``."""
        manifest = self.manifest()
        if manifest is None:
            return None
        rows = manifest.filter((F.col("dataset") == dataset) & (F.col("source_id") == source_id))
        rows = rows.filter(F.col("as_of").isNull()) if as_of is None else rows.filter(F.col("as_of") == F.lit(as_of))
        row = rows.orderBy(F.col("built_at").desc()).first()
        if row is None:
            return None
        files = dict(row.files) if row.files else None
        counts = dict(row.row_counts)
        return Snapshot(row.dataset, row.source_id, row.as_of, row.built_at, row.path, counts, files, row.schemas)

    def read(self, snapshot: Snapshot, part: str, schema=None) -> DataFrame:
        folders = snapshot.part_folders(part)
        if schema is None and part in (snapshot.schemas or {}):
            schema = _columns(snapshot.schemas[part])
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if folders is None:
            return reader.parquet(snapshot.part_path(part))
        return reader.parquet(*folders)

    def publish(self, snapshot: Snapshot) -> Snapshot:
        """Publish a snapshot whose folders are already written."""
        self._publish(snapshot)
        return snapshot

    def discard(self, path: str) -> bool:
        """Delete the folder of a snapshot that this object has written; leave any other alone and return False."""
        if path not in self._written:
            return False
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        deleted = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._written.discard(path)
        return deleted

    def is_fresh(self, snapshot: Snapshot | None, max_age: dt.timedelta, now: dt.datetime | None = None) -> bool:
        return snapshot is not None and snapshot.age(now or utc_now()) <= max_age
