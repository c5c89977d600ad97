"""A table that a stream appends to and that compaction keeps in few files.

Every micro-batch of the stream becomes a folder of its own. Compaction merges
the rows of complete batches into month folders and then publishes, in one
step, which month folders are in use and up to which batch they reach. Readers
take the published months and the complete batches after them, so they see each
row once at any time: while the stream appends, while a compaction runs and
after one has stopped midway. Months without new rows keep their files.

Batch folders are grouped by the thousand, and only groups that can hold newer
batches are listed, so reading stays short however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardpulse.functions import month_of
from cardpulse.sources.snapshots import Snapshot, SnapshotStore, utc_now

BATCHES_PER_GROUP = 1000
MONTH, NO_MONTH = "month_folder", "__HIVE_DEFAULT_PARTITION__"
DATASET, LAST_BATCH = "compacted_batches", "last_batch"


class BatchTable:
    """The table under ``root`` with columns ``schema``, kept by the month of column ``time``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, time: str):
        self.spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        # With the file system's name, as listings give paths.
        self.root = self._files.makeQualified(path).toString()
        self.schema = schema
        self.time = time
        self.store = SnapshotStore(spark, f"{self.root}/compacted")
        # Folders written by this object, the only ones it may delete, and those that compaction has replaced.
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def start(self, rows: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Append a stream; a batch that is replayed after a restart takes the place of its first attempt."""

        def write(batch: DataFrame, batch_id: int) -> None:
            folder = f"{self.root}/batches/group={batch_id // BATCHES_PER_GROUP}/batch={batch_id}"
            batch.write.mode("overwrite").parquet(folder)
            self._written.add(folder)

        writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def _matches(self, pattern: str) -> list[str]:
        found = self._files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(pattern))
        return [status.getPath().toString() for status in found or []]

    def _complete_after(self, last: int) -> dict[int, str]:
        """Folders of the batches after ``last`` that are written in full, by number."""
        groups = [g for g in self._matches(f"{self.root}/batches/group=*") if int(g.rpartition("=")[2]) >= last // BATCHES_PER_GROUP]
        done = [marker.rpartition("/")[0] for group in groups for marker in self._matches(f"{group}/batch=*/_SUCCESS")]
        batches = {int(folder.rpartition("=")[2]): folder for folder in done}
        return {number: folder for number, folder in sorted(batches.items()) if number > last}

    def _latest(self) -> Snapshot:
        none = Snapshot(DATASET, self.root, None, utc_now(), "", {LAST_BATCH: -1}, {})
        return self.store.latest(DATASET, self.root, None) or none

    def _rows(self, folders: list[str]) -> DataFrame:
        """Rows of these folders with the ``file`` that holds each."""
        if not folders:
            return self.spark.createDataFrame([], self.schema).withColumn("file", F.lit(None).cast("string"))
        return self.spark.read.schema(self.schema).parquet(*folders).select("*", F.input_file_name().alias("file"))

    def _current(self) -> DataFrame:
        latest = self._latest()
        batches = self._complete_after(latest.row_counts[LAST_BATCH])
        return self._rows(list((latest.files or {}).values())).union(self._rows(list(batches.values())))

    def read(self) -> DataFrame:
        """All rows of the published months and of the complete batches after them."""
        return self._current().drop("file")

    def files_by_month(self) -> DataFrame:
        """``month`` and the number of ``files`` in use that hold rows of it."""
        return self._current().groupBy(month_of(self.time).alias("month")).agg(F.count_distinct("file").alias("files"))

    def compact(self) -> int:
        """Merge the complete batches into the month folders; return how many there were.

        Only months with new rows are written again. Without new batches nothing
        changes.
        """
        latest = self._latest()
        batches = self._complete_after(latest.row_counts[LAST_BATCH])
        if not batches:
            return 0
        month = F.date_format(month_of(self.time), "yyyy-MM")
        new = self._rows(list(batches.values())).drop("file").withColumn(MONTH, month)
        # At most one key per calendar month.
        touched = {row[0] or NO_MONTH for row in new.select(MONTH).distinct().collect()}
        files = dict(latest.files or {})
        old = self._rows([files[name] for name in touched if name in files]).drop("file").withColumn(MONTH, month)
        built_at = utc_now()
        folder = self.store.folder(DATASET, "batches", None, built_at)
        # Rows of a month meet before they are written; only large months are split.
        old.union(new).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(folder)
        replaced = {files[name] for name in touched if name in files} | set(batches.values())
        files |= {name: f"{folder}/{MONTH}={name}" for name in touched}
        self.store.publish(Snapshot(DATASET, self.root, None, built_at, folder, {LAST_BATCH: max(batches)}, files))
        self._written |= {files[name] for name in touched}
        self._replaced |= replaced
        return len(batches)

    def remove_replaced(self) -> list[str]:
        """Delete folders that a compaction has replaced, once no reader uses them any more.

        Folders that an earlier run has written are left alone and returned.
        """
        for folder in self._replaced & self._written:
            self._files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(folder), True)
        left, self._replaced = sorted(self._replaced - self._written), set()
        return left


def compaction_report(table: BatchTable, spend: str, minor_units: int) -> DataFrame:
    """Compact ``table`` and report each month's rows, spend and number of files before and after."""
    before = table.files_by_month().withColumnRenamed("files", "files_before").collect()
    table.compact()
    table.remove_replaced()
    before = table.spark.createDataFrame(before, "before_month date, files_before bigint")
    after = table._current().groupBy(month_of(table.time).alias("transaction_month"))
    after = after.agg(
        F.count("*").alias("row_count"),
        (F.sum(spend) / F.lit(float(minor_units))).alias("total_spend"),
        F.count_distinct("file").alias("files_after"),
    )
    joined = after.join(before, F.col("transaction_month").eqNullSafe(F.col("before_month")))
    return joined.select("transaction_month", "row_count", "total_spend", "files_before", "files_after")
