"""Clean transactions and their reports kept current over a stream of export rows.

Export rows arrive as files in a folder; Structured Streaming reads each new
file once, applies the clean-transaction rules and updates the reports.
Progress and operator state live in a checkpoint folder, so a restarted
query resumes where it stopped without losing or repeating rows.

Exact copies of an export row are merged with ``dropDuplicates`` on the
nine identity columns and no watermark: a copy may arrive any time later and
must still be recognised, so that state is kept for the life of the query
(the RocksDB state store keeps it on local disk, not in executor memory).
Reports whose groups are days or months keep one small state row per group,
so late rows update their own day or month.

Aggregated results are written per micro-batch as the rows that changed,
each batch into its own folder (rewritten whole if the batch is replayed);
:func:`read_keyed_results` resolves the newest value per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpulse.config import ReportConfig
from cardpulse.functions import between_midnights, day_of, money_label, month_of, to_major_units
from cardpulse.operators import transactions as txn_ops
from cardpulse.operators.users import tester_ids
from cardpulse.schemas import TRANSACTION_IDENTITY, schema

BATCH_COLUMN = "batch"


def read_export_stream(
    spark: SparkSession, path: str, table: str = "export_transactions", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or glob) with the declared schema."""
    reader = spark.readStream.schema(schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def clean_export_stream(exports: DataFrame, users: DataFrame, config: ReportConfig) -> DataFrame:
    """Streaming clean transactions, keeping the identity columns for merging.

    The row filters and the tester anti join are stateless and run before
    merging, so only rows that can be kept reach the deduplication state;
    every dropped row differs from every kept one in an identity column, so
    the order does not change the result.
    """
    kept = txn_ops.drop_feed(txn_ops.qualifying_exports(exports, config), config)
    kept = txn_ops.without_testers(kept, tester_ids(users, config))
    return kept.select(*TRANSACTION_IDENTITY).dropDuplicates(list(TRANSACTION_IDENTITY))


def clean_rows(merged: DataFrame, config: ReportConfig) -> DataFrame:
    return txn_ops.clean_columns(merged, config)


def start_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet sink; the sink's log makes each batch appear once."""
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_keyed_updates(df: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the groups each micro-batch changed into ``result/batch=<id>``.

    Rewriting a replayed batch's folder whole keeps the table correct after
    a restart; readers take the newest batch per key.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result}/{BATCH_COLUMN}={batch_id}")

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_keyed_results(
    spark: SparkSession, result: str, keys: list[str], values: list[str], result_schema=None
) -> DataFrame:
    """The newest value of every key across the batches written so far.

    Before the first batch there is nothing to read: with ``result_schema``
    (the aggregated stream's) an empty result is returned instead of an error.
    """
    try:
        rows = spark.read.parquet(result)
    except AnalysisException:
        if result_schema is None:
            raise
        return spark.createDataFrame([], result_schema).select(*keys, *values)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def transactions_by_day_stream(merged: DataFrame, config: ReportConfig) -> DataFrame:
    """Clean rows with a transaction id per day and merchant, over the fallback range."""
    rows = merged.filter(between_midnights("transaction_date", config.fallback_start, config.fallback_end))
    return rows.groupBy(
        day_of("transaction_date").alias("transaction_day"),
        txn_ops.merchant_name("provider_slug", config).alias("merchant"),
    ).agg(F.count("transaction_id").alias("transaction_count"))


def daily_spend_stream(merged: DataFrame, config: ReportConfig) -> DataFrame:
    """Integer spend and row count per day and merchant over clean rows with a date."""
    return (
        merged.filter(F.col("transaction_date").isNotNull())
        .groupBy(
            day_of("transaction_date").alias("transaction_day"),
            txn_ops.merchant_name("provider_slug", config).alias("merchant"),
        )
        .agg(F.sum("spend_amount").alias("spend_minor"), F.count(F.lit(1)).alias("row_count"))
    )


def spend_by_merchant_stream(merged: DataFrame, config: ReportConfig) -> DataFrame:
    """Integer spend and row count per merchant."""
    return merged.groupBy(txn_ops.merchant_name("provider_slug", config).alias("merchant")).agg(
        F.sum("spend_amount").alias("spend_minor"), F.count(F.lit(1)).alias("row_count")
    )


def active_users_by_month_stream(exports: DataFrame, users: DataFrame, config: ReportConfig) -> DataFrame:
    """Distinct users per month and merchant.

    Exact copies cannot change a distinct user count, so rows go straight to
    one (month, merchant, user) state entry each; the count then adds one
    per new user of the month.
    """
    kept = txn_ops.drop_feed(txn_ops.qualifying_exports(exports, config), config)
    kept = txn_ops.without_testers(kept, tester_ids(users, config))
    kept = kept.filter(between_midnights("transaction_date", config.fallback_start, config.fallback_end))
    firsts = kept.select(
        month_of("transaction_date").alias("transaction_month"),
        txn_ops.merchant_name("provider_slug", config).alias("merchant"),
        "user_id",
    ).dropDuplicates(["transaction_month", "merchant", "user_id"])
    return firsts.groupBy("transaction_month", "merchant").agg(F.count("user_id").alias("user_count"))


def with_spend_labels(totals: DataFrame, config: ReportConfig) -> DataFrame:
    """Total and average spend with display labels from integer totals."""
    total = to_major_units(F.col("spend_minor"), config.minor_units)
    average = F.col("spend_minor").cast("double") / F.col("row_count") / F.lit(float(config.minor_units))
    return totals.select(
        "merchant",
        total.alias("total_spend"),
        money_label(total, config.currency_symbol).alias("total_label"),
        average.alias("average_spend"),
        money_label(average, config.currency_symbol).alias("average_label"),
    )


def with_daily_spend(totals: DataFrame, config: ReportConfig) -> DataFrame:
    return totals.select(
        "transaction_day",
        "merchant",
        to_major_units(F.col("spend_minor"), config.minor_units).alias("total_spend"),
        "row_count",
    )
