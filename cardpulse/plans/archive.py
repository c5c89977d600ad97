"""Stitching the older export table in front of the live one.

The live export table replaced an archive table. The cut-over day is the
day of the earliest qualifying live export; archive rows created before
that day are added in front of the live rows. The day is floored, so
archive rows created on the cut-over day itself are lost; the two parts are
appended without merging across them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.operators import transactions as txn_ops
from cardpulse.operators.users import source_tester_ids
from cardpulse.sources.tables import Source


def archive_cutover_day(exports: DataFrame, config: ReportConfig) -> DataFrame:
    """One row: ``cutover_day``, the day of the earliest qualifying live export (NULL if none)."""
    return txn_ops.qualifying_exports(exports, config).agg(F.to_date(F.min("created_at")).alias("cutover_day"))


def transactions_with_archive(source: Source, config: ReportConfig) -> DataFrame:
    """Clean transactions over the live table plus archive rows created before the cut-over.

    The cut-over is a scalar subquery, computed once and compared with every
    archive row; when no live row qualifies, every filtered archive row is
    kept.
    """
    live = source.table("export_transactions")
    cutover = archive_cutover_day(live, config).scalar()
    live_part = txn_ops.merge_copies(txn_ops.qualifying_exports(live, config))
    archive = txn_ops.qualifying_exports(source.table("export_archive"), config).filter(
        F.coalesce(F.col("created_at") < cutover.cast("timestamp_ntz"), F.lit(True))
    )
    archive_part = txn_ops.merge_copies(archive)
    both = live_part.unionByName(archive_part)
    kept = txn_ops.without_testers(txn_ops.drop_feed(both, config), source_tester_ids(source, config))
    return txn_ops.clean_columns(kept, config)
