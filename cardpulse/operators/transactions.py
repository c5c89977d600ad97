"""Transaction building blocks: the export filters, exact-copy merging and relabelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import not_equal_null_safe, to_major_units
from cardpulse.schemas import TRANSACTION_IDENTITY


def qualifying_exports(exports: DataFrame, config: ReportConfig) -> DataFrame:
    """Export rows of the reported merchants that were exported with a positive spend.

    Exact comparisons: ``'Kumori-Club'`` or ``'exported'`` do not qualify,
    a NULL spend drops. These predicates reach the Parquet scan.
    """
    return exports.filter(
        F.col("provider_slug").isin(list(config.slugs))
        & (F.col("status") == F.lit(config.exported_status))
        & (F.col("spend_amount") > 0)
    )


def merge_copies(exports: DataFrame) -> DataFrame:
    """One row per distinct value of the nine identity columns.

    ``created_at`` is part of the identity, so a re-export of an id with a
    later ``created_at`` stays a separate row. The distinct is aggregated on
    the map side before the shuffle.
    """
    return exports.select(*TRANSACTION_IDENTITY).distinct()


def drop_feed(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Drop rows whose feed type equals the dropped feed exactly; NULL stays."""
    return df.filter(not_equal_null_safe("feed_type", config.dropped_feed_type))


def merchant_name(slug: Column | str, config: ReportConfig) -> Column:
    """Company name of an export slug (whole value only), NULL for other slugs."""
    slug = F.col(slug) if isinstance(slug, str) else slug
    expr = None
    for m in config.merchants:
        expr = (F.when(slug == F.lit(m.slug), F.lit(m.company)) if expr is None
                else expr.when(slug == F.lit(m.slug), F.lit(m.company)))
    return expr if expr is not None else F.lit(None).cast("string")


def without_testers(df: DataFrame, testers: DataFrame) -> DataFrame:
    """Anti join on ``user_id``: rows of unknown or NULL users stay."""
    return df.join(testers, "user_id", "left_anti")


def clean_columns(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Project merged export rows to the clean-transaction columns."""
    return df.select(
        "id",
        "transaction_id",
        "transaction_date",
        merchant_name("provider_slug", config).alias("merchant"),
        to_major_units(F.col("spend_amount"), config.minor_units).alias("spend_amount"),
        F.col("spend_amount").alias("spend_minor"),
        "loyalty_id",
        "user_id",
    )
