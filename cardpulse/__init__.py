"""cardpulse: loyalty-card and payment-card platform reports on Spark.

Reads users, client apps, consents, cards, wallets, links and exported
transactions; removes test accounts, refunds and authorisation-only rows;
and returns the platform's reports as Spark DataFrames.

Layout:

* :mod:`cardpulse.sources` - reading source tables (Parquet, JDBC), extracts
  and stored snapshots.
* :mod:`cardpulse.functions` - column expressions (dates, money, filters).
* :mod:`cardpulse.operators` - joins and building blocks shared by reports.
* :mod:`cardpulse.plans` - prepared datasets, reports and whole jobs.
* :mod:`cardpulse.streaming` - the same reports kept current over streams.
* :mod:`cardpulse.reports` - every report as ``f(spark, folder)``.
"""

from cardpulse.config import DEFAULT_CONFIG, Merchant, ReportConfig, resolve_range

__all__ = ["DEFAULT_CONFIG", "Merchant", "ReportConfig", "resolve_range"]
