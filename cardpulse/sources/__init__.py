"""Reading source tables and keeping stored copies of them."""

from cardpulse.sources.tables import DataFrameSource, ParquetSource, SchemaMismatchError, conform

__all__ = ["DataFrameSource", "ParquetSource", "SchemaMismatchError", "conform"]
