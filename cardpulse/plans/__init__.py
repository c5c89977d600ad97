"""Prepared datasets, reports and whole jobs, as functions of DataFrames."""
