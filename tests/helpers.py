"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of tuples, floats rounded, order ignored."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(got, expected) -> None:
    got_bag, expected_bag = as_bag(got), as_bag(expected)
    if got_bag != expected_bag:
        only_got = [r for r in got_bag if r not in expected_bag][:5]
        only_expected = [r for r in expected_bag if r not in got_bag][:5]
        raise AssertionError(
            f"{len(got_bag)} rows vs {len(expected_bag)} expected; "
            f"only in result: {only_got}; only expected: {only_expected}"
        )
