"""Row filters used by the datasets and reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.functions.dates import midnight


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_any(value: Column | str, patterns: Iterable[str]) -> Column:
    """Case-sensitive SQL ``LIKE`` against any pattern; NULL for a NULL value."""
    tests = [_col(value).like(p) for p in patterns]
    if not tests:
        return F.lit(False)
    return reduce(lambda a, b: a | b, tests)


def is_tester(email: Column | str, patterns: Iterable[str]) -> Column:
    """True when the email matches a tester pattern; a NULL email is never a tester."""
    return F.coalesce(matches_any(email, patterns), F.lit(False))


def created_before(ts: Column | str, day: dt.date) -> Column:
    """Timestamp falls on a day before ``day`` (written so it reaches the Parquet scan)."""
    return _col(ts) < midnight(day)


def between_days(day_col: Column | str, start: dt.date, end: dt.date) -> Column:
    """Inclusive range on a date column."""
    return _col(day_col).between(F.lit(start), F.lit(end))


def between_midnights(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    """Inclusive range on a timestamp with both bounds at 00:00:00.

    Of the end day only rows at exactly midnight are kept; NULL drops.
    """
    return _col(ts).between(midnight(start), midnight(end))


def in_channels(channel: Column | str, channels: Iterable[str]) -> Column | None:
    """Channel filter; an empty selection means no filter (returns ``None``)."""
    channels = list(channels)
    if not channels:
        return None
    return _col(channel).isin(channels)


def not_equal_null_safe(value: Column | str, other) -> Column:
    """True unless the value equals ``other``; NULL counts as different."""
    return ~_col(value).eqNullSafe(F.lit(other))
