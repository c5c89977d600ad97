"""Calendar helpers: days, months and midnights of zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def midnight(day: dt.date) -> Column:
    """``day`` at 00:00:00 as a zone-less timestamp literal."""
    return F.lit(day).cast(T.TimestampNTZType())


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(ts)


def month_of(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of (year, month); NULL parts give NULL, the year is taken literally."""
    return F.make_date(year, month, F.lit(1))
