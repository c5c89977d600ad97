"""Money amounts: minor units to pounds, and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_major_units(minor: Column | str, units: int = 100) -> Column:
    """Divide an integer amount of minor units into a double.

    Sums are taken on the integers first and divided last, so the result does
    not depend on how rows were partitioned.
    """
    column = F.col(minor) if isinstance(minor, str) else minor
    return column.cast("double") / F.lit(float(units))


def money_label(amount: Column | str, symbol: str = "£") -> Column:
    """Currency sign, comma thousands separators and two decimals, e.g. ``£1,234.56``.

    ``format_number`` rounds the exact binary value half-to-even, as Python's
    ``'{:,.2f}'`` does.
    """
    return F.concat(F.lit(symbol), F.format_number(amount, 2))
