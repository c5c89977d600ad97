"""Column expressions shared by the datasets and reports.

Every helper returns a Spark ``Column`` built from built-in functions, so the
work stays inside the JVM and whole-stage code generation.
"""

from cardpulse.functions.dates import day_of, midnight, month_of, month_start
from cardpulse.functions.money import money_label, to_major_units
from cardpulse.functions.predicates import (
    between_days,
    between_midnights,
    created_before,
    in_channels,
    is_tester,
    matches_any,
    not_equal_null_safe,
)

__all__ = [
    "between_days",
    "between_midnights",
    "created_before",
    "day_of",
    "in_channels",
    "is_tester",
    "matches_any",
    "midnight",
    "money_label",
    "month_of",
    "month_start",
    "not_equal_null_safe",
    "to_major_units",
]
