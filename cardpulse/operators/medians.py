"""Exact medians of very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Whole numbers are located by range first: 2^20 neighbouring values make a range.
RANGE_BITS = 20


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``twice_median`` (long): the two middle values of each group added up, or the middle one twice.

    ``value`` holds whole numbers; nulls don't count, and a group without any
    value is left out. Rows are counted per value before anything is ordered.
    A group's ranges of values are ordered by themselves, and then the values
    within the ranges that hold the middle, so no task orders a whole group
    however many different values it has.
    """
    values = df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    ranges = values.groupBy(*keys, F.shiftright("_value", RANGE_BITS).alias("_range")).agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(*keys)
    up_to_here = F.sum("_n").over(group.orderBy("_range"))
    ranges = ranges.select(*keys, "_range", (up_to_here - F.col("_n")).alias("_before"), F.sum("_n").over(group).alias("_all"), "_n")
    lower, upper = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    holds_middle = (F.col("_before") < upper) & (F.col("_before") + F.col("_n") >= lower)
    ranges = ranges.filter(holds_middle).select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_range", "_before", "_all")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    inside = values.join(ranges, [*same, F.shiftright("_value", RANGE_BITS) == F.col("_range")])
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_value"))
    placed = inside.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)
    middle = [F.when(rank.between(F.col("_first"), F.col("_last")), F.col("_value")) for rank in (lower, upper)]
    return placed.groupBy(*keys).agg((F.max(middle[0]) + F.max(middle[1])).alias("twice_median"))
