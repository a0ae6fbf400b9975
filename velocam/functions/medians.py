"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _middle(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows of ``counts`` (``keys, value, n``) that hold one of a group's middle ranks ``lower, upper``."""
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy(value))
    placed = counts.withColumn("_upto", upto).withColumn("_before", F.col("_upto") - F.col("n"))
    return placed.where("(lower > _before AND lower <= _upto) OR (upper > _before AND upper <= _upto)")


def exact_median(rows: DataFrame, keys: list[str], value: str, step: int = 1_000_000) -> DataFrame:
    """``keys``, the number of rows and the exact ``median`` of the whole-number column ``value``.

    For an even number of rows the median is the mean of the two middle values.
    Rows with a NULL ``value`` are ignored; ``keys`` must not be NULL.

    Neither values nor groups are collected. Values are first counted by
    ranges of ``step``, which tells the ranges that the middle values are in, and
    only values of these are then counted one by one. So a task holds a group's
    ranges, and the distinct values of two of them, however many rows there are.
    """
    known = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    group = Window.partitionBy(*keys)
    ranges = known.groupBy(*keys, F.floor(F.col("_value") / step).alias("_range")).agg(F.count(F.lit(1)).alias("n"))
    ranges = ranges.withColumn("rows", F.sum("n").over(group))
    ranges = ranges.withColumns({"lower": F.floor((F.col("rows") + 1) / 2), "upper": F.floor(F.col("rows") / 2) + 1})
    wanted = _middle(ranges, keys, "_range").select(*keys, "_range", "rows", F.col("lower") - F.col("_before"), F.col("upper") - F.col("_before"))
    wanted = wanted.toDF(*keys, "_range", "rows", "lower", "upper")
    near = known.withColumn("_range", F.floor(F.col("_value") / step)).join(wanted, [*keys, "_range"])
    exact = near.groupBy(*keys, "_range", "rows", "lower", "upper", "_value").agg(F.count(F.lit(1)).alias("n"))
    middle = _middle(exact, [*keys, "_range"], "_value")
    # With one middle value, or two equal ones, a single row is left.
    return middle.groupBy(*keys).agg(F.first("rows").alias("rows"), ((F.min("_value") + F.max("_value")) / 2).alias("median"))
