"""Cleaning: drop incomplete rows, fix decimal commas, deduplicate, count.

A NULL in any of the eleven extract columns removes the row, including
``speed_considered``, which is never output. Coordinates then take a
decimal point, the considered speed is dropped, and rows equal on the ten
kept columns (window included) collapse into one distinct passage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.columns import decimal_point, is_decimal_number
from velocam.operators.extract import EXTRACT_COLUMNS

KEPT_COLUMNS = [c for c in EXTRACT_COLUMNS if c != "speed_considered"]
PASSAGE_COLUMNS = ["window_start", *KEPT_COLUMNS]


def complete(cols: list[str]):
    """A predicate true when none of ``cols`` is NULL.

    Written as plain ``IS NOT NULL`` conjuncts so the optimizer can see that
    the dimension joins upstream are effectively inner joins.
    """
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def drop_incomplete(extract: DataFrame) -> DataFrame:
    """Extract rows with no missing value in any of the eleven columns."""
    return extract.where(complete(EXTRACT_COLUMNS))


def prune_columns(complete_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Narrow to the ten kept columns with coordinates in point form.

    ``keep`` names helper columns carried along after them.
    """
    return complete_rows.select(
        "window_start",
        "passed_at",
        "plate",
        "speed_measured",
        decimal_point(F.col("lat")).alias("lat"),
        decimal_point(F.col("lon")).alias("lon"),
        "serial_no",
        "district",
        "region",
        "class_code",
        "class_desc",
        *(keep or []),
    )


def distinct_passages(pruned: DataFrame) -> DataFrame:
    """One row per distinct combination of the kept columns and the window."""
    return pruned.select(*PASSAGE_COLUMNS).distinct()


def count_by_plate(passages: DataFrame) -> DataFrame:
    """Distinct passages per plate and window; plates compare as exact text."""
    return passages.groupBy("window_start", "plate").agg(F.count(F.lit(1)).alias("passage_count"))


def filter_repeat_plates(counts: DataFrame) -> DataFrame:
    """Plates seen more than once in their window."""
    return counts.where(F.col("passage_count") > 1)


def invalid_coordinates(trajectory_rows: DataFrame) -> DataFrame:
    """Rows whose point-form latitude or longitude is not a decimal number."""
    bad = ~(is_decimal_number(F.col("lat")) & is_decimal_number(F.col("lon")))
    return trajectory_rows.where(bad).select("window_start", "plate", "passed_at", "lat", "lon")


def require_numeric_coordinates(trajectory_rows: DataFrame) -> DataFrame:
    """Fail the job when a trajectory row carries a non-numeric coordinate.

    The check sits in a filter over ``passage_count``, so it is evaluated on
    every trajectory row and never on single-passage plates, and the
    optimizer cannot prune or push it below the count.
    """
    ok = is_decimal_number(F.col("lat")) & is_decimal_number(F.col("lon"))
    failure = F.raise_error(
        F.concat(
            F.lit("non-numeric coordinate on plate "),
            F.col("plate"),
            F.lit(" at "),
            F.col("passed_at").cast("string"),
            F.lit(": "),
            F.coalesce(F.col("lat"), F.lit("NULL")),
            F.lit(", "),
            F.coalesce(F.col("lon"), F.lit("NULL")),
        )
    )
    check = F.when(F.col("passage_count") < 2, F.lit(True)).when(ok, F.lit(True)).otherwise(failure.cast("boolean"))
    return trajectory_rows.where(check)
