"""Shared settings of the ready-made jobs: the load period and table binding."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from velocam.operators import speed
from velocam.plans.windows import DailyWindows, HalfDayWindows
from velocam.sources.tables import Tables

# The load period of the camera database the jobs are run against.
FIRST_DAY = date(2023, 2, 1)
LAST_DAY = date(2023, 2, 28)

DAILY = DailyWindows(FIRST_DAY, LAST_DAY)
HALF_DAY = HalfDayWindows(FIRST_DAY, LAST_DAY)


def tables(spark: SparkSession, root: str) -> Tables:
    """Bind the source tables stored under ``root``."""
    return Tables.from_folder(spark, root)


def daily_stages(spark: SparkSession, root: str, in_order: bool = False) -> speed.Stages:
    """Every stage of the speed transform over the daily windows."""
    return speed.stages(tables(spark, root), DAILY, in_order=in_order)
