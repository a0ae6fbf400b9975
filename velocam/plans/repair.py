"""Repair of loaded days whose rows no longer match the passages.

Reads that arrive late, loads that stopped half-way and days that were loaded
twice leave wrong rows in the target, and the incremental load never returns to
a loaded day. The repair finds such days by comparing passage times, derives
their speed rows anew and replaces the days in one step, so a stop at any time
leaves the target either as it was or fully repaired.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.operators import speed
from velocam.operators.trajectory import SkewPolicy
from velocam.plans.load import freeze, target_rows
from velocam.plans.windows import WindowScheme
from velocam.sources import target
from velocam.sources.tables import Tables

log = logging.getLogger(__name__)


def differing_days(loaded: DataFrame, speeds: DataFrame) -> DataFrame:
    """Each ``day`` on which ``loaded`` and ``speeds`` do not have the same times equally often."""
    times = loaded.select(F.col("data_hora").alias("at"), F.lit(1).alias("n"))
    surplus = times.union(speeds.select("passed_at", F.lit(-1))).groupBy("at").agg(F.sum("n").alias("n"))
    return surplus.where("n <> 0").select(F.to_date("at").alias("day")).distinct()


def repair_loaded_days(
    spark: SparkSession,
    tables: Tables,
    target_path: str,
    scheme: WindowScheme,
    policy: SkewPolicy | None = None,
    limit: int = speed.SPEED_LIMIT,
) -> list[date]:
    """Replace the rows of every loaded day of ``scheme`` that is not right; return those days.

    A day is right if its passage times are those of its speed rows. New rows get
    dense ids after the highest one in the target, in the order of a load. Days
    that are right or not loaded stay as they are, so a second repair changes
    nothing. A day that no longer has any speed rows ends up empty.
    """

    def windows_of(days: list[date]) -> WindowScheme:
        return scheme.restricted([start for start in scheme.starts() if start.date() in days])

    # Lists of days hold one value for each day of the scheme at most.
    loaded = [r["day"] for r in target.stored_days(spark, target_path, scheme.first_day, scheme.last_day).collect()]
    if not loaded:
        return []
    speeds = speed.passage_speeds(tables, windows_of(loaded), policy, limit)
    wrong = sorted(r["day"] for r in differing_days(target.read_target(spark, target_path, loaded), speeds).collect())
    log.info("%d of %d loaded days differ from the passages", len(wrong), len(loaded))
    if wrong:
        last_id = target.max_id(target.read_target(spark, target_path))
        frozen = freeze(speed.stages(tables, windows_of(wrong), policy, limit, in_order=True), limit, rows=speed.kept(limit))
        target.replace_days(spark, speed.publish_columns(target_rows(frozen, last_id), with_id=True), target_path, wrong)
    return wrong
