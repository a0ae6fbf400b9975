"""Jams: stretches of time in which a pair of cameras takes much longer than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocam.functions.columns import micros_between, ntz
from velocam.functions.medians import exact_median
from velocam.operators import speed, trajectory, trips
from velocam.operators.distances import PAIR
from velocam.plans.windows import WindowScheme
from velocam.session import stored
from velocam.sources.tables import Tables

SLOT_MINUTES = 15


def driven_legs(tables: Tables, scheme: WindowScheme, limit: int = speed.SPEED_LIMIT, policy: trajectory.SkewPolicy | None = None) -> DataFrame:
    """``passed_at, next_passed_at, plate, speed_measured, PAIR, leg_m, leg_us`` of legs that were driven in one go.

    These have a road distance above 0, are possible at ``limit`` km/h and last no
    longer than the pause that ends a trip.
    """
    direct = (F.col("leg_m") > 0) & ~trips.impossible(limit) & (F.col("leg_us") <= trips.PAUSE_MINUTES * 60_000_000)
    points = [F.col(c).alias(name) for c, name in zip(["lat", "lon", "next_lat", "next_lon"], PAIR)]
    return trips.legs(tables, scheme, policy).where(direct).select(
        "passed_at", "next_passed_at", "plate", "speed_measured", *points, "leg_m", "leg_us"
    )


def congestion_episodes(
    tables: Tables, scheme: WindowScheme, slowdown: float = 2, limit: int = speed.SPEED_LIMIT, policy: trajectory.SkewPolicy | None = None
) -> DataFrame:
    """Runs of quarter-hours in which a pair's median travel time is at least ``slowdown`` times its usual one.

    A leg counts in the quarter-hour it starts in; a quarter-hour without legs ends
    an episode, midnight does not. Medians are exact.
    """
    slot = F.floor(micros_between(ntz(scheme.span_start), F.col("passed_at")) / (SLOT_MINUTES * 60_000_000))
    # Written once, as each median reads the legs twice.
    legs = stored(driven_legs(tables, scheme, limit, policy).select(*PAIR, slot.alias("slot"), "leg_us"), "legs")
    usual = exact_median(legs, PAIR, "leg_us").select(*PAIR, F.col("median").alias("usual"))
    slots = exact_median(legs, [*PAIR, "slot"], "leg_us")
    slow = slots.join(usual, PAIR).where(F.col("median") >= F.col("usual") * slowdown)
    # Successive slots minus their rank are equal. A pair has no more rows here than the period has slots.
    run = F.col("slot") - F.row_number().over(Window.partitionBy(*PAIR).orderBy("slot"))

    def start_of(number):
        return ntz(scheme.span_start) + F.make_dt_interval(mins=(number * SLOT_MINUTES).cast("int"))

    return slow.withColumn("run", run).groupBy(*PAIR, "run").agg(
        start_of(F.min("slot")).alias("started_at"),
        start_of(F.max("slot") + 1).alias("ended_at"),
        F.sum("rows").alias("legs"),
        (F.first("usual") / 1_000_000).alias("usual_s"),
        (F.max("median") / 1_000_000).alias("worst_s"),
    ).drop("run")
