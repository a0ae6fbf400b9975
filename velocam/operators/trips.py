"""Trips: runs of a plate's passages without a long pause.

A trip can pass midnight, so each plate's passages are taken over the whole
period. Plates with very many reads are cut into time slices (see
:mod:`velocam.operators.trajectory`). Trips are found within each slice, and only
the first and the last one of a slice can go on in another slice: these few
are joined where the pause between them is short enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocam.functions.columns import TRAJECTORY_ORDER, micros_between
from velocam.functions.medians import exact_median
from velocam.operators import distances, speed, trajectory
from velocam.plans.windows import WholePeriod, WindowScheme
from velocam.session import stored
from velocam.sources.tables import Tables

PAUSE_MINUTES = 30


def _merge(parts: DataFrame, *keys: str) -> DataFrame:
    """One row for each trip from rows that hold parts of it."""
    return parts.groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("south_west").alias("south_west"), F.max("north_east").alias("north_east")
    )


def _starts(pause_minutes: int, before: Column, after: Column) -> Column:
    """1 where a trip starts: nothing before, or too long ago."""
    pause = micros_between(before, after)
    return F.when(pause <= pause_minutes * 60_000_000, 0).otherwise(1)


def find_trips(sliced: DataFrame, hot: DataFrame | None, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``plate, first, last, moved`` of every trip in clean passages with a ``_slice``.

    ``first`` and ``last`` are passages (structs in trajectory order), ``moved`` tells
    whether the trip has more than one place. A pause of exactly
    ``pause_minutes`` does not end a trip. Repeated passages change nothing.
    """
    in_order = Window.partitionBy("window_start", "plate", "_slice").orderBy(*TRAJECTORY_ORDER)
    begins = _starts(pause_minutes, F.lag("passed_at").over(in_order), F.col("passed_at"))
    passage, place = F.struct(*TRAJECTORY_ORDER), F.struct("lat", "lon")
    rows = sliced.withColumn("_begins", begins).withColumn("part", F.sum("_begins").over(in_order))
    rows = rows.select("window_start", "plate", "_slice", "part", *[c.alias(n) for n, c in (("first", passage), ("last", passage), ("south_west", place), ("north_east", place))])
    trips = _merge(rows, "window_start", "plate", "_slice", "part")
    if hot is not None:
        slices = Window.partitionBy("window_start", "plate", "_slice")
        split = trips.join(F.broadcast(hot.select("plate", F.lit(True).alias("_hot"))), "plate", "left")
        split = split.withColumn("_edge", F.col("_hot").isNotNull() & ((F.col("part") == 1) | (F.col("part") == F.max("part").over(slices))))
        # At most two rows for each slice.
        along = Window.partitionBy("plate").orderBy("_slice", "part")
        edges = split.where("_edge").withColumn("_begins", _starts(pause_minutes, F.lag("last.passed_at").over(along), F.col("first.passed_at")))
        joined = _merge(edges.withColumn("trip", F.sum("_begins").over(along)), "plate", "trip")
        columns = ["plate", "first", "last", "south_west", "north_east"]
        trips = split.where("NOT _edge").select(*columns).union(joined.select(*columns))
    return trips.select("plate", "first", "last", (F.col("south_west") != F.col("north_east")).alias("moved"))


def trip_flows(tables: Tables, scheme: WindowScheme, policy: trajectory.SkewPolicy | None = None) -> DataFrame:
    """Trips from region to region by starting hour, with their exact median duration.

    Trips that stay at one place are left out; those that return to their
    region count.
    """
    period = speed.stages(tables, WholePeriod(scheme), policy)
    trips = find_trips(period.sliced, period.hot).where("moved").select(
        F.col("first.region").alias("origin_region"),
        F.col("last.region").alias("destination_region"),
        F.hour("first.passed_at").alias("start_hour"),
        micros_between(F.col("first.passed_at"), F.col("last.passed_at")).alias("duration_us"),
    )
    keys = ["origin_region", "destination_region", "start_hour"]
    # The median reads the trips three times.
    return exact_median(stored(trips, "trips"), keys, "duration_us").select(*keys, F.col("rows").alias("trips"), (F.col("median") / 1_000_000).alias("median_duration_s"))


def legs(tables: Tables, scheme: WindowScheme, policy: trajectory.SkewPolicy | None = None) -> DataFrame:
    """Every passage with ``next_lat, next_lon`` of the plate's next one, midnight or not, ``leg_m`` and ``leg_us``.

    ``leg_m`` is the road distance, NULL if it is not known, and ``leg_us`` the time
    between in microseconds. Both are NULL for a plate's last passage.
    """
    period = speed.stages(tables, WholePeriod(scheme), policy)
    found = distances.lookup(period.neighbours, period.lookups.edges, "lat", "lon", "next_lat", "next_lon", "leg_m")
    return found.withColumn("leg_us", micros_between(F.col("passed_at"), F.col("next_passed_at")))


def impossible(limit: int = speed.SPEED_LIMIT) -> Column:
    """Legs whose road distance takes more than ``limit`` km/h, fractions of a second included.

    Legs without a distance, or with none to cover, are possible.
    """
    # metres / (us / 1,000,000) * 3.6 > limit, in whole numbers.
    return (F.col("leg_m") > 0) & (F.col("leg_m") * 3_600_000 > F.col("leg_us") * limit)


def cloned_plate_suspects(tables: Tables, scheme: WindowScheme, limit: int = speed.SPEED_LIMIT, policy: trajectory.SkewPolicy | None = None) -> DataFrame:
    """Plates read at two cameras too far apart for the time between."""
    found = legs(tables, scheme, policy).groupBy("plate").agg(
        F.first("passage_count").alias("passages"),
        F.count_if(impossible(limit)).alias("impossible_legs"),
        F.min(F.when(impossible(limit), F.col("next_passed_at"))).alias("first_at"),
        F.max(F.when(impossible(limit), F.col("next_passed_at"))).alias("last_at"),
    )
    return found.where("impossible_legs > 0")
