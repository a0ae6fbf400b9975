"""Jobs for the trajectory stages: gaps, neighbours and distance lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.functions.columns import whole_seconds
from velocam.jobs.common import daily_stages, tables
from velocam.jobs.speeds_sql import (
    COMPLETE,
    COUNTS,
    DISTINCT,
    EDGES,
    PRUNED,
    RESOLVED,
    TRAJECTORY,
    with_daily,
)
from velocam.operators import distances, speed, trajectory
from velocam.operators.clean import PASSAGE_COLUMNS

PASSAGE_LIST = ", ".join(PASSAGE_COLUMNS)
TRAJECTORY_CTES = ",".join([COMPLETE, PRUNED, DISTINCT, COUNTS, TRAJECTORY])
RESOLVED_CTES = ",".join([COMPLETE, PRUNED, DISTINCT, COUNTS, TRAJECTORY, EDGES, RESOLVED])

GAP_SECONDS_SQL = with_daily(
    TRAJECTORY_CTES,
    f" SELECT {PASSAGE_LIST}, (epoch_us(passed_at) - epoch_us(prev_passed_at)) / 1000000.0 AS gap_s FROM trajectory",
)
BACKFILL_GAP_SQL = with_daily(RESOLVED_CTES, f" SELECT {PASSAGE_LIST}, gap_us / 1000000.0 AS gap_s FROM resolved")
TRUNCATE_INTS_SQL = with_daily(RESOLVED_CTES, f" SELECT {PASSAGE_LIST}, passage_count, elapsed_s FROM timed")
NEXT_POSITION_SQL = with_daily(TRAJECTORY_CTES, f" SELECT {PASSAGE_LIST}, next_lat, next_lon FROM trajectory")
JOIN_DISTANCE_FORWARD_SQL = with_daily(RESOLVED_CTES, f" SELECT {PASSAGE_LIST}, forward_m FROM resolved")
JOIN_DISTANCE_REVERSE_SQL = with_daily(
    TRAJECTORY_CTES + "," + EDGES,
    f" SELECT t.{', t.'.join(PASSAGE_COLUMNS)}, e.distance_m AS reverse_m FROM trajectory t"
    " LEFT JOIN edges e ON e.from_lat = t.next_lat AND e.from_lon = t.next_lon"
    " AND e.to_lat = t.lat AND e.to_lon = t.lon",
)
LAG_REVERSE_DISTANCE_SQL = with_daily(RESOLVED_CTES, f" SELECT {PASSAGE_LIST}, back_m FROM resolved")
RESOLVE_DISTANCE_SQL = with_daily(RESOLVED_CTES, f" SELECT {PASSAGE_LIST}, distance_m FROM resolved")

_RESOLVED_COLUMNS = f"{PASSAGE_LIST}, passage_count, distance_m, elapsed_s"
FILTER_ZERO_DISTANCE_SQL = with_daily(
    RESOLVED_CTES, f" SELECT {_RESOLVED_COLUMNS} FROM timed WHERE distance_m IS NULL OR distance_m <> 0"
)
FILTER_OVERSPEED_SQL = with_daily(RESOLVED_CTES, f" SELECT {_RESOLVED_COLUMNS} FROM timed WHERE speed_measured <= 400")
FILTER_ZERO_ELAPSED_SQL = with_daily(RESOLVED_CTES, f" SELECT {_RESOLVED_COLUMNS} FROM timed WHERE elapsed_s <> 0")


def trajectory_rows(spark: SparkSession, root: str) -> DataFrame:
    """Passages of repeat plates with their neighbours; needs no distances."""
    return trajectory.trajectory_rows(daily_stages(spark, root).neighbours)


def resolved_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trajectory rows with neighbours, distances and gaps, before any filter."""
    return speed.resolve(trajectory_rows(spark, root), distances.directed_edges(tables(spark, root).distances))


def gap_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Seconds with fraction since the plate's previous passage; NULL for the first."""
    df = trajectory.gap_micros(trajectory_rows(spark, root))
    return df.select(*PASSAGE_COLUMNS, (F.col("gap_us") / F.lit(1_000_000.0)).alias("gap_s"))


def backfill_gap(spark: SparkSession, root: str) -> DataFrame:
    """Gap since the previous passage, the first passage taking the second's gap."""
    df = trajectory.backfilled_gap_micros(trajectory_rows(spark, root))
    return df.select(*PASSAGE_COLUMNS, (F.col("gap_us") / F.lit(1_000_000.0)).alias("gap_s"))


def truncate_ints(spark: SparkSession, root: str) -> DataFrame:
    """Whole elapsed seconds and the passage count, fractions dropped."""
    df = trajectory.backfilled_gap_micros(trajectory_rows(spark, root))
    return df.select(
        *PASSAGE_COLUMNS, F.col("passage_count").cast("long").alias("passage_count"), whole_seconds(F.col("gap_us")).alias("elapsed_s")
    )


def next_position(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of the plate's next passage in its window."""
    return trajectory_rows(spark, root).select(*PASSAGE_COLUMNS, "next_lat", "next_lon")


def join_distance_forward(spark: SparkSession, root: str) -> DataFrame:
    """Road distance from each passage's camera to the plate's next camera."""
    return resolved_rows(spark, root).select(*PASSAGE_COLUMNS, "forward_m")


def join_distance_reverse(spark: SparkSession, root: str) -> DataFrame:
    """Road distance from the plate's next camera back to the current one."""
    edges = distances.directed_edges(tables(spark, root).distances)
    df = distances.lookup(resolved_rows(spark, root), edges, "next_lat", "next_lon", "lat", "lon", "reverse_m")
    return df.select(*PASSAGE_COLUMNS, "reverse_m")


def lag_reverse_distance(spark: SparkSession, root: str) -> DataFrame:
    """Road distance from each passage's camera back to the previous camera."""
    return resolved_rows(spark, root).select(*PASSAGE_COLUMNS, "back_m")


def resolve_distance(spark: SparkSession, root: str) -> DataFrame:
    """Forward distance to the next camera, else back to the previous one."""
    return resolved_rows(spark, root).select(*PASSAGE_COLUMNS, "distance_m")


def _resolved_columns(df: DataFrame) -> DataFrame:
    return df.select(*PASSAGE_COLUMNS, F.col("passage_count").cast("long").alias("passage_count"), "distance_m", "elapsed_s")


def filter_zero_distance(spark: SparkSession, root: str) -> DataFrame:
    """Resolved rows whose distance is not 0 (NULL distances stay)."""
    return _resolved_columns(speed.filter_zero_distance(resolved_rows(spark, root)))


def filter_overspeed(spark: SparkSession, root: str) -> DataFrame:
    """Resolved rows with a measured speed of at most 400 km/h."""
    return _resolved_columns(speed.filter_overspeed(resolved_rows(spark, root)))


def filter_zero_elapsed(spark: SparkSession, root: str) -> DataFrame:
    """Resolved rows whose whole-second gap is not 0."""
    return _resolved_columns(speed.filter_zero_elapsed(resolved_rows(spark, root)))
