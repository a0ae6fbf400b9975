"""Jobs for data-quality reports over the sources and the transform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.jobs.cleaning import count_by_plate
from velocam.functions.columns import average_speed, hour_minute, round_half_even_3
from velocam.jobs.common import DAILY, daily_stages, tables
from velocam.jobs.extraction import EXTRACT_PASSAGES_SQL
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
from velocam.jobs.trajectories import resolved_rows
from velocam.operators import audit, distances, speed

EXTRACT_COLUMNS_SQL = [
    "passed_at",
    "plate",
    "speed_measured",
    "speed_considered",
    "lat",
    "lon",
    "serial_no",
    "district",
    "region",
    "class_code",
    "class_desc",
]
_COMPLETE_TEST = " AND ".join(f"{c} IS NOT NULL" for c in EXTRACT_COLUMNS_SQL)
_RESOLVED_CTES = ",".join([COMPLETE, PRUNED, DISTINCT, COUNTS, TRAJECTORY, EDGES, RESOLVED])
_REJECTED = "(distance_m IS NULL OR distance_m = 0 OR speed_measured > 400)"

AUDIT_CLEANING_SQL = f"""
SELECT window_start, count(*) AS rows_before, count(*) FILTER (WHERE {_COMPLETE_TEST}) AS rows_after,
       count(*) - count(*) FILTER (WHERE {_COMPLETE_TEST}) AS rows_dropped
FROM ({EXTRACT_PASSAGES_SQL}) GROUP BY window_start"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT window_start, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM ({EXTRACT_PASSAGES_SQL}) GROUP BY window_start"
    for c in EXTRACT_COLUMNS_SQL
)

AUDIT_REJECTED_ROWS_SQL = with_daily(
    _RESOLVED_CTES, f" SELECT window_start, count(*) FILTER (WHERE {_REJECTED}) AS rejected_rows FROM timed GROUP BY window_start"
)

WINDOW_QUALITY_REPORT_SQL = with_daily(
    _RESOLVED_CTES,
    f""",
front AS (SELECT window_start, count(*) AS extract_rows, count(*) FILTER (WHERE {_COMPLETE_TEST}) AS complete_rows
          FROM extract GROUP BY window_start),
dist AS (SELECT window_start, count(*) AS distinct_rows FROM distinct_passages GROUP BY window_start),
back AS (SELECT window_start, count(*) AS repeat_plate_rows,
                count(*) FILTER (WHERE {_REJECTED}) AS rejected_rows,
                count(*) FILTER (WHERE NOT {_REJECTED} AND elapsed_s = 0) AS zero_gap_rows,
                count(*) FILTER (WHERE NOT {_REJECTED} AND elapsed_s <> 0) AS output_rows,
                min(passed_at) FILTER (WHERE NOT {_REJECTED} AND elapsed_s <> 0) AS first_passed_at,
                max(passed_at) FILTER (WHERE NOT {_REJECTED} AND elapsed_s <> 0) AS last_passed_at
         FROM timed GROUP BY window_start)
SELECT f.window_start, f.extract_rows, f.complete_rows, coalesce(d.distinct_rows, 0) AS distinct_rows,
       coalesce(b.repeat_plate_rows, 0) AS repeat_plate_rows, coalesce(b.rejected_rows, 0) AS rejected_rows,
       coalesce(b.zero_gap_rows, 0) AS zero_gap_rows, coalesce(b.output_rows, 0) AS output_rows,
       b.first_passed_at, b.last_passed_at
FROM front f LEFT JOIN dist d USING (window_start) LEFT JOIN back b USING (window_start)""",
)

DISTANCE_RESOLUTION_BREAKDOWN_SQL = with_daily(
    _RESOLVED_CTES,
    """ SELECT window_start,
       count(*) FILTER (WHERE forward_m IS NOT NULL) AS forward_rows,
       count(*) FILTER (WHERE forward_m IS NULL AND next_passed_at IS NULL AND back_m IS NOT NULL) AS fallback_last_rows,
       count(*) FILTER (WHERE forward_m IS NULL AND prev_passed_at IS NOT NULL AND next_passed_at IS NOT NULL
                        AND back_m IS NOT NULL) AS fallback_interior_rows,
       count(*) FILTER (WHERE distance_m IS NULL) AS no_distance_rows,
       count(*) FILTER (WHERE distance_m = 0) AS zero_distance_rows,
       count(*) FILTER (WHERE speed_measured > 400) AS overspeed_rows,
       count(*) FILTER (WHERE elapsed_s = 0) AS zero_gap_rows,
       count(*) FILTER (WHERE prev_passed_at IS NOT NULL AND passed_at = prev_passed_at) AS tied_rows
FROM timed GROUP BY window_start""",
)

PLATE_SKEW_TOP_SQL = with_daily(
    COMPLETE + "," + PRUNED + "," + DISTINCT,
    " SELECT CAST(row_number() OVER (ORDER BY passage_count DESC, window_start, plate) AS INTEGER) AS rank,"
    " window_start, plate, passage_count FROM (SELECT window_start, plate, count(*) AS passage_count"
    " FROM distinct_passages GROUP BY window_start, plate) ORDER BY passage_count DESC, window_start, plate LIMIT 10",
)

DISTANCE_EDGE_CONFLICTS_SQL = """
SELECT from_lat, from_lon, to_lat, to_lon, count(DISTINCT distance_m) AS distinct_values
FROM distances GROUP BY from_lat, from_lon, to_lat, to_lon HAVING count(DISTINCT distance_m) > 1"""

DUPLICATE_EDGES_SQL = """
SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS edge_rows, count(DISTINCT distance_m) AS distinct_values
FROM distances GROUP BY from_lat, from_lon, to_lat, to_lon HAVING count(*) > 1"""

UNMATCHED_SITE_COORDINATES_SQL = """
SELECT id, replace(lat, ',', '.') AS lat, replace(lon, ',', '.') AS lon FROM sites s
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM distances d
                  WHERE (d.from_lat = replace(s.lat, ',', '.') AND d.from_lon = replace(s.lon, ',', '.'))
                     OR (d.to_lat = replace(s.lat, ',', '.') AND d.to_lon = replace(s.lon, ',', '.')))"""

DANGLING_DIMENSION_KEYS_SQL = """
SELECT 'passages.equipment_id' AS reference, equipment_id AS key_value, count(*) AS referencing_rows
FROM passages WHERE equipment_id IS NOT NULL AND equipment_id NOT IN (SELECT id FROM equipment) GROUP BY equipment_id
UNION ALL
SELECT 'passages.lane_id', lane_id, count(*) FROM passages
WHERE lane_id IS NOT NULL AND lane_id NOT IN (SELECT id FROM lanes) GROUP BY lane_id
UNION ALL
SELECT 'passages.class_id', class_id, count(*) FROM passages
WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM classes) GROUP BY class_id
UNION ALL
SELECT 'lanes.site_id', site_id, count(*) FROM lanes
WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT id FROM sites) GROUP BY site_id
UNION ALL
SELECT 'sites.region_id', region_id, count(*) FROM sites
WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT id FROM regions) GROUP BY region_id"""

LOAD_STATE_BY_DAY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2023-02-28', INTERVAL 1 DAY) AS g(d)),
h AS (SELECT CAST(data_hora AS DATE) AS day, count(*) AS n FROM history GROUP BY 1),
p AS (SELECT CAST(passed_at AS DATE) AS day, count(*) AS n FROM passages
      WHERE passed_at >= TIMESTAMP '2023-02-01' AND passed_at < TIMESTAMP '2023-03-01'
        AND passed_at <= CAST(CAST(passed_at AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59'
      GROUP BY 1)
SELECT days.day, coalesce(h.n, 0) AS history_rows, coalesce(p.n, 0) AS passage_rows, coalesce(h.n, 0) = 0 AS pending
FROM days LEFT JOIN h USING (day) LEFT JOIN p USING (day)"""

DAY_BOUNDARY_LOSSES_SQL = """
SELECT CAST(passed_at AS DATE) AS day, count(*) AS lost_rows FROM passages
WHERE passed_at >= TIMESTAMP '2023-02-01' AND passed_at < TIMESTAMP '2023-03-01'
  AND passed_at > CAST(CAST(passed_at AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59'
GROUP BY 1"""


def audit_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Per daily window: extract rows before and after the missing-value drop."""
    return audit.audit_cleaning(daily_stages(spark, root).extract)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per daily window and extract column: rows with that column missing."""
    return audit.null_profile(daily_stages(spark, root).extract)


def audit_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per daily window: trajectory rows rejected by the distance and speed filters."""
    return audit.audit_rejected_rows(resolved_rows(spark, root))


def window_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per daily window: row counts after every stage, and the output's bounds."""
    st = daily_stages(spark, root)
    return audit.window_quality_report(st.extract, st.resolved_all)


def distance_resolution_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per daily window: how trajectory rows got their distance, and other flags."""
    return audit.distance_resolution_breakdown(resolved_rows(spark, root))


def distance_edge_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Directed pairs of the distance table with more than one distinct distance."""
    return distances.edge_conflicts(tables(spark, root).distances)


def duplicate_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed pairs stored in more than one distance row."""
    return distances.duplicate_edges(tables(spark, root).distances)


def unmatched_site_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose point-form coordinates match no distance endpoint."""
    t = tables(spark, root)
    return distances.unmatched_sites(t.sites, t.distances)


def dangling_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reference keys with no dimension row, and how many rows carry each."""
    return audit.dangling_dimension_keys(tables(spark, root))


def plate_skew_top(spark: SparkSession, root: str) -> DataFrame:
    """The ten plate-days with the most distinct passages."""
    return audit.plate_skew_top(count_by_plate(spark, root))


def load_state_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: loaded rows, passages in its window, and whether it is pending."""
    t = tables(spark, root)
    return audit.load_state_by_day(spark, t.passages, t.history, DAILY)


def day_boundary_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per day: reads in the last second after 23:59:59 that daily windows drop."""
    return audit.day_boundary_losses(tables(spark, root).passages, DAILY)


def segment_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Output passages and their median speed for each directed site pair and hour of day.

    Segments with implausible medians point to wrong road distances or camera
    positions. The pair is the one whose distance the speed rests on: to the
    plate's next site, or to the previous one where that distance is missing.
    """
    kept = speed.quality_filters(daily_stages(spark, root).resolved)
    end = lambda name: F.when(F.col("forward_m").isNotNull(), F.col(f"next_{name}")).otherwise(F.col(f"prev_{name}")).alias(f"to_{name}")
    pair = [F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"), end("lat"), end("lon")]
    hour = F.substring(hour_minute(F.col("passed_at")), 1, 2).cast("int").alias("hour")
    speed_kmh = round_half_even_3(average_speed(F.col("distance_m"), F.col("elapsed_s")))
    return kept.groupBy(*pair, hour).agg(F.count(F.lit(1)).alias("passages"), F.median(speed_kmh).alias("median_speed_kmh"))
