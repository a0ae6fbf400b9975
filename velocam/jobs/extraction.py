"""Jobs for the extraction: window and plate filters, dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocam.jobs.common import DAILY, HALF_DAY, tables
from velocam.operators import extract
from velocam.plans.windows import tag_windows

JOIN_DIMENSIONS_SQL = """
SELECT p.passed_at, p.plate, p.speed_measured, p.speed_considered, p.equipment_id, p.lane_id, p.class_id,
       e.serial_no, l.site_id, l.district, s.region_id, s.lat, s.lon, r.region, c.class_code, c.class_desc
FROM passages p
LEFT JOIN equipment e ON e.id = p.equipment_id
LEFT JOIN lanes l ON l.id = p.lane_id
LEFT JOIN sites s ON l.site_id = s.id
LEFT JOIN regions r ON s.region_id = r.id
LEFT JOIN classes c ON c.id = p.class_id"""

PROJECT_EXTRACT_SQL = """
SELECT p.passed_at, p.plate, p.speed_measured, p.speed_considered, s.lat, s.lon, e.serial_no, l.district,
       r.region, c.class_code, c.class_desc
FROM passages p
LEFT JOIN equipment e ON e.id = p.equipment_id
LEFT JOIN lanes l ON l.id = p.lane_id
LEFT JOIN sites s ON l.site_id = s.id
LEFT JOIN regions r ON s.region_id = r.id
LEFT JOIN classes c ON c.id = p.class_id"""

FILTER_DAY_CLOSED_SQL = """
SELECT CAST(CAST(passed_at AS DATE) AS TIMESTAMP) AS window_start, passed_at, plate, speed_measured,
       speed_considered, equipment_id, lane_id, class_id
FROM passages
WHERE passed_at >= TIMESTAMP '2023-02-01 00:00:00' AND passed_at < TIMESTAMP '2023-03-01 00:00:00'
  AND passed_at <= CAST(CAST(passed_at AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59'"""

FILTER_HALF_OPEN_SQL = """
SELECT CAST(CAST(passed_at AS DATE) AS TIMESTAMP)
         + CASE WHEN hour(passed_at) >= 12 THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR END AS window_start,
       passed_at, plate, speed_measured, speed_considered, equipment_id, lane_id, class_id
FROM passages
WHERE passed_at >= TIMESTAMP '2023-02-01 00:00:00' AND passed_at < TIMESTAMP '2023-03-01 00:00:00'"""

FILTER_PLATE_PRESENT_SQL = """
SELECT passed_at, plate, speed_measured, speed_considered, equipment_id, lane_id, class_id
FROM passages WHERE plate IS NOT NULL AND rtrim(plate) <> ''"""

EXTRACT_PASSAGES_SQL = """
SELECT CAST(CAST(p.passed_at AS DATE) AS TIMESTAMP) AS window_start,
       p.passed_at, p.plate, p.speed_measured, p.speed_considered,
       s.lat, s.lon, e.serial_no, l.district, r.region, c.class_code, c.class_desc
FROM passages p
LEFT JOIN equipment e ON e.id = p.equipment_id
LEFT JOIN lanes l ON l.id = p.lane_id
LEFT JOIN sites s ON l.site_id = s.id
LEFT JOIN regions r ON s.region_id = r.id
LEFT JOIN classes c ON c.id = p.class_id
WHERE p.passed_at >= TIMESTAMP '2023-02-01 00:00:00' AND p.passed_at < TIMESTAMP '2023-03-01 00:00:00'
  AND p.passed_at <= CAST(CAST(p.passed_at AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59'
  AND p.plate IS NOT NULL AND rtrim(p.plate) <> ''"""

PASSAGE_SOURCE_COLUMNS = ["passed_at", "plate", "speed_measured", "speed_considered", "equipment_id", "lane_id", "class_id"]


def join_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Every passage with camera serial, lane district, site, region and class."""
    joined = extract.join_dimensions(tables(spark, root))
    return joined.select(
        *PASSAGE_SOURCE_COLUMNS,
        "serial_no",
        "site_id",
        "district",
        "region_id",
        "lat",
        "lon",
        "region",
        "class_code",
        "class_desc",
    )


def project_extract(spark: SparkSession, root: str) -> DataFrame:
    """The eleven extract columns of every passage after the dimension joins."""
    return extract.project_extract(extract.join_dimensions(tables(spark, root)))


def filter_day_closed(spark: SparkSession, root: str) -> DataFrame:
    """Passages inside closed daily windows, tagged with their day."""
    tagged = tag_windows(tables(spark, root).passages, DAILY)
    return tagged.select("window_start", *PASSAGE_SOURCE_COLUMNS)


def filter_half_open(spark: SparkSession, root: str) -> DataFrame:
    """Passages inside half-open 12-hour windows, tagged with the window start."""
    tagged = tag_windows(tables(spark, root).passages, HALF_DAY)
    return tagged.select("window_start", *PASSAGE_SOURCE_COLUMNS)


def filter_plate_present(spark: SparkSession, root: str) -> DataFrame:
    """Passages that carry a plate: not NULL, not empty, not all spaces."""
    return extract.filter_plate_present(tables(spark, root).passages)


def extract_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each daily window's passages with their attributes, rows without a plate dropped."""
    return extract.extract_passages(tables(spark, root), DAILY)
