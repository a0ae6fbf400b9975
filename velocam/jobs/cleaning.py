"""Jobs for the cleaning stages: completeness, comma fix, distinct, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.functions.columns import SORT_KEY, decimal_point
from velocam.jobs.common import daily_stages, tables
from velocam.jobs.speeds_sql import COMPLETE, COUNTS, DISTINCT, PRUNED, TRAJECTORY, with_daily
from velocam.operators import clean, ids, trajectory
from velocam.operators.clean import PASSAGE_COLUMNS

PASSAGE_LIST = ", ".join(PASSAGE_COLUMNS)

DROP_INCOMPLETE_SQL = with_daily(COMPLETE, " SELECT * FROM complete")
PRUNE_COLUMNS_SQL = with_daily(COMPLETE + "," + PRUNED, " SELECT * FROM pruned")
DISTINCT_PASSAGES_SQL = with_daily(COMPLETE + "," + PRUNED + "," + DISTINCT, " SELECT * FROM distinct_passages")
COUNT_BY_PLATE_SQL = with_daily(
    COMPLETE + "," + PRUNED + "," + DISTINCT,
    " SELECT window_start, plate, count(*) AS passage_count FROM distinct_passages GROUP BY window_start, plate",
)
FILTER_REPEAT_PLATES_SQL = with_daily(
    COMPLETE + "," + PRUNED + "," + DISTINCT,
    " SELECT window_start, plate, count(*) AS passage_count FROM distinct_passages"
    " GROUP BY window_start, plate HAVING count(*) > 1",
)
JOIN_REPEAT_COUNTS_SQL = with_daily(
    COMPLETE + "," + PRUNED + "," + DISTINCT + "," + COUNTS,
    f" SELECT {PASSAGE_LIST}, passage_count FROM counted WHERE passage_count > 1",
)
SORT_PLATE_TIME_SQL = with_daily(
    COMPLETE + "," + PRUNED + "," + DISTINCT,
    f" SELECT {PASSAGE_LIST}, row_number() OVER (ORDER BY window_start, plate, passed_at, lat, lon, serial_no,"
    " speed_measured, district, region, class_code, class_desc) AS pos FROM distinct_passages",
)
VALIDATE_COORDS_SQL = with_daily(
    COMPLETE + "," + PRUNED + "," + DISTINCT + "," + COUNTS + "," + TRAJECTORY,
    " SELECT window_start, plate, passed_at, lat, lon FROM trajectory"
    " WHERE NOT (regexp_full_match(lat, '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(lon, '[+-]?[0-9]+([.][0-9]+)?'))",
)
DECIMAL_COMMA_SQL = "SELECT id, replace(lat, ',', '.') AS lat, replace(lon, ',', '.') AS lon FROM sites"


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows with none of their eleven value columns missing."""
    return daily_stages(spark, root).complete


def prune_columns(spark: SparkSession, root: str) -> DataFrame:
    """Complete extract rows narrowed to the ten kept columns, in point form."""
    return daily_stages(spark, root).pruned


def decimal_comma(spark: SparkSession, root: str) -> DataFrame:
    """Site coordinates with every decimal comma made a point."""
    sites = tables(spark, root).sites
    return sites.select("id", decimal_point(F.col("lat")).alias("lat"), decimal_point(F.col("lon")).alias("lon"))


def distinct_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per daily window, complete point-form passages deduplicated on the kept columns."""
    return daily_stages(spark, root).distinct


def count_by_plate(spark: SparkSession, root: str) -> DataFrame:
    """Distinct passages per plate in each daily window."""
    return clean.count_by_plate(distinct_passages(spark, root))


def filter_repeat_plates(spark: SparkSession, root: str) -> DataFrame:
    """Plates seen more than once in a daily window, with their counts."""
    return clean.filter_repeat_plates(count_by_plate(spark, root))


def repeat_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trajectory rows (plates with two or more distinct passages) with neighbours."""
    return trajectory.trajectory_rows(daily_stages(spark, root).neighbours)


def join_repeat_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct passages of repeat plates, each with the plate's count."""
    return repeat_rows(spark, root).select(*PASSAGE_COLUMNS, "passage_count")


def sort_plate_time(spark: SparkSession, root: str) -> DataFrame:
    """Distinct passages with their 1-based position in plate and time order."""
    frozen = ids.freeze_sorted(daily_stages(spark, root, in_order=True).distinct, SORT_KEY, dealt=True)
    return ids.positions(frozen, "pos", base=1).select(*PASSAGE_COLUMNS, "pos")


def validate_coords(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-plate passages whose coordinates are not decimal numbers."""
    return clean.invalid_coordinates(repeat_rows(spark, root))
