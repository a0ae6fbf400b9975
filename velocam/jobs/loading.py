"""Jobs for load state, windows, ids, snapshots and load-level counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocam.functions.columns import SORT_KEY
from velocam.jobs.common import DAILY, HALF_DAY, daily_stages, tables
from velocam.jobs.speeds_sql import SPEED_CTES, with_daily
from velocam.operators import audit, speed
from velocam.operators.clean import PASSAGE_COLUMNS
from velocam.plans import load
from velocam.plans.windows import day_key as day_key_of
from velocam.plans.windows import loaded_days as loaded_days_of
from velocam.plans.windows import pending_starts, pending_windows
from velocam.session import fresh_folder
from velocam.sources import snapshots, target
from velocam.sources.schemas import PUBLISHED_NAMES

PASSAGE_LIST = ", ".join(PASSAGE_COLUMNS)
ORDER_LIST = "plate, passed_at, lat, lon, serial_no, speed_measured, district, region, class_code, class_desc"
OUTPUT_LIST = PASSAGE_LIST + ", passage_count, distance_km, elapsed_s, avg_speed_kmh, hhmm"
PUBLISHED_LIST = ", ".join(f"{engine} AS {published}" for published, engine in PUBLISHED_NAMES[1:])

DAY_KEY_SQL = "SELECT id, CAST(data_hora AS DATE) AS day, strftime(CAST(data_hora AS DATE), '%Y-%m-%d') AS day_text FROM history"
LOADED_DAYS_SQL = "SELECT DISTINCT CAST(data_hora AS DATE) AS day FROM history"
PENDING_DAYS_SQL = """
SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMP) AS window_start,
       CAST(d AS TIMESTAMP) + INTERVAL '23:59:59' AS window_end
FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2023-02-28', INTERVAL 1 DAY) AS g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT CAST(data_hora AS DATE) FROM history)"""
PENDING_HALF_DAYS_SQL = """
SELECT s AS window_start, s + INTERVAL 12 HOUR AS window_end, CAST(s AS DATE) AS day
FROM generate_series(TIMESTAMP '2023-02-01 00:00:00', TIMESTAMP '2023-02-28 12:00:00', INTERVAL 12 HOUR) AS g(s)
WHERE CAST(s AS DATE) NOT IN (SELECT DISTINCT CAST(data_hora AS DATE) FROM history)"""
MAX_ID_SQL = "SELECT coalesce(max(id), 0) AS max_id FROM history"

_PENDING_OUTPUT = (
    "pending_output AS (SELECT * FROM output WHERE CAST(window_start AS DATE) NOT IN "
    "(SELECT DISTINCT CAST(data_hora AS DATE) FROM history))"
)
_NUMBERED = (
    "numbered AS (SELECT (SELECT coalesce(max(id), 0) FROM history) + row_number() OVER "
    f"(ORDER BY window_start, {ORDER_LIST}) AS id, * FROM pending_output)"
)
ASSIGN_IDS_SQL = with_daily(
    SPEED_CTES + "," + _PENDING_OUTPUT + "," + _NUMBERED, f" SELECT id, {OUTPUT_LIST} FROM numbered"
)
PREVIEW_ROWS_SQL = with_daily(
    SPEED_CTES + "," + _PENDING_OUTPUT + "," + _NUMBERED,
    f" SELECT id, {PUBLISHED_LIST} FROM numbered ORDER BY id LIMIT 5",
)
_SNAPSHOT_IDS = (
    f"snapshot_ids AS (SELECT {PASSAGE_LIST}, row_number() OVER (PARTITION BY window_start ORDER BY {ORDER_LIST}) - 1"
    " AS snapshot_id FROM trajectory)"
)
SNAPSHOT_ROW_ID_SQL = with_daily(
    SPEED_CTES + "," + _SNAPSHOT_IDS,
    f" SELECT {OUTPUT_LIST}, snapshot_id FROM output JOIN snapshot_ids USING ({PASSAGE_LIST})",
)
SINK_SNAPSHOT_CSV_SQL = with_daily(
    SPEED_CTES + "," + _SNAPSHOT_IDS,
    f" SELECT window_start, snapshot_id AS id, {PUBLISHED_LIST} FROM output JOIN snapshot_ids USING ({PASSAGE_LIST})",
)
BATCH_TIME_BOUNDS_SQL = with_daily(
    SPEED_CTES,
    " SELECT window_start, min(passed_at) AS first_passed_at, max(passed_at) AS last_passed_at"
    " FROM output GROUP BY window_start",
)
ROW_COUNTS_SQL = with_daily(
    SPEED_CTES,
    " SELECT (SELECT count(*) FROM distances) AS distance_rows, (SELECT count(*) FROM output) AS output_rows",
)




def day_key(spark: SparkSession, root: str) -> DataFrame:
    """Calendar day of every loaded target row, as a date and as text."""
    return day_key_of(tables(spark, root).history)


def loaded_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct calendar days with at least one loaded row."""
    return loaded_days_of(tables(spark, root).history)


def pending_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily windows of the load period whose date has no loaded row."""
    return pending_windows(spark, DAILY, tables(spark, root).history).select("day", "window_start", "window_end")


def pending_half_days(spark: SparkSession, root: str) -> DataFrame:
    """12-hour windows whose calendar date has no loaded row."""
    return pending_windows(spark, HALF_DAY, tables(spark, root).history).select("window_start", "window_end", "day")


def max_id(spark: SparkSession, root: str) -> DataFrame:
    """Highest id already loaded, 0 when nothing is."""
    return tables(spark, root).history.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_id"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Speed rows of pending days with dense target ids after the highest loaded id."""
    t = tables(spark, root)
    starts = pending_starts(spark, DAILY, t.history)
    last_id = target.max_id(t.history)
    frozen = load.freeze(speed.stages(t, DAILY.restricted(starts), in_order=True), rows=speed.kept())
    return load.target_rows(frozen, last_id)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The five lowest-id rows a load would append, under published names."""
    t = tables(spark, root)
    st = speed.stages(t, DAILY.restricted(pending_starts(spark, DAILY, t.history)))
    first = st.output.orderBy(*SORT_KEY).limit(5)
    # Numbering the five rows left after the distributed top-k needs no partitioning.
    number = F.row_number().over(Window.orderBy(*SORT_KEY)) + F.lit(target.max_id(t.history))
    return speed.publish_columns(first.withColumn("id", number.cast("long")), with_id=True)


def snapshot_row_id(spark: SparkSession, root: str) -> DataFrame:
    """Speed rows with their 0-based position among the window's trajectory rows."""
    rows = load.snapshot_rows(load.freeze(daily_stages(spark, root, in_order=True), rows=F.lit(True)))
    return rows.select(*[c for c in rows.columns if c != "snapshot_id"], "snapshot_id")


def sink_snapshot_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write one CSV snapshot per daily window and return the rows read back.

    Without ``path`` the snapshots go to a new folder under the session's
    checkpoint folder.
    """
    path = path or fresh_folder(spark, "snapshots")
    rows = load.snapshot_rows(load.freeze(daily_stages(spark, root, in_order=True), rows=F.lit(True))).withColumnRenamed("snapshot_id", "id")
    snapshots.write_snapshots(speed.publish_columns(rows, with_id=True, keep=["window_start"]), path)
    return snapshots.read_snapshots(spark, path, DAILY)


def batch_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest output passage time of each daily window."""
    return audit.batch_time_bounds(daily_stages(spark, root).output)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the distance table and of the speed output."""
    return audit.row_counts(tables(spark, root).distances, daily_stages(spark, root).output)
