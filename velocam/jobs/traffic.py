"""Jobs on whole journeys, cameras and the feed: trips, jams, cloned and misread plates, missing distances, silences, late reads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from velocam.jobs.cleaning import repeat_rows
from velocam.jobs.common import DAILY, daily_stages, tables
from velocam.jobs.speeds_sql import COMPLETE, COUNTS, DISTINCT, EDGES, PRUNED, with_daily
from velocam.operators import cameras, congestion, distances, forecast, misreads, routes, trips
from velocam.session import fresh_folder
from velocam.streaming import revisions

# Travel times are learned from three weeks and predicted for the fourth.
LEARN_UNTIL = date(2023, 2, 22)

_ORDER = "passed_at, lat, lon, serial_no, speed_measured, district, region, class_code, class_desc"

TRIP_FLOWS_SQL = with_daily(
    COMPLETE + "," + PRUNED + "," + DISTINCT + f""",
marked AS (
    SELECT *, CASE WHEN passed_at <= lag(passed_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM distinct_passages WINDOW w AS (PARTITION BY plate ORDER BY {_ORDER})
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY plate ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS trip FROM marked
),
ends AS (
    SELECT DISTINCT plate, trip, first_value(region) OVER w AS origin_region, last_value(region) OVER w AS destination_region,
           first_value(passed_at) OVER w AS first_at, last_value(passed_at) OVER w AS last_at
    FROM numbered
    WINDOW w AS (PARTITION BY plate, trip ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
moving AS (SELECT plate, trip FROM numbered GROUP BY plate, trip HAVING count(DISTINCT lat || ' ' || lon) > 1)""",
    """
SELECT origin_region, destination_region, CAST(hour(first_at) AS INTEGER) AS start_hour, count(*) AS trips,
       median(epoch_us(last_at) - epoch_us(first_at)) / 1000000 AS median_duration_s
FROM ends JOIN moving USING (plate, trip) GROUP BY ALL""",
)

CLONED_PLATE_SUSPECTS_SQL = with_daily(
    COMPLETE + "," + PRUNED + "," + DISTINCT + "," + EDGES + f""",
legs AS (
    SELECT plate, lat, lon, passed_at, lead(lat) OVER w AS to_lat, lead(lon) OVER w AS to_lon, lead(passed_at) OVER w AS next_at
    FROM distinct_passages WINDOW w AS (PARTITION BY plate ORDER BY {_ORDER})
),
judged AS (
    SELECT l.plate, l.next_at,
           coalesce(e.distance_m > 0 AND e.distance_m * 3600000 > 400 * (epoch_us(next_at) - epoch_us(passed_at)), false) AS impossible
    FROM legs l LEFT JOIN edges e ON e.from_lat = l.lat AND e.from_lon = l.lon AND e.to_lat = l.to_lat AND e.to_lon = l.to_lon
)""",
    """
SELECT plate, count(*) AS passages, count(*) FILTER (impossible) AS impossible_legs,
       min(next_at) FILTER (impossible) AS first_at, max(next_at) FILTER (impossible) AS last_at
FROM judged GROUP BY plate HAVING count(*) FILTER (impossible) > 0""",
)

CONGESTION_EPISODES_SQL = with_daily(
    COMPLETE + "," + PRUNED + "," + DISTINCT + "," + EDGES + f""",
pairs AS (
    SELECT lat AS from_lat, lon AS from_lon, passed_at, lead(lat) OVER w AS to_lat, lead(lon) OVER w AS to_lon,
           epoch_us(lead(passed_at) OVER w) - epoch_us(passed_at) AS leg_us
    FROM distinct_passages WINDOW w AS (PARTITION BY plate ORDER BY {_ORDER})
),
driven AS (
    SELECT pairs.*, time_bucket(INTERVAL 15 MINUTE, passed_at) AS slot FROM pairs JOIN edges USING (from_lat, from_lon, to_lat, to_lon)
    WHERE distance_m > 0 AND distance_m * 3600000 <= 400 * leg_us AND leg_us <= 1800000000
),
usual AS (SELECT from_lat, from_lon, to_lat, to_lon, median(leg_us) AS usual_us FROM driven GROUP BY ALL),
slots AS (SELECT from_lat, from_lon, to_lat, to_lon, slot, count(*) AS legs, median(leg_us) AS slot_us FROM driven GROUP BY ALL),
slow AS (
    SELECT *, slot - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY from_lat, from_lon, to_lat, to_lon ORDER BY slot) AS run
    FROM slots JOIN usual USING (from_lat, from_lon, to_lat, to_lon) WHERE slot_us >= 2 * usual_us
)""",
    """
SELECT from_lat, from_lon, to_lat, to_lon, min(slot) AS started_at, max(slot) + INTERVAL 15 MINUTE AS ended_at,
       CAST(sum(legs) AS BIGINT) AS legs, any_value(usual_us) / 1000000 AS usual_s, max(slot_us) / 1000000 AS worst_s
FROM slow GROUP BY from_lat, from_lon, to_lat, to_lon, run""",
)

MISREAD_PLATE_LINKS_SQL = with_daily(
    COMPLETE + "," + PRUNED + "," + DISTINCT + "," + COUNTS + """,
plates AS (
    SELECT DISTINCT plate, translate(trim(plate, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM distinct_passages
),
masked AS (SELECT plate, k, form[:k - 1] || ' ' || form[k + 1:] AS rest FROM plates, generate_series(1, 40) AS g(k) WHERE k <= length(form)),
alike AS (SELECT DISTINCT a.plate, b.plate AS probable_plate FROM masked a JOIN masked b USING (k, rest) WHERE a.plate <> b.plate)""",
    """
SELECT l.passed_at, l.plate, l.lat, l.lon, a.probable_plate,
       max(o.passed_at) FILTER (o.passed_at < l.passed_at) AS before_at, min(o.passed_at) FILTER (o.passed_at > l.passed_at) AS after_at
FROM counted l JOIN alike a ON a.plate = l.plate JOIN distinct_passages o ON o.plate = a.probable_plate
 AND o.passed_at BETWEEN l.passed_at - INTERVAL 30 MINUTE AND l.passed_at + INTERVAL 30 MINUTE
WHERE l.passage_count = 1 GROUP BY ALL HAVING before_at IS NOT NULL AND after_at IS NOT NULL""",
)

CAMERA_DAY_HEALTH_SQL = """
WITH days AS (
    SELECT e.id AS equipment_id, CAST(d AS DATE) AS day, CAST(d AS TIMESTAMP) AS midnight
    FROM equipment e CROSS JOIN generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2023-02-28', INTERVAL 1 DAY) AS g(d)
),
reads AS (
    SELECT d.equipment_id, d.day, p.passed_at, p.speed_measured > 400 AS overspeed,
           p.passed_at <= d.midnight + INTERVAL '23:59:59' AND p.plate IS NOT NULL AND rtrim(p.plate) <> ''
             AND p.speed_measured IS NOT NULL AND p.speed_considered IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
             AND e.serial_no IS NOT NULL AND l.district IS NOT NULL AND r.region IS NOT NULL
             AND c.class_code IS NOT NULL AND c.class_desc IS NOT NULL AS usable
    FROM days d
    JOIN passages p ON p.equipment_id = d.equipment_id AND p.passed_at >= d.midnight AND p.passed_at < d.midnight + INTERVAL 1 DAY
    LEFT JOIN equipment e ON e.id = p.equipment_id
    LEFT JOIN lanes l ON l.id = p.lane_id
    LEFT JOIN sites s ON l.site_id = s.id
    LEFT JOIN regions r ON s.region_id = r.id
    LEFT JOIN classes c ON c.id = p.class_id
),
moments AS (
    SELECT equipment_id, day, passed_at AS moment FROM reads
    UNION ALL SELECT equipment_id, day, midnight FROM days
    UNION ALL SELECT equipment_id, day, midnight + INTERVAL 1 DAY FROM days
),
silences AS (
    SELECT equipment_id, day, epoch_us(moment) - epoch_us(lag(moment) OVER (PARTITION BY equipment_id, day ORDER BY moment)) AS silence FROM moments
),
longest AS (SELECT equipment_id, day, max(silence) // 1000000 AS longest_silence_s FROM silences GROUP BY equipment_id, day),
counts AS (
    SELECT equipment_id, day, count(*) AS reads, count(*) FILTER (usable) AS usable_reads, count(*) FILTER (overspeed) AS overspeed_reads
    FROM reads GROUP BY equipment_id, day
)
SELECT equipment_id, day, coalesce(reads, 0) AS reads, coalesce(usable_reads, 0) AS usable_reads,
       coalesce(overspeed_reads, 0) AS overspeed_reads, longest_silence_s
FROM longest LEFT JOIN counts USING (equipment_id, day)"""

STREAM_REVISION_LOG_SQL = """
WITH reads AS (
    SELECT CAST(arrived_at AS DATE) AS batch_date, arrived_at, passed_at,
           CASE WHEN passed_at >= TIMESTAMP '2023-02-01' AND passed_at < TIMESTAMP '2023-03-01' AND rtrim(plate) <> ''
                 AND passed_at <= CAST(CAST(passed_at AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59' THEN CAST(passed_at AS DATE) END AS day
    FROM arrivals
),
first_batch AS (SELECT day, min(batch_date) AS first_date FROM reads WHERE day IS NOT NULL GROUP BY day)
SELECT batch_date, count(*) AS reads, count(*) FILTER (day < batch_date) AS late_reads,
       max(epoch_us(arrived_at) - epoch_us(passed_at)) FILTER (day < batch_date) // 1000000 AS max_delay_s,
       coalesce(list_sort(list(DISTINCT day) FILTER (first_date < batch_date)), []) AS recomputed_days
FROM reads LEFT JOIN first_batch USING (day) GROUP BY batch_date"""


def trip_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips from region to region by starting hour, with their median duration."""
    return trips.trip_flows(tables(spark, root), DAILY)


def cloned_plate_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Plates read at two cameras too far apart for the time between."""
    return trips.cloned_plate_suspects(tables(spark, root), DAILY)


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When and where traffic took at least twice its usual time, and for how long."""
    return congestion.congestion_episodes(tables(spark, root), DAILY)


def travel_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How long each vehicle takes to its next camera, predicted and actual."""
    return forecast.travel_time_forecast(congestion.driven_legs(tables(spark, root), DAILY), LEARN_UNTIL)


def misread_plate_links(spark: SparkSession, root: str) -> DataFrame:
    """Single reads of a plate, with the plates they were probably misread from."""
    return misreads.misread_plate_links(daily_stages(spark, root).neighbours)


def missing_distance_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Driven camera pairs without a road distance, with the shortest known way round."""
    return routes.missing_distance_pairs(repeat_rows(spark, root), distances.directed_edges(tables(spark, root).distances))


def camera_day_health(spark: SparkSession, root: str) -> DataFrame:
    """Reads, usable reads, misread speeds and longest silence of every camera on every day."""
    return cameras.camera_day_health(tables(spark, root), DAILY)


def stream_revision_log(spark: SparkSession, root: str) -> DataFrame:
    """Late reads and recomputed windows by date of arrival, from the stream of arrivals."""
    base = fresh_folder(spark, "revision-log")
    # The braces make it a pattern, which a stream needs to read a table that is a single file.
    revisions.start(spark, f"{root}/{{arrivals.parquet}}", DAILY, f"{base}/sums", f"{base}/progress").awaitTermination()
    return revisions.read_log(spark, f"{base}/sums")
