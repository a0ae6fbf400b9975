"""Reference SQL (DuckDB dialect) for the speed transform and its stages.

Each constant is a complete query over the source tables registered as
views under their own names. They restate the transform's definition in
plain SQL with ordinary per-plate windows, so tests can compare the
Spark jobs against an independent formulation.
"""

# Passages of the closed daily windows of February 2023, with attributes.
EXTRACT_DAILY = """
extract AS (
    SELECT CAST(CAST(p.passed_at AS DATE) AS TIMESTAMP) AS window_start,
           p.passed_at, p.plate, p.speed_measured, p.speed_considered,
           s.lat, s.lon, e.serial_no, l.district, r.region, c.class_code, c.class_desc
    FROM passages p
    LEFT JOIN equipment e ON e.id = p.equipment_id
    LEFT JOIN lanes l ON l.id = p.lane_id
    LEFT JOIN sites s ON l.site_id = s.id
    LEFT JOIN regions r ON s.region_id = r.id
    LEFT JOIN classes c ON c.id = p.class_id
    WHERE p.passed_at >= TIMESTAMP '2023-02-01 00:00:00'
      AND p.passed_at < TIMESTAMP '2023-03-01 00:00:00'
      AND p.passed_at <= CAST(CAST(p.passed_at AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59'
      AND p.plate IS NOT NULL AND rtrim(p.plate) <> ''
)"""

# The same with half-open 12-hour windows.
EXTRACT_HALF_DAY = """
extract AS (
    SELECT CAST(CAST(p.passed_at AS DATE) AS TIMESTAMP)
             + CASE WHEN hour(p.passed_at) >= 12 THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR END AS window_start,
           p.passed_at, p.plate, p.speed_measured, p.speed_considered,
           s.lat, s.lon, e.serial_no, l.district, r.region, c.class_code, c.class_desc
    FROM passages p
    LEFT JOIN equipment e ON e.id = p.equipment_id
    LEFT JOIN lanes l ON l.id = p.lane_id
    LEFT JOIN sites s ON l.site_id = s.id
    LEFT JOIN regions r ON s.region_id = r.id
    LEFT JOIN classes c ON c.id = p.class_id
    WHERE p.passed_at >= TIMESTAMP '2023-02-01 00:00:00'
      AND p.passed_at < TIMESTAMP '2023-03-01 00:00:00'
      AND p.plate IS NOT NULL AND rtrim(p.plate) <> ''
)"""

COMPLETE = """
complete AS (
    SELECT * FROM extract
    WHERE passed_at IS NOT NULL AND plate IS NOT NULL AND speed_measured IS NOT NULL
      AND speed_considered IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND serial_no IS NOT NULL AND district IS NOT NULL AND region IS NOT NULL
      AND class_code IS NOT NULL AND class_desc IS NOT NULL
)"""

PRUNED = """
pruned AS (
    SELECT window_start, passed_at, plate, speed_measured,
           replace(lat, ',', '.') AS lat, replace(lon, ',', '.') AS lon,
           serial_no, district, region, class_code, class_desc
    FROM complete
)"""

DISTINCT = """
distinct_passages AS (SELECT DISTINCT * FROM pruned)"""

COUNTS = """
counted AS (
    SELECT *, count(*) OVER (PARTITION BY window_start, plate) AS passage_count
    FROM distinct_passages
)"""

TRAJECTORY = """
trajectory AS (
    SELECT *,
           row_number() OVER w AS i,
           lag(passed_at) OVER w AS prev_passed_at,
           lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
           lead(passed_at) OVER w AS next_passed_at,
           lead(lat) OVER w AS next_lat, lead(lon) OVER w AS next_lon
    FROM counted
    WHERE passage_count >= 2
    WINDOW w AS (PARTITION BY window_start, plate
                 ORDER BY passed_at, lat, lon, serial_no, speed_measured, district, region, class_code, class_desc)
)"""

EDGES = """
edges AS (
    SELECT from_lat, from_lon, to_lat, to_lon, min(distance_m) AS distance_m
    FROM distances WHERE distance_m IS NOT NULL
    GROUP BY from_lat, from_lon, to_lat, to_lon
)"""

RESOLVED = """
resolved AS (
    SELECT t.*, f.distance_m AS forward_m, b.distance_m AS back_m,
           coalesce(f.distance_m, b.distance_m) AS distance_m,
           CASE WHEN t.prev_passed_at IS NULL THEN epoch_us(t.next_passed_at) - epoch_us(t.passed_at)
                ELSE epoch_us(t.passed_at) - epoch_us(t.prev_passed_at) END AS gap_us
    FROM trajectory t
    LEFT JOIN edges f ON f.from_lat = t.lat AND f.from_lon = t.lon AND f.to_lat = t.next_lat AND f.to_lon = t.next_lon
    LEFT JOIN edges b ON b.from_lat = t.lat AND b.from_lon = t.lon AND b.to_lat = t.prev_lat AND b.to_lon = t.prev_lon
),
timed AS (SELECT *, gap_us // 1000000 AS elapsed_s FROM resolved)"""

OUTPUT = """
output AS (
    SELECT window_start, passed_at, plate, speed_measured, lat, lon, serial_no, district, region,
           class_code, class_desc, passage_count,
           CAST(CAST(distance_m AS DECIMAL(18, 0)) / 1000 AS DECIMAL(12, 3)) AS distance_km,
           elapsed_s,
           round_even((CAST(distance_m AS DOUBLE) / elapsed_s) * 3.6 * 1000, 0) / 1000 AS avg_speed_kmh,
           strftime(passed_at, '%H:%M') AS hhmm,
           distance_m
    FROM timed
    WHERE distance_m IS NOT NULL AND distance_m <> 0 AND speed_measured <= 400 AND elapsed_s <> 0
)"""

SPEED_CTES = ",".join([COMPLETE, PRUNED, DISTINCT, COUNTS, TRAJECTORY, EDGES, RESOLVED, OUTPUT])

SPEED_SELECT = """
SELECT window_start, passed_at, plate, speed_measured, lat, lon, serial_no, district, region,
       class_code, class_desc, passage_count, distance_km, elapsed_s, avg_speed_kmh, hhmm
FROM output"""


def with_daily(ctes: str, select: str) -> str:
    """A full query over the daily extract."""
    return "WITH " + EXTRACT_DAILY + "," + ctes + select


def with_half_day(ctes: str, select: str) -> str:
    """A full query over the half-day extract."""
    return "WITH " + EXTRACT_HALF_DAY + "," + ctes + select


PASSAGE_SPEEDS_SQL = with_daily(SPEED_CTES, SPEED_SELECT)
PASSAGE_SPEEDS_HALF_DAY_SQL = with_half_day(SPEED_CTES, SPEED_SELECT)
