"""Trips, jams, cloned and misread plates, missing distances, camera health and late reads, on
small cases derived by hand. All plates, cameras and reads are made up for the test."""

from __future__ import annotations

import heapq
import random
import statistics
from datetime import date, timedelta

import pytest

from tests.builders import at, tables
from velocam.jobs import traffic
from velocam.functions.medians import exact_median
from velocam.operators import cameras, congestion, distances, forecast, misreads, routes, speed, trajectory, trips
from velocam.plans.windows import DailyWindows
from velocam.sources.schemas import ARRIVALS, SOURCE_SCHEMAS
from velocam.streaming import revisions

JUNE = DailyWindows(date(2023, 6, 1), date(2023, 6, 2))
# None leaves all plates whole; with 2, plates of three reads or more are cut into slices.
POLICIES = [None, trajectory.SkewPolicy(split_rows=2)]

DRIVES = [
    # Past midnight: exactly 30 minutes from C to D continue the trip.
    ("2023-06-01 23:20:00", "P1", "A"),
    ("2023-06-01 23:45:00", "P1", "B"),
    ("2023-06-02 00:10:00", "P1", "C"),
    ("2023-06-02 00:40:00", "P1", "D"),
    # A microsecond too late, so a trip of its own.
    ("2023-06-02 01:10:00.000001", "P1", "A"),
    ("2023-06-02 01:20:00", "P1", "B"),
    # Stays at one place.
    ("2023-06-01 23:00:00", "P2", "A"),
    ("2023-06-01 23:10:00", "P2", "A"),
    ("2023-06-01 23:30:00", "P3", "B"),
    ("2023-06-01 23:30:10.500000", "P3", "A"),
    # The last second of a day is in no window.
    ("2023-06-01 23:59:59.500000", "P3", "B"),
]


def drives(spark, rows, **options):
    return tables(spark, [(at(t), plate, site, 50, 43) for t, plate, site in rows], **options)


@pytest.mark.parametrize("policy", POLICIES)
def test_trips_pass_midnight_and_slices(spark, policy):
    # Repeated reads change nothing.
    flows = trips.trip_flows(drives(spark, DRIVES + DRIVES[2:5]), JUNE, policy)
    got = {(r.start_hour, r.trips, r.median_duration_s) for r in flows.collect()}
    # 80 minutes and 10.5 seconds from 23 o'clock; 9 minutes 59.999999 seconds from 1 o'clock.
    assert got == {(23, 2, (4800 + 10.5) / 2), (1, 1, 599.999999)}


@pytest.mark.parametrize("policy", POLICIES)
def test_a_leg_at_the_limit_is_possible(spark, policy):
    rows = [
        # A to B is 1000 m: 9 seconds at 400 km/h.
        ("2023-06-01 08:00:00", "OK", "A"),
        ("2023-06-01 08:00:09", "OK", "B"),
        ("2023-06-01 23:59:55", "X1", "A"),
        ("2023-06-02 00:00:03.999999", "X1", "B"),
        ("2023-06-02 09:00:00", "X1", "B"),
        # B to C at the same instant; C to A has no distance.
        ("2023-06-02 10:00:00", "X1", "B"),
        ("2023-06-02 10:00:00", "X1", "C"),
        ("2023-06-02 10:00:00", "X1", "C"),
        ("2023-06-02 10:00:01", "X1", "A"),
    ]
    found = trips.cloned_plate_suspects(drives(spark, rows), JUNE, policy=policy).collect()
    assert [tuple(r) for r in found] == [("X1", 6, 2, at("2023-06-02 00:00:03.999999"), at("2023-06-02 10:00:00"))]


@pytest.mark.parametrize("policy", POLICIES)
def test_jams_pass_midnight_and_end_without_legs(spark, policy):
    def leg(start, seconds, plate):
        first = at(start)
        return [(first, plate, "A", 50, 43), (first + timedelta(seconds=seconds), plate, "B", 50, 43)]

    starts = [
        # Usual times of 100 seconds.
        *[(f"2023-06-01 08:0{k}:00", 100) for k in range(7)],
        # Slow before and after midnight: exactly twice as long, then the mean of 300 and 400.
        ("2023-06-01 23:45:00", 200),
        ("2023-06-02 00:00:00", 300),
        ("2023-06-02 00:14:59.999999", 400),
        # A quarter-hour without legs lies between, so this is another episode.
        ("2023-06-02 00:30:00", 250),
        # Over 30 minutes: not driven in one go.
        ("2023-06-02 00:45:00", 1801),
    ]
    rows = [row for k, (start, seconds) in enumerate(starts) for row in leg(start, seconds, f"V{k}")]
    # One plate with several reads: back from B to A in 60 seconds.
    rows.append((at("2023-06-01 08:02:40"), "V0", "A", 50, 43))
    found = congestion.congestion_episodes(tables(spark, rows), JUNE, policy=policy).orderBy("started_at").collect()
    assert [tuple(r)[4:] for r in found] == [
        (at("2023-06-01 23:45:00"), at("2023-06-02 00:15:00"), 3, 100.0, 350.0),
        (at("2023-06-02 00:30:00"), at("2023-06-02 00:45:00"), 1, 100.0, 250.0),
    ]


def test_forecasts_use_the_pace_of_the_measured_speed(spark):
    def leg(start, seconds, plate, kmh):
        return [(at(start), plate, "A", kmh, 1), (at(start) + timedelta(seconds=seconds), plate, "B", kmh, 1)]

    # 1000 m from A to B: 50 seconds at 72 km/h, 90 seconds for the few at 40 km/h.
    learned = [(f"2023-06-01 08:{k:02}:00", 50, f"V{k}", 72) for k in range(20)] + [("2023-06-01 09:00:00", 90, "S", 40)]
    # Still on its way at midnight, so neither learned from nor predicted.
    later = [("2023-06-01 23:59:00", 80, "N", 72), ("2023-06-02 08:00:00", 55, "W", 74), ("2023-06-02 09:00:00", 70, "X", 999)]
    legs = lambda rows: congestion.driven_legs(tables(spark, [read for r in rows for read in leg(*r)]), JUNE)
    got = forecast.travel_time_forecast(legs(learned + later), date(2023, 6, 2)).orderBy("started_at").collect()
    assert [(r.plate, r.actual_s, r.predicted_s) for r in got] == [("W", 55.0, 50.0), ("X", 70.0, 50.0)]
    # Nothing to learn from: 1000 m at 40 km/h.
    assert [r.predicted_s for r in forecast.travel_time_forecast(legs(later[1:]), date(2023, 6, 2)).collect()] == [90.0, 90.0]


def test_forecasts_beat_the_usual_time_of_the_pair(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = traffic.travel_time_forecast(spark, root).toPandas()
    legs = congestion.driven_legs(traffic.tables(spark, root), traffic.DAILY).toPandas()
    pair = distances.PAIR
    past = legs[legs.next_passed_at < str(traffic.LEARN_UNTIL)]
    ahead = legs[legs.passed_at >= str(traffic.LEARN_UNTIL)].merge(past.groupby(pair).leg_us.median().rename("usual"), on=pair, how="left")
    usual = ahead.usual.fillna(ahead.leg_m * (past.leg_us / past.leg_m).median())
    plain = ((usual - ahead.leg_us).abs() / ahead.leg_us).median()
    assert len(found) == len(ahead) > 1000 and found.predicted_s.gt(0).all()
    assert ((found.predicted_s - found.actual_s).abs() / found.actual_s).median() <= 0.7 * plain


def test_single_reads_are_linked_to_alike_plates_around_them(spark):
    rows = [
        # One letter differs; exactly 30 minutes before, in the day before, and a microsecond after.
        ("2023-06-01 23:40:00", "ABC1234", "A"),
        ("2023-06-02 00:10:00", "ABC1Z34", "B"),
        ("2023-06-02 00:10:00", "ABC1234", "B"),
        ("2023-06-02 00:10:00.000001", "ABC1234", "C"),
        # Alike by case and outer spaces only.
        ("2023-06-02 00:00:00", " abc1z34 ", "C"),
        ("2023-06-02 00:20:00", " abc1z34 ", "C"),
        # Another length, two places, and an accent that keeps its case.
        *[(f"2023-06-02 00:{m}:00", plate, "A") for m in ("05", "15") for plate in ("ABC1Z345", "ABD1Z35")],
        ("2023-06-02 10:00:00", "É1", "A"),
        *[(f"2023-06-02 {t}:00", "é2", "A") for t in ("09:59", "10:01")],
        # Too late by a microsecond.
        ("2023-06-02 15:00:00", "XYZ9", "A"),
        *[(f"2023-06-02 {t}", "XYZ8", "A") for t in ("14:59:00", "15:30:00.000001")],
    ]
    links = misreads.misread_plate_links(speed.stages(drives(spark, rows), JUNE).neighbours).collect()
    lone = at("2023-06-02 00:10:00")
    assert sorted((r.passed_at, r.plate, r.probable_plate, r.before_at, r.after_at) for r in links) == [
        (lone, "ABC1Z34", " abc1z34 ", at("2023-06-02 00:00:00"), at("2023-06-02 00:20:00")),
        (lone, "ABC1Z34", "ABC1234", at("2023-06-01 23:40:00"), at("2023-06-02 00:10:00.000001")),
    ]


def test_plates_that_were_never_out_together_are_not_paired(spark):
    reads = lambda rows: spark.createDataFrame([(plate, at(f"2023-06-01 {t}")) for plate, t in rows], "plate string, passed_at timestamp_ntz")
    single = reads([("AB1", "10:10:00")])
    others = reads([
        ("AB1", "10:10:00"), ("AB2", "09:45:00"), ("AB2", "10:35:00"), ("AB3", "10:05:00"), ("AB3", "10:15:00"),
        # Hours apart, and on one side only.
        ("AB4", "19:00:00"), ("AB4", "19:30:00"), ("AB5", "09:45:00"),
    ])
    pairs = misreads.alike_plates(single, others, 30 * 60_000_000).collect()
    assert sorted(tuple(r) for r in pairs) == [("AB1", "AB2"), ("AB1", "AB3")]


def test_missing_pairs_get_the_shortest_way_round(spark):
    # Roads: A-B 1000, B-C 3000, C-D 500 and back to A only from B.
    rows = [(f"2023-06-01 0{k}:00:00", "V", site) for k, site in enumerate("ADBDAA")] + [("2023-06-02 08:00:00", "V", "A"), ("2023-06-02 09:00:00", "V", "D")]
    source = drives(spark, rows)
    stages = speed.stages(source, JUNE)
    found = routes.missing_distance_pairs(trajectory.trajectory_rows(stages.neighbours), distances.directed_edges(source.distances))
    got = {(r.from_lat, r.to_lat): (r.legs, r.detour_m) for r in found.collect()}
    a, b, d = "-19.90", "-19.91", "-19.93"
    assert got == {(a, d): (2, 4500), (b, d): (1, 3500), (d, b): (1, None), (d, a): (1, None)}


def test_shortest_ways_match_a_plain_search(spark):
    choose = random.Random(4)
    points = [(str(i), f"{i}.0") for i in range(14)]
    edges = [(*choose.choice(points), *choose.choice(points), choose.choice([0, 1, 2, 5, 40, 41, 90, None, -7])) for _ in range(34)]
    plain: dict = {}
    for *pair, metres in edges:
        if metres is not None and metres >= 0:
            plain.setdefault(tuple(pair[:2]), []).append((tuple(pair[2:]), metres))
    expected = {}
    for start in points[:6]:
        heap, done = [(m, end) for end, m in plain.get(start, [])], {}
        heapq.heapify(heap)
        while heap:
            metres, point = heapq.heappop(heap)
            if point not in done:
                done[point] = metres
                for end, more in plain.get(point, []):
                    heapq.heappush(heap, (metres + more, end))
        expected |= {(*start, *end): metres for end, metres in done.items()}
    roads = spark.createDataFrame(edges, "from_lat string, from_lon string, to_lat string, to_lon string, distance_m long")
    starts = spark.createDataFrame(points[:6], "from_lat string, from_lon string")
    assert {tuple(r)[:4]: r.distance_m for r in routes.shortest_ways(roads, starts).collect()} == expected


def test_silent_days_and_the_longest_silence(spark):
    rows = [
        (at("2023-06-01 06:00:00"), "V", "A", 50, 43),
        (at("2023-06-01 06:00:00"), "V", "A", 50, 43),
        (at("2023-06-01 17:59:59.900000"), "", "A", 500, 43),
        (at("2023-06-01 23:59:59.500000"), "V", "A", None, 43),
        (at("2023-06-03 00:00:00"), "V", "A", 50, 43),
    ]
    source = tables(spark, rows)
    source = source.replace(equipment=spark.createDataFrame([(1, "S"), (2, None)], SOURCE_SCHEMAS["equipment"]))
    got = {(r.equipment_id, r.day.day): tuple(r)[2:] for r in cameras.camera_day_health(source, JUNE).collect()}
    assert got == {(1, 1): (4, 2, 1, 43199), (1, 2): (0, 0, 0, 86400), (2, 1): (0, 0, 0, 86400), (2, 2): (0, 0, 0, 86400)}


def test_exact_medians_of_small_groups(spark):
    choose = random.Random(2)
    values = [(k, choose.randrange(0, 60)) for k in range(12) for _ in range(k + 1)] + [(3, None)]
    found = exact_median(spark.createDataFrame(values, "k int, v long"), ["k"], "v", step=10).collect()
    groups = {k: [v for j, v in values if j == k and v is not None] for k in range(12)}
    assert {r.k: (r.rows, r.median) for r in found} == {k: (len(g), statistics.median(g)) for k, g in groups.items()}


ARRIVED = [
    # arrived, passed, plate
    ("2023-06-01 10:00:00", "2023-06-01 09:59:00", "V1"),
    ("2023-06-01 11:00:00", "2023-06-01 10:59:00", "  "),
    ("2023-06-02 00:00:30", "2023-06-01 23:59:40.500000", "V1"),
    ("2023-06-02 00:00:40", "2023-06-01 23:59:59.500000", "V1"),
    ("2023-06-02 08:00:00", "2023-06-02 07:59:00", "V2"),
    ("2023-06-04 08:00:00", "2023-06-01 08:00:00", "V3"),
    ("2023-06-04 08:00:01", "2023-06-02 08:00:00", "V3"),
    ("2023-06-05 08:00:01", None, "V3"),
]
LOG = [
    (date(2023, 6, 1), 2, 0, None, []),
    (date(2023, 6, 2), 3, 1, 49, [date(2023, 6, 1)]),
    (date(2023, 6, 4), 2, 2, 3 * 86400, [date(2023, 6, 1), date(2023, 6, 2)]),
    (date(2023, 6, 5), 1, 0, None, []),
]


def test_the_log_does_not_depend_on_files_or_stops(spark, workdir):
    rows = [(k, at(a), p and at(p), plate) for k, (a, p, plate) in enumerate(ARRIVED)]
    # The newest reads come first, and dates are spread over files and runs.
    for part in (rows[5:], rows[0:5:2], rows[1:5:2]):
        spark.createDataFrame(part, ARRIVALS).coalesce(1).write.mode("append").parquet(f"{workdir}/incoming")
        revisions.start(spark, f"{workdir}/incoming", JUNE, f"{workdir}/sums", f"{workdir}/progress", 1).awaitTermination()
    log = revisions.read_log(spark, f"{workdir}/sums").orderBy("batch_date")
    assert [tuple(r) for r in log.collect()] == LOG
    # Nothing new has arrived, so nothing is counted again.
    revisions.start(spark, f"{workdir}/incoming", JUNE, f"{workdir}/sums", f"{workdir}/progress").awaitTermination()
    assert [tuple(r) for r in log.collect()] == LOG
    assert revisions.read_log(spark, f"{workdir}/nothing").collect() == []


def test_the_parts_of_the_log_are_summed_by_separate_tasks(spark, workdir):
    row = ("2023-06-02 00:00:05", "2023-06-01 23:59:50", "AAA1111")
    reads = spark.createDataFrame([row], "arrived_at string, passed_at string, plate string").selectExpr(
        "1L AS id", "CAST(arrived_at AS timestamp_ntz) AS arrived_at", "CAST(passed_at AS timestamp_ntz) AS passed_at", "plate"
    )
    reads.coalesce(1).write.parquet(f"{workdir}/arrivals")
    scheme = DailyWindows(date(2023, 6, 1), date(2023, 6, 2))
    query = revisions.start(spark, f"{workdir}/arrivals", scheme, f"{workdir}/sums", f"{workdir}/progress")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert max(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
