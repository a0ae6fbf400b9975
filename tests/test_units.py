"""Unit cases for window edges, text matching, rounding, errors and load state.

Plates, coordinates and distances are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import at, tables
from velocam.functions.columns import DECIMAL_NUMBER, hour_minute, metres_to_km, micros_between, round_half_even_3, average_speed, seconds_between
from velocam.operators import speed
from velocam.operators.distances import edge_conflicts
from velocam.plans.windows import DailyWindows, HalfDayWindows, pending_windows, tag_windows

JUNE = DailyWindows(date(2023, 6, 1), date(2023, 6, 2))
JUNE_HALVES = HalfDayWindows(date(2023, 6, 1), date(2023, 6, 2))


def _times(spark, *stamps):
    return spark.createDataFrame([(at(s),) for s in stamps], "passed_at timestamp_ntz")


def test_last_second_of_a_day(spark):
    df = _times(spark, "2023-06-01 23:59:59", "2023-06-01 23:59:59.500000", "2023-06-02 00:00:00")
    daily = sorted(r.passed_at for r in tag_windows(df, JUNE).collect())
    assert daily == [at("2023-06-01 23:59:59"), at("2023-06-02 00:00:00")]
    halves = tag_windows(df, JUNE_HALVES).collect()
    assert len(halves) == 3


def test_noon_starts_the_second_half(spark):
    rows = tag_windows(_times(spark, "2023-06-01 12:00:00", "2023-06-01 11:59:59.999999"), JUNE_HALVES).collect()
    got = {r.passed_at: r.window_start for r in rows}
    assert got[at("2023-06-01 12:00:00")] == at("2023-06-01 12:00:00")
    assert got[at("2023-06-01 11:59:59.999999")] == at("2023-06-01 00:00:00")


def test_outside_range_and_null_times_are_in_no_window(spark):
    df = spark.createDataFrame([(at("2000-01-01 00:01:40"),), (None,), (at("2023-06-03 00:00:00"),)], "passed_at timestamp_ntz")
    assert tag_windows(df, JUNE).count() == 0
    assert tag_windows(df, JUNE_HALVES).count() == 0


def test_window_tables(spark):
    assert JUNE.windows(spark).count() == 2
    halves = JUNE_HALVES.windows(spark).orderBy("window_start").collect()
    assert [r.window_start for r in halves] == [
        at("2023-06-01 00:00:00"),
        at("2023-06-01 12:00:00"),
        at("2023-06-02 00:00:00"),
        at("2023-06-02 12:00:00"),
    ]
    assert halves[0].window_end == at("2023-06-01 12:00:00")


def test_coordinates_match_as_text(spark):
    # The site reads -19,90 but the edge is keyed -19.9: no match.
    sites = {"A": ("-19,90", "-43,90"), "B": ("-19,91", "-43,91")}
    t = tables(
        spark,
        [(at("2023-06-01 08:00:00"), "P1", "A", 50, 45), (at("2023-06-01 08:01:00"), "P1", "B", 50, 45)],
        edges=[],
        sites=sites,
    )
    edge = (1, "A", "-19.9", "-43.9", "B", "-19.91", "-43.91", "", "", "", 1000, "", 60)
    t = t.replace(distances=spark.createDataFrame([edge], t.distances.schema))
    assert speed.passage_speeds(t, JUNE).count() == 0


def test_non_numeric_coordinate_on_a_repeat_plate_fails(spark):
    sites = {"A": ("abc", "-43,90"), "B": ("-19,91", "-43,91")}
    rows = [(at("2023-06-01 08:00:00"), "P1", "A", 50, 45), (at("2023-06-01 08:01:00"), "P1", "B", 50, 45)]
    with pytest.raises(Exception, match="non-numeric coordinate"):
        speed.passage_speeds(tables(spark, rows, edges=[], sites=sites), JUNE).collect()
    # A single passage is never checked.
    assert speed.passage_speeds(tables(spark, rows[:1], edges=[], sites=sites), JUNE).count() == 0


def test_a_line_break_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("-19.9",), ("-19.9\n",), ("+1",), ("1.",), ("",)], "c string")
    assert [r.c for r in rows.where(F.col("c").rlike(DECIMAL_NUMBER)).collect()] == ["-19.9", "+1"]


def test_conflicting_pairs_are_reported(spark):
    edges = [("A", "B", 1000), ("A", "B", 1001), ("B", "A", 5), ("B", "A", 5)]
    found = edge_conflicts(tables(spark, [], edges=edges).distances).collect()
    assert [(r.from_lat, r.to_lat, r.distinct_values) for r in found] == [("-19.90", "-19.91", 2)]


def test_conflicting_distances_fail(spark):
    rows = [(at("2023-06-01 08:00:00"), "P1", "A", 50, 45), (at("2023-06-01 08:01:00"), "P1", "B", 50, 45)]
    t = tables(spark, rows, edges=[("A", "B", 1000), ("A", "B", 1100)])
    with pytest.raises(Exception, match="conflicting road distances"):
        speed.passage_speeds(t, JUNE).collect()


def test_rounding_is_half_even_after_scaling(spark):
    df = spark.createDataFrame([(1073, 480), (1000, 70), (1200, 120)], "d long, s long")
    got = [r.v for r in df.select(round_half_even_3(average_speed(F.col("d"), F.col("s"))).alias("v")).collect()]
    assert got == [8.047, 51.429, 36.0]


def test_kilometres_and_time_of_day(spark):
    df = spark.createDataFrame([(1200, at("2023-06-01 13:05:59.999999")), (7, at("2023-06-01 00:07:00"))], "d long, t timestamp_ntz")
    rows = df.select(metres_to_km(F.col("d")).alias("km"), hour_minute(F.col("t")).alias("hm")).collect()
    assert [(str(r.km), r.hm) for r in rows] == [("1.200", "13:05"), ("0.007", "00:07")]


def test_gaps_ignore_the_session_time_zone(spark):
    # 02:30 does not exist in New York on 2023-03-12; zone-less times must not care.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(at("2023-03-12 01:59:00"), at("2023-03-12 02:30:00.5"))], "a timestamp_ntz, b timestamp_ntz")
        assert df.select(micros_between(F.col("a"), F.col("b")).alias("us")).first().us == 1_860_500_000
        assert df.select(seconds_between(F.col("a"), F.col("b")).alias("s")).first().s == 1_860
        assert df.select(hour_minute(F.col("b")).alias("hm")).first().hm == "02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_empty_history_makes_every_window_pending(spark):
    empty = spark.createDataFrame([], "id long, data_hora timestamp_ntz")
    assert pending_windows(spark, JUNE, empty).count() == 2
    assert pending_windows(spark, JUNE_HALVES, empty).count() == 4


def test_a_loaded_morning_skips_both_halves(spark):
    history = spark.createDataFrame([(1, datetime(2023, 6, 1, 9, 0))], "id long, data_hora timestamp_ntz")
    pending = [r.window_start for r in pending_windows(spark, JUNE_HALVES, history).orderBy("window_start").collect()]
    assert pending == [at("2023-06-02 00:00:00"), at("2023-06-02 12:00:00")]
    assert [r.day for r in pending_windows(spark, JUNE, history).collect()] == [date(2023, 6, 2)]


def test_jdbc_window_predicates():
    from velocam.sources.tables import window_predicates

    daily = window_predicates("t", [datetime(2023, 2, 1)], 24, closed_daily=True)
    assert daily == ["t >= '2023-02-01 00:00:00' AND t <= '2023-02-01 23:59:59'"]
    halves = window_predicates("t", [datetime(2023, 2, 1, 12)], 12)
    assert halves == ["t >= '2023-02-01 12:00:00' AND t < '2023-02-02 00:00:00'"]


def test_tables_stored_as_folders_are_found(spark, workdir):
    from velocam.sources.schemas import SOURCE_SCHEMAS
    from velocam.sources.tables import Tables

    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{workdir}/{name}")
    t = Tables.from_folder(spark, workdir, suffix="")
    assert t.passages.schema == SOURCE_SCHEMAS["passages"]
    assert t.distances.columns[:3] == ["id", "from_camera", "from_lat"]
    assert speed.passage_speeds(t, JUNE).count() == 0


def test_segment_speeds_rest_on_the_pair_that_was_looked_up(spark, workdir):
    from velocam.jobs.reports import segment_speed_profile

    trip = [(at("2023-02-11 08:50:00"), "A"), (at("2023-02-11 09:00:00"), "B"), (at("2023-02-11 09:10:00"), "C")]
    t = tables(spark, [(time, plate, site, 50, 50) for plate in ("P1", "P2") for time, site in trip])
    for name in ("passages", "equipment", "lanes", "sites", "regions", "classes", "distances", "history"):
        getattr(t, name).write.parquet(f"{workdir}/{name}.parquet")
    got = {(r.from_lat, r.to_lat, r.hour): (r.passages, r.median_speed_kmh) for r in segment_speed_profile(spark, workdir).collect()}
    assert got == {("-19.90", "-19.91", 8): (2, 6.0), ("-19.91", "-19.92", 9): (2, 18.0), ("-19.92", "-19.91", 9): (2, 19.8)}
