"""The hand-derived golden case: 21 made-up passages and the 9 rows they yield.

The expected rows follow the transform's definition step by step: the
first passage borrows the second one's gap, interior rows divide the
distance to the next camera by the time since the previous one, the last
row measures back to the previous camera, removed rows still count and
still serve as neighbours, and a trip is cut at the window edge.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import at, tables
from velocam.operators import audit, speed
from velocam.plans.load import incremental_load
from velocam.plans.windows import DailyWindows
from velocam.sources import snapshots, target
from velocam.sources.schemas import SPEED_TARGET

JUNE = DailyWindows(date(2023, 6, 1), date(2023, 6, 2))

PASSAGES = [
    (at("2023-06-01 08:00:00"), "V1", "A", 60, 53),
    (at("2023-06-01 08:00:00"), "V1", "A", 60, 52),
    (at("2023-06-01 08:01:00"), "V1", "B", 62, 55),
    (at("2023-06-01 08:04:00"), "V1", "C", 58, 51),
    (at("2023-06-01 09:00:00"), "V2", "A", 50, 43),
    (at("2023-06-01 09:02:00"), "V2", "B", 50, None),
    (at("2023-06-01 10:00:00"), "V3", "A", 400, 393),
    (at("2023-06-01 10:01:10.900000"), "V3", "B", 401, 394),
    (at("2023-06-01 11:00:00"), "V4", "A", 40, 33),
    (at("2023-06-01 11:05:00"), "V4", "A", 41, 34),
    (at("2023-06-01 11:07:00"), "V4", "B", 42, 35),
    (at("2023-06-01 12:00:00"), "V5", "A", 70, 63),
    (at("2023-06-01 12:00:00.500000"), "V5", "B", 70, 63),
    (at("2023-06-01 13:00:00"), "V6", "C", 45, 38),
    (at("2023-06-01 13:00:45"), "V6", "D", 46, 39),
    (at("2023-06-01 14:00:00"), "V7", "A", 30, 23),
    (at("2023-06-01 14:02:00"), "V7", "B", 31, 24),
    (at("2023-06-01 14:10:00"), "V7", "D", 32, 25),
    (at("2023-06-01 15:00:00"), "", "A", 55, 48),
    (at("2023-06-01 23:59:00"), "V8", "A", 60, 53),
    (at("2023-06-02 00:01:00"), "V8", "B", 60, 53),
]

# (snapshot id, target id, plate, hhmm, count, km, seconds, km/h); target
# ids continue from an existing highest id of 100.
EXPECTED = [
    (0, 101, "V1", "08:00", 3, "1.000", 60, 60.0),
    (1, 102, "V1", "08:01", 3, "3.000", 60, 180.0),
    (2, 103, "V1", "08:04", 3, "3.300", 180, 66.0),
    (3, 104, "V3", "10:00", 2, "1.000", 70, 51.429),
    (6, 105, "V4", "11:05", 3, "1.000", 300, 12.0),
    (7, 106, "V4", "11:07", 3, "1.200", 120, 36.0),
    (10, 107, "V6", "13:00", 2, "0.500", 45, 40.0),
    (12, 108, "V7", "14:00", 3, "1.000", 120, 30.0),
    (13, 109, "V7", "14:02", 3, "1.200", 120, 36.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    return tables(spark, PASSAGES)


def test_speed_rows(golden):
    rows = speed.passage_speeds(golden, JUNE).orderBy("plate", "passed_at").collect()
    got = [(r.plate, r.hhmm, r.passage_count, r.distance_km, r.elapsed_s, r.avg_speed_kmh) for r in rows]
    want = [(p, h, n, Decimal(km), s, v) for _, _, p, h, n, km, s, v in EXPECTED]
    assert got == want


def test_stage_counts(golden):
    st = speed.stages(golden, JUNE)
    report = {r.window_start.date(): r for r in audit.window_quality_report(st.extract, st.resolved_all).collect()}
    june1 = report[date(2023, 6, 1)]
    assert (june1.extract_rows, june1.complete_rows) == (19, 18)
    assert (june1.distinct_rows, june1.repeat_plate_rows) == (17, 15)
    assert (june1.rejected_rows, june1.zero_gap_rows, june1.output_rows) == (4, 2, 9)
    assert (str(june1.first_passed_at.time()), str(june1.last_passed_at.time())) == ("08:00:00", "14:02:00")
    june2 = report[date(2023, 6, 2)]
    assert june2.output_rows == 0 and june2.first_passed_at is None
    cleaning = {r.window_start.date(): r for r in audit.audit_cleaning(st.extract).collect()}
    assert (cleaning[date(2023, 6, 1)].rows_before, cleaning[date(2023, 6, 1)].rows_dropped) == (19, 1)


def test_load_ids_and_snapshot(spark, golden, workdir):
    seed = spark.createDataFrame([(100, at("2023-05-31 10:00:00"))], "id long, data_hora timestamp_ntz").select(
        *[F.col(f.name) if f.name in ("id", "data_hora") else F.lit(None).cast(f.dataType).alias(f.name) for f in SPEED_TARGET.fields]
    )
    target.write_target(seed, f"{workdir}/target")
    lines = []
    result = incremental_load(spark, golden, f"{workdir}/target", f"{workdir}/snapshots", JUNE, report_to=lines.append)
    assert result.first_id == 101
    assert len(lines) == 2 and "output_rows=9" in lines[0] and "rejected_rows=4" in lines[0]
    loaded = [(r.id, r.placa_veiculo, r.hora_minuto) for r in result.appended.orderBy("id").collect()]
    assert loaded == [(t, p, h) for _, t, p, h, *_ in EXPECTED]
    snap = snapshots.read_snapshots(spark, f"{workdir}/snapshots", JUNE).orderBy("id").collect()
    assert [(r.id, r.placa_veiculo) for r in snap] == [(s, p) for s, _, p, *_ in EXPECTED]
    # 2 June produced no rows, so it stays pending; the rerun appends nothing.
    again = incremental_load(spark, golden, f"{workdir}/target", f"{workdir}/snapshots", JUNE)
    assert [w.date() for w in again.windows] == [date(2023, 6, 2)]
    assert again.appended.count() == 0
    assert target.read_target(spark, f"{workdir}/target").count() == 1 + len(EXPECTED)
