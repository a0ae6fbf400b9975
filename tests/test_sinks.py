"""Sinks: exact CSV round trips, all-or-nothing day appends, restart behaviour.

Rows and text values are made up for the tests.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import at, tables
from tests.test_golden import EXPECTED, JUNE, PASSAGES
from velocam.plans.load import incremental_load
from velocam.plans.repair import repair_loaded_days
from velocam.plans.windows import DailyWindows
from velocam.sources import snapshots, target
from velocam.sources.schemas import SPEED_TARGET


def _row(i, when, plate, district):
    return (i, at(when), plate, 50, "-19.9", "-43.9", "S;1", district, "R", 1, 'say "hi"', 2, Decimal("1.200"), 60, 1.0e-4, "08:00")


def test_snapshot_round_trip_is_exact(spark, workdir):
    rows = [
        _row(0, "2023-06-01 08:00:00.000001", "P1", "  leading and trailing  "),
        _row(1, "2023-06-01 09:30:00.123456", "P1", "line\nbreak"),
        _row(0, "2023-06-02 10:00:00", "P2", ""),
        _row(1, "2023-06-02 10:00:00", "\\N", '"\\N"'),
        _row(2, "2023-06-02 10:00:00", " ", '"'),
    ]
    published = spark.createDataFrame(rows, SPEED_TARGET).withColumn("window_start", F.to_date("data_hora").cast("timestamp_ntz"))
    path = f"{workdir}/snaps"
    snapshots.write_snapshots(published, path)
    back = snapshots.read_snapshots(spark, path, JUNE)
    assert back.schema.fieldNames() == ["window_start", *SPEED_TARGET.fieldNames()]
    assert sorted(back.collect()) == sorted(published.select(*back.columns).collect())
    import os

    names = sorted(n for n in os.listdir(path) if n.startswith("span="))
    assert names == [
        "span=20230601T080000.000001_20230601T093000.123456",
        "span=20230602T100000.000000_20230602T100000.000000",
    ]
    lines = open(next(os.path.join(path, names[1], f) for f in os.listdir(os.path.join(path, names[1])) if f.endswith(".csv")), encoding="utf-8").read()
    assert lines.splitlines()[0] == ";".join(SPEED_TARGET.fieldNames())


def test_appending_a_loaded_day_is_refused(spark, workdir):
    rows = spark.createDataFrame([_row(1, "2023-06-01 08:00:00", "P1", "D")], SPEED_TARGET)
    path = f"{workdir}/target"
    target.append_days(spark, rows, path)
    with pytest.raises(target.AlreadyLoaded):
        target.append_days(spark, rows, path)
    assert target.read_target(spark, path).count() == 1
    assert target.max_id(target.read_target(spark, path)) == 1
    assert target.max_id(target.read_target(spark, f"{workdir}/missing")) == 0


def test_files_of_an_unfinished_load_are_not_read(spark, workdir, monkeypatch):
    day = lambda d, i: spark.createDataFrame([_row(i, f"2023-06-0{d} 08:00:00", "P1", "D")], SPEED_TARGET)
    path = f"{workdir}/target"
    target.append_days(spark, day(1, 1), path)

    def stop(*_):
        raise RuntimeError("stopped before the load was recorded")

    with monkeypatch.context() as patched:
        patched.setattr(target, "_record", stop)
        with pytest.raises(RuntimeError):
            target.append_days(spark, day(2, 2), path)
    # The files are there, but no reader sees them, and the day can be loaded again.
    assert spark.read.parquet(path).count() == 2
    assert [r.id for r in target.read_target(spark, path).collect()] == [1]
    assert target.stored_days(spark, path, date(2023, 6, 1), date(2023, 6, 30)).count() == 1
    assert target.append_days(spark, day(2, 2), path) == [date(2023, 6, 2)]
    assert sorted(r.id for r in target.read_target(spark, path).collect()) == [1, 2]
    assert [r.id for r in target.read_target(spark, path, [date(2023, 6, 2)]).collect()] == [2]


def test_restart_loads_only_what_is_still_pending(spark, workdir):
    # Three days with output: the made-up golden day and copies one and two days later.
    day1 = [r for r in PASSAGES if r[0].day == 1]
    copies = [(t + timedelta(days=k), p, s, m, c) for k in (1, 2) for t, p, s, m, c in day1]
    t = tables(spark, day1 + copies)
    both = DailyWindows(date(2023, 6, 1), date(2023, 6, 3))
    path = f"{workdir}/target"
    # A first run stopped after loading 1 June only.
    first = incremental_load(spark, t, path, f"{workdir}/s", DailyWindows(date(2023, 6, 1), date(2023, 6, 1)))
    assert first.appended.count() == len(EXPECTED)
    rest = incremental_load(spark, t, path, f"{workdir}/s", both)
    assert {w.date() for w in rest.windows} == {date(2023, 6, 2), date(2023, 6, 3)}
    ids = [r.id for r in target.read_target(spark, path).orderBy("id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    assert len(ids) == 3 * len(EXPECTED)


def test_repair_replaces_only_days_that_differ(spark, workdir, monkeypatch):
    day1 = [r for r in PASSAGES if r[0].day == 1]
    later = lambda k: [(t + timedelta(days=k), p, s, m, c) for t, p, s, m, c in day1]
    days = DailyWindows(date(2023, 6, 1), date(2023, 6, 4))
    path = f"{workdir}/target"
    # 1 June is right, 2 June lacks a row, 3 June no longer has passages, 4 June is not loaded.
    first = incremental_load(spark, tables(spark, day1), path, f"{workdir}/s", DailyWindows(days.first_day, days.first_day))
    right = first.appended.collect()
    stale = [_row(50, "2023-06-02 08:00:00", "P1", "D"), _row(51, "2023-06-03 08:00:00", "P1", "D"), _row(52, "2023-07-01 08:00:00", "P1", "D")]
    target.append_days(spark, spark.createDataFrame(stale, SPEED_TARGET), path)
    source = tables(spark, day1 + later(1) + later(3))
    before = sorted(target.read_target(spark, path).collect())

    def stop(*_):
        raise RuntimeError("stopped before the repair was recorded")

    with monkeypatch.context() as patched:
        patched.setattr(target, "_record", stop)
        with pytest.raises(RuntimeError):
            repair_loaded_days(spark, source, path, days)
    assert sorted(target.read_target(spark, path).collect()) == before

    assert repair_loaded_days(spark, source, path, days) == [date(2023, 6, 2), date(2023, 6, 3)]
    after = sorted(target.read_target(spark, path).collect())
    new = [r for r in after if r.id > 52]
    assert [r for r in after if r.id <= 52] == sorted(right) + [tuple(stale[2])]
    # The repaired day has the rows of 1 June, one day later and with new ids.
    assert [r.id for r in new] == list(range(53, 53 + len(right)))
    assert [(r.data_hora - timedelta(days=1), *r[2:]) for r in new] == [tuple(r)[1:] for r in sorted(right)]
    assert repair_loaded_days(spark, source, path, days) == []
    assert sorted(target.read_target(spark, path).collect()) == after
    # An emptied day is pending again, and can be loaded.
    assert incremental_load(spark, tables(spark, later(2)), path, f"{workdir}/s", days).days == [date(2023, 6, 3)]
