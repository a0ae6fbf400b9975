"""Properties: results do not depend on skew splitting, partitioning, repeated
input rows or how windows are batched, and ids are dense."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from velocam.functions.columns import SORT_KEY
from velocam.operators import ids, speed
from velocam.operators.speed import clean_plates
from velocam.operators.trajectory import SkewPolicy, assign_slices, hot_groups
from velocam.plans import load
from velocam.plans.windows import DailyWindows, HalfDayWindows
from velocam.sources.tables import Tables

FEB = DailyWindows(date(2023, 2, 1), date(2023, 2, 28))
FEW_DAYS = DailyWindows(date(2023, 2, 11), date(2023, 2, 14))


@pytest.fixture(scope="module")
def source(spark, data_dir):
    return Tables.from_folder(spark, os.path.join(data_dir, "sf0.01"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_splitting_hot_plates_changes_nothing(source):
    plain = speed.passage_speeds(source, FEB)
    # Cut every plate-day above 40 reads into time slices.
    split = speed.passage_speeds(source, FEB, SkewPolicy(split_rows=40))
    _same(plain, split)


def test_every_hot_group_is_split_by_row_count(source):
    halves = HalfDayWindows(date(2023, 2, 1), date(2023, 2, 28))
    reads = clean_plates(source, halves)
    counts = {(r.window_start, r.plate): r["count"] for r in reads.groupBy("window_start", "plate").count().collect()}
    hot = hot_groups(reads, SkewPolicy(split_rows=25))
    sliced = assign_slices(reads, hot).groupBy("window_start", "plate", "_slice").count().collect()
    slices = {}
    for r in sliced:
        slices.setdefault((r.window_start, r.plate), {})[r._slice] = r["count"]
    expected = {group for group, n in counts.items() if n > 25}
    assert len(expected) > 32 and {group for group, s in slices.items() if len(s) > 1} == expected
    # Reads of one second stay together, so a slice can be a little over the limit.
    assert all(max(s.values()) <= 25 + 10 for s in slices.values())
    plain = speed.passage_speeds(source, halves)
    _same(plain, speed.passage_speeds(source, halves, SkewPolicy(split_rows=25)))


def test_repeated_input_rows_change_nothing(source):
    doubled = source.replace(passages=source.passages.unionByName(source.passages))
    _same(speed.passage_speeds(source, FEW_DAYS), speed.passage_speeds(doubled, FEW_DAYS))


def test_ids_do_not_depend_on_partitioning(spark, source):
    st = speed.stages(source, FEW_DAYS)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = load.target_rows(load.freeze(st), 1000).select("id", *SORT_KEY).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = load.target_rows(load.freeze(speed.stages(source.replace(passages=source.passages.repartition(7)), FEW_DAYS)), 1000)
        b = b.select("id", *SORT_KEY).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert sorted(a) == sorted(b)
    got = sorted(r.id for r in a)
    assert got == list(range(1001, 1001 + len(got)))


def test_positions_restart_per_window(spark, source):
    frozen = ids.freeze_sorted(speed.stages(source, FEW_DAYS).output, SORT_KEY)
    rows = ids.positions(frozen, "pos", restart_by=["window_start"]).groupBy("window_start").agg(
        F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count(F.lit(1)).alias("n"), F.countDistinct("pos").alias("d")
    )
    for r in rows.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n


def test_windows_batched_or_singly_agree(source):
    together = speed.passage_speeds(source, FEW_DAYS)
    parts = [speed.passage_speeds(source, FEW_DAYS.restricted([s])) for s in FEW_DAYS.starts()]
    singly = parts[0]
    for p in parts[1:]:
        singly = singly.unionByName(p)
    _same(together, singly)


def test_results_do_not_depend_on_the_session_time_zone(spark, source):
    def rows_in(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        return sorted(speed.passage_speeds(source, FEW_DAYS).collect())

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        assert rows_in("America/Sao_Paulo") == rows_in("UTC") == rows_in("Asia/Kolkata")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
