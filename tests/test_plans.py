"""Plan checks: the transform stays on built-in operators, reads only what it
needs, shuffles the passages once and broadcasts only bounded tables."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from velocam.functions.columns import SORT_KEY
from velocam.jobs import cleaning
from velocam.jobs.common import DAILY
from velocam.operators import extract, speed, trajectory, trips
from velocam.plans.windows import WholePeriod
from velocam.sources.tables import Tables


@pytest.fixture(scope="module")
def executed_plan(spark, data_dir):
    df = speed.passage_speeds(Tables.from_folder(spark, os.path.join(data_dir, "sf0.001")), DAILY)
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_plan(executed_plan):
    assert "EvalPython" not in executed_plan and "PythonUDF" not in executed_plan


def test_passages_are_shuffled_once(executed_plan):
    final = executed_plan.split("Initial Plan")[0]
    shuffles = [line for line in final.splitlines() if "Exchange hashpartitioning" in line]
    big = [line for line in shuffles if "passed_at" in line or "_slice" in line]
    assert len(big) == 1, shuffles


def test_window_filter_reaches_the_scan(executed_plan):
    scans = [line for line in executed_plan.splitlines() if "passages.parquet" in line]
    assert scans
    assert any(re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(passed_at", line) for line in scans)
    assert any("ReadSchema: struct<passed_at:timestamp_ntz,plate:string" in line for line in scans)


def test_dimensions_are_broadcast(executed_plan):
    final = executed_plan.split("Initial Plan")[0]
    assert "SortMergeJoin" not in final
    assert final.count("BroadcastHashJoin") >= 4


def test_hot_groups_reuse_the_single_shuffle(spark, data_dir):
    from velocam.operators.trajectory import SkewPolicy

    t = Tables.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    df = speed.passage_speeds(t, DAILY, SkewPolicy(split_rows=10))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    lines = final.splitlines()
    shuffles = [line for line in lines if "Exchange hashpartitioning(window_start" in line and "_slice" in line]
    reused = [line for line in shuffles if "ReusedExchange" in line]
    assert len(shuffles) - len(reused) == 1
    assert len(reused) == 1


def test_passages_stay_where_the_first_shuffle_brings_them(executed_plan):
    final = executed_plan.split("Initial Plan")[0]
    assert len([line for line in final.splitlines() if "Exchange hashpartitioning" in line and "window_start" in line]) == 1


def test_every_dimension_has_a_size_that_spark_knows(spark, data_dir):
    t = Tables.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    plan = extract.join_dimensions(t)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 5


def test_repeats_are_found_after_the_shuffle_in_parts_of_bounded_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(trajectory, "TASK_ROWS", 100)
    root = os.path.join(data_dir, "sf0.001")
    found = cleaning.distinct_passages(spark, root)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan and "HashAggregate" not in plan.split("Exchange")[-1]
    assert found.rdd.getNumPartitions() >= speed.stages(Tables.from_folder(spark, root), DAILY).reads / 100


def test_a_task_gets_few_reads_however_many_there_are(spark):
    parts = trajectory.spread(spark.range(10).toDF("plate"), 100_000_000, "plate").rdd.getNumPartitions()
    assert 100_000_000 / parts <= 125_000


@pytest.mark.parametrize("policy", [None, trajectory.SkewPolicy(split_rows=40)])
def test_rows_in_order_need_no_second_shuffle(spark, data_dir, monkeypatch, policy):
    monkeypatch.setattr(trajectory, "TASK_ROWS", 100)
    st = speed.stages(Tables.from_folder(spark, os.path.join(data_dir, "sf0.001")), DAILY, policy, in_order=True)
    rows = st.resolved.select(F.spark_partition_id().alias("part"), F.struct(*SORT_KEY).alias("key"))
    ends = [tuple(r) for r in rows.groupBy("part").agg(F.min("key"), F.max("key")).orderBy("part").collect()]
    assert len(ends) > 10
    assert all(last < first for (_, _, last), (_, first, _) in zip(ends, ends[1:]))


def test_trips_are_found_where_the_first_shuffle_brings_the_passages(spark, data_dir):
    period = speed.stages(Tables.from_folder(spark, os.path.join(data_dir, "sf0.001")), WholePeriod(DAILY))
    found = trips.find_trips(period.sliced, period.hot)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_whole_seconds_take_no_decimals(spark, data_dir):
    st = speed.stages(Tables.from_folder(spark, os.path.join(data_dir, "sf0.001")), DAILY)
    assert "decimal" not in st.resolved.select("elapsed_s")._jdf.queryExecution().optimizedPlan().toString()


def test_plates_are_summed_up_before_they_are_shuffled(spark):
    # 100,000 made-up plates of one day in one task.
    day = F.to_date(F.lit("2023-02-01")).cast("timestamp_ntz")
    reads = spark.range(0, 100_000, 1, 1).select(day.alias("window_start"), F.col("id").cast("string").alias("plate"), day.alias("passed_at"))
    bucket = F.pmod(F.xxhash64("plate"), F.lit(trajectory.PLATE_BUCKETS))
    assert reads.groupBy("window_start", bucket).count().count() < 10_000
    assert trajectory.hot_groups(reads, trajectory.SkewPolicy(split_rows=10)).isEmpty()
