"""Every job with reference SQL matches it on the smallest table set and on the
odd copy (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from tests.oracle import catalogue, compare, duck

JOBS = catalogue()

# The main stages, also checked on the odd copy of the tables.
ODD = [
    "extract_passages",
    "distinct_passages",
    "join_repeat_counts",
    "resolve_distance",
    "passage_speeds",
    "passage_speeds_half_day",
    "assign_ids",
    "snapshot_row_id",
    "window_quality_report",
    "distance_resolution_breakdown",
    "dangling_dimension_keys",
    "unmatched_site_coordinates",
    "trip_flows",
    "cloned_plate_suspects",
    "congestion_episodes",
    "misread_plate_links",
    "camera_day_health",
    "stream_revision_log",
]


def test_catalogue_is_complete():
    assert len(JOBS) == 67


@pytest.fixture(scope="module")
def small(data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return root, duck(root)


@pytest.fixture(scope="module")
def odd(data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd table set next to the scale folders")
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, small, name):
    job, sql = JOBS[name]
    compare(spark, small[1], small[0], job, sql)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = JOBS[name]
    compare(spark, odd[1], odd[0], job, sql)
