"""The incremental load: every pending window, transformed and appended at once.

Steps, in order:

1. Read the target (the load state) and fix, before any write, the pending
   windows (those whose date has no loaded row) and the highest loaded id.
   Both are small: at most one value per window, and one number.
2. Build the speed transform for the pending windows only; their bounds
   reach the passages scan as pushed filters.
3. Sort every distinct passage of those windows on the output key and
   checkpoint it, so row positions are fixed once (see ``operators.ids``).
4. From the frozen rows: snapshot ids (0-based per window, over
   trajectory rows) for the CSV snapshots, and dense target ids from
   ``max id + 1`` over the kept rows.
5. Write one snapshot per window and report per-window stage counts.
6. Append the numbered rows to the target, all or nothing.

A rerun finds no pending window and appends nothing. After a stop, nothing of
the load is visible and its windows are loaded again from scratch, so no row
is loaded twice.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.functions.columns import SORT_KEY
from velocam.operators import audit, ids, speed
from velocam.operators.trajectory import SkewPolicy
from velocam.plans.windows import WindowScheme, pending_starts
from velocam.sources import snapshots, target
from velocam.sources.schemas import SPEED_TARGET
from velocam.sources.tables import Tables

log = logging.getLogger(__name__)

# What the frozen sort keeps of each distinct passage.
FROZEN_COLUMNS = [*SORT_KEY, "passage_count", "distance_m", "elapsed_s"]



def _trajectory() -> Column:
    """Rows of plates with at least two distinct passages in their window."""
    return F.col("passage_count") >= 2


@dataclass(frozen=True)
class LoadResult:
    """What a load processed, appended and reported."""

    windows: list[datetime]
    days: list
    first_id: int
    appended: DataFrame
    report: DataFrame | None


def freeze(stages: speed.Stages, limit: int = speed.SPEED_LIMIT, rows: Column | None = None) -> DataFrame:
    """Checkpointed, globally sorted distinct passages with a ``_kept`` flag.

    With ``rows``, only trajectory rows that meet it are sorted and stored;
    the others have no part in ids.
    """
    source = stages.resolved_all if rows is None else stages.resolved.where(rows)
    flagged = source.select(*FROZEN_COLUMNS, speed.kept(limit).alias("_kept"))
    return ids.freeze_sorted(flagged, SORT_KEY, dealt=stages.in_order)


def snapshot_rows(frozen: DataFrame) -> DataFrame:
    """Kept rows with their snapshot id: 0-based position among the window's
    trajectory rows, before the quality filters (so ids have gaps)."""
    numbered = ids.positions(frozen, "snapshot_id", restart_by=["window_start"], where=_trajectory())
    return speed.derive(numbered.where(F.col("_kept")), carry=["snapshot_id"])


def target_rows(frozen: DataFrame, last_id: int) -> DataFrame:
    """Kept rows with dense target ids ``last_id + 1, ...`` in sort order."""
    numbered = ids.positions(frozen, "id", where=F.col("_kept") & _trajectory(), base=last_id + 1)
    return speed.derive(numbered, carry=["id"])


def incremental_load(
    spark: SparkSession,
    tables: Tables,
    target_path: str,
    snapshot_path: str,
    scheme: WindowScheme,
    policy: SkewPolicy | None = None,
    limit: int = speed.SPEED_LIMIT,
    report_to: Callable[[str], None] | None = None,
) -> LoadResult:
    """Load every pending window of ``scheme`` into the target at ``target_path``.

    The target doubles as the load state: a window is pending when no
    target row has a passage time on its date. Per-window stage counts go
    to ``report_to`` (one line per window; the module logger by default).
    """
    report_to = report_to or log.info
    clock = _Clock()
    stored = target.read_target(spark, target_path)
    loaded = target.stored_days(spark, target_path, scheme.first_day, scheme.last_day)
    starts = pending_starts(spark, scheme, stored, loaded)
    last_id = target.max_id(stored)
    clock.lap("load state")
    if not starts:
        log.info("no pending window")
        return LoadResult([], [], last_id + 1, spark.createDataFrame([], SPEED_TARGET), None)

    st = speed.stages(tables, scheme.restricted(starts), policy, limit, in_order=True)
    frozen = freeze(st, limit)
    clock.lap("transform and sort")

    snaps = snapshot_rows(frozen).withColumnRenamed("snapshot_id", "id")
    snapshots.write_snapshots(speed.publish_columns(snaps, with_id=True, keep=["window_start"]), snapshot_path)
    clock.lap("snapshots")

    report = audit.window_quality_report(st.extract, frozen, limit)
    for r in report.orderBy("window_start").collect():
        counts = ", ".join(f"{k}={v}" for k, v in r.asDict().items() if k != "window_start")
        report_to(f"window {r['window_start']}: {counts}")
    clock.lap("report")

    rows = speed.publish_columns(target_rows(frozen, last_id), with_id=True)
    days = target.append_days(spark, rows, target_path)
    clock.lap("append")

    appended = target.read_target(spark, target_path, days)
    log.info("loaded %d windows from id %d; %s", len(starts), last_id + 1, clock)
    return LoadResult(starts, days, last_id + 1, appended, report)


class _Clock:
    """Wall-clock time of the load's steps, for the log."""

    def __init__(self) -> None:
        self.last = time.perf_counter()
        self.laps: list[tuple[str, float]] = []

    def lap(self, step: str) -> None:
        now = time.perf_counter()
        self.laps.append((step, now - self.last))
        self.last = now

    def __str__(self) -> str:
        return ", ".join(f"{step} {seconds:.1f} s" for step, seconds in self.laps)
