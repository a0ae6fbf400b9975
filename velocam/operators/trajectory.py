"""Trajectories: each plate's distinct passages in order, with neighbours.

Within a window, a plate's distinct passages ``p1..pn`` ordered by time and
the tie-break columns form its trajectory. Each row gets the time and
coordinates of its previous and next passage and the plate's count ``n``.

**Skew.** One plate can hold a large share of all reads (an unreadable-plate
placeholder does), and a per-plate window would put all of a plate-day in
one task. All groups with more reads than ``SkewPolicy.split_rows`` are
therefore cut into time slices of about that many reads, which keep the
trajectory order because a slice is a monotone function of the passage time. The window runs per
``(window_start, plate, slice)``; a small summary of each hot slice (its
first and last row and its row count) then stitches the slices together:
the first row of a slice takes the last row of the previous non-empty
slice as its predecessor, and so on. Ordinary groups form a single slice
and need no stitching.

There are never more hot groups or slices than about the number of reads
divided by ``split_rows``, which is what makes their broadcasts safe.

The deduplication shares the window's shuffle: rows are hash-partitioned
once on ``(window_start, plate, slice)`` and both the distinct and the
window run on that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocam.functions.columns import TRAJECTORY_ORDER, micros_between, seconds_between
from velocam.operators.clean import PASSAGE_COLUMNS
from velocam.session import stored

GROUP = ["window_start", "plate"]


# About the number of reads that one task gets, however many there are.
TASK_ROWS = 125_000

# Reads of one group that stay together. Stitching slices costs another pass over the group, so only
# groups are cut that would need much more memory than a usual task.
SPLIT_ROWS = 500_000

# Plates are first counted in this many buckets for each window, so that only
# those of heavy buckets are ever counted one by one. With few buckets, a task
# sums up its reads before they are shuffled.
PLATE_BUCKETS = 4_096


@dataclass(frozen=True)
class SkewPolicy:
    """When a ``(window_start, plate)`` group is split.

    ``split_rows`` is the read count above which a group is cut, and about
    the number of reads in each slice.
    """

    split_rows: int = SPLIT_ROWS


def spread(df: DataFrame, rows: int, *keys: str, in_order: bool = False) -> DataFrame:
    """Shuffle the ``rows`` rows of ``df`` by ``keys``, in parts of about ``TASK_ROWS`` if there are many.

    Spark chooses parts by their compressed size, and passages grow much when
    their attributes are joined to them. As long as every core gets
    few enough rows, its choice is fine. With ``in_order`` each part has a range of
    the keys, and the parts are in the order of these ranges.
    """
    deal = df.repartitionByRange if in_order else df.repartition
    if rows <= TASK_ROWS * df.sparkSession.sparkContext.defaultParallelism:
        return deal(*keys)
    return deal(-(-rows // TASK_ROWS), *keys)


def _second() -> Column:
    """Whole seconds of a read since the start of its window."""
    return seconds_between(F.col("window_start"), F.col("passed_at"))


def hot_groups(tagged: DataFrame, policy: SkewPolicy) -> DataFrame:
    """Every group above ``policy.split_rows`` reads, with the seconds its slices start at.

    ``tagged`` needs ``window_start``, ``plate`` and ``passed_at``; only those
    columns are read. Plates outside of heavy buckets are never shuffled. A
    group is cut where its running count of reads passes a multiple of
    ``split_rows``; reads of one second stay together.
    """
    bucket = F.pmod(F.xxhash64("plate"), F.lit(PLATE_BUCKETS)).alias("_bucket")
    heavy = tagged.groupBy("window_start", bucket).count().where(F.col("count") > policy.split_rows).drop("count")
    suspects = tagged.withColumn("_bucket", bucket).join(F.broadcast(heavy), ["window_start", "_bucket"], "left_semi")
    seconds = suspects.groupBy(*GROUP, _second().alias("_second")).agg(F.count(F.lit(1)).alias("_reads"))
    # One row for each second of a window at most, however many reads there are.
    group = Window.partitionBy(*GROUP)
    before = F.sum("_reads").over(group.orderBy("_second")) - F.col("_reads")
    cuts = seconds.select(
        *GROUP, "_second", F.sum("_reads").over(group).alias("_all"), F.floor(before / policy.split_rows).alias("_slice")
    ).where(F.col("_all") > policy.split_rows)
    starts = cuts.groupBy(*GROUP, "_slice").agg(F.min("_second").alias("_start"))
    return starts.groupBy(*GROUP).agg(F.sort_array(F.collect_list("_start")).alias("_starts"))


def find_hot_groups(tagged: DataFrame, policy: SkewPolicy) -> DataFrame | None:
    """The stored hot groups, or None when there are none.

    Knowing that before the main plan is built lets a plan without skew skip
    the slicing and stitching altogether.
    """
    hot = stored(hot_groups(tagged, policy), "hot-groups")
    return None if hot.isEmpty() else hot


def assign_slices(passages: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Add ``_slice``: the time slice of a hot group's read, 0 for all other reads."""
    if hot is None:
        # No read is before its window, so this is 0. Spark would put a plain constant in the place of the
        # column, no longer see that rows dealt out by it are together, and shuffle them twice more.
        return passages.withColumn("_slice", (F.col("passed_at") < F.col("window_start")).cast("int"))
    begun = F.size(F.filter("_starts", lambda start: start <= F.col("_second")))
    return (
        passages.withColumn("_second", _second())
        .join(F.broadcast(hot), GROUP, "left")
        .withColumn("_slice", F.when(F.col("_starts").isNull(), 0).otherwise(begun))
        .drop("_starts", "_second")
    )


def _stitch(distinct: DataFrame, ordered: DataFrame, hot: DataFrame) -> DataFrame:
    """Join each hot slice's neighbours across slice edges, and the group count.

    The per-slice summary is built from the distinct rows of the hot groups
    only, picked by an inner broadcast join with the hot-group list: the join
    stays above the deduplication, so this branch reuses the main shuffle,
    and only hot rows are sorted again.
    """
    edge = F.struct(*[F.col(c) for c in TRAJECTORY_ORDER])
    per_slice = (
        distinct.join(F.broadcast(hot.select(*GROUP)), GROUP, "inner")
        .groupBy(*GROUP, "_slice")
        .agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"), F.count(F.lit(1)).alias("_rows"))
    )
    sw = Window.partitionBy(*GROUP).orderBy("_slice")
    whole = sw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = per_slice.select(
        *GROUP,
        "_slice",
        F.lag("_last").over(sw).alias("_before"),
        F.lead("_first").over(sw).alias("_after"),
        F.sum("_rows").over(whole).alias("_group_rows"),
    )
    joined = ordered.join(F.broadcast(summary), [*GROUP, "_slice"], "left")
    first_in_slice = F.col("_prev_t").isNull()
    last_in_slice = F.col("_next_t").isNull()
    return joined.select(
        *PASSAGE_COLUMNS,
        F.when(first_in_slice, F.col("_before.passed_at")).otherwise(F.col("_prev_t")).alias("prev_passed_at"),
        F.when(first_in_slice, F.col("_before.lat")).otherwise(F.col("_prev_lat")).alias("prev_lat"),
        F.when(first_in_slice, F.col("_before.lon")).otherwise(F.col("_prev_lon")).alias("prev_lon"),
        F.when(last_in_slice, F.col("_after.passed_at")).otherwise(F.col("_next_t")).alias("next_passed_at"),
        F.when(last_in_slice, F.col("_after.lat")).otherwise(F.col("_next_lat")).alias("next_lat"),
        F.when(last_in_slice, F.col("_after.lon")).otherwise(F.col("_next_lon")).alias("next_lon"),
        F.coalesce(F.col("_group_rows"), F.col("_slice_rows")).alias("passage_count"),
    )


def neighbours(sliced: DataFrame, hot: DataFrame | None = None, partitioned: bool = False) -> DataFrame:
    """Distinct passages with their trajectory neighbours and plate count.

    ``sliced`` holds cleaned, point-form passages with ``_slice`` (see
    :func:`assign_slices`); duplicates are removed here.
    With ``partitioned`` the rows are already hash-partitioned on window,
    plate and slice (and stay so), so no further shuffle is needed. ``hot``
    is the list of sliced groups (see :func:`find_hot_groups`); without it
    every group is one slice and nothing needs stitching.
    Output: the passage columns plus ``prev_passed_at``, ``prev_lat``,
    ``prev_lon``, ``next_passed_at``, ``next_lat``, ``next_lon`` and
    ``passage_count`` (long), for every plate, including single passages.
    """
    rows = sliced.select(*PASSAGE_COLUMNS, "_slice")
    if not partitioned:
        rows = rows.repartition(*GROUP, "_slice")
    distinct = rows.distinct()
    w = Window.partitionBy(*GROUP, "_slice").orderBy(*TRAJECTORY_ORDER)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = distinct.select(
        *PASSAGE_COLUMNS,
        "_slice",
        F.lag("passed_at").over(w).alias("_prev_t"),
        F.lag("lat").over(w).alias("_prev_lat"),
        F.lag("lon").over(w).alias("_prev_lon"),
        F.lead("passed_at").over(w).alias("_next_t"),
        F.lead("lat").over(w).alias("_next_lat"),
        F.lead("lon").over(w).alias("_next_lon"),
        F.count(F.lit(1)).over(whole).alias("_slice_rows"),
    )
    if hot is not None:
        return _stitch(distinct, ordered, hot)
    return ordered.select(
        *PASSAGE_COLUMNS,
        F.col("_prev_t").alias("prev_passed_at"),
        F.col("_prev_lat").alias("prev_lat"),
        F.col("_prev_lon").alias("prev_lon"),
        F.col("_next_t").alias("next_passed_at"),
        F.col("_next_lat").alias("next_lat"),
        F.col("_next_lon").alias("next_lon"),
        F.col("_slice_rows").alias("passage_count"),
    )


def trajectory_rows(with_neighbours: DataFrame) -> DataFrame:
    """Rows of plates with at least two distinct passages in their window."""
    return with_neighbours.where(F.col("passage_count") >= 2)


def gap_micros(df: DataFrame) -> DataFrame:
    """Add ``gap_us``: microseconds since the previous passage, NULL for p1."""
    return df.withColumn("gap_us", micros_between(F.col("prev_passed_at"), F.col("passed_at")))


def backfilled_gap_seconds() -> Column:
    """Whole seconds since the previous passage, the first passage taking the second one's gap."""
    before, at, after = F.col("prev_passed_at"), F.col("passed_at"), F.col("next_passed_at")
    return F.when(before.isNull(), seconds_between(at, after)).otherwise(seconds_between(before, at))


def backfilled_gap_micros(df: DataFrame) -> DataFrame:
    """Add ``gap_us`` with the first passage taking the second one's gap."""
    gap = F.when(
        F.col("prev_passed_at").isNull(), micros_between(F.col("passed_at"), F.col("next_passed_at"))
    ).otherwise(micros_between(F.col("prev_passed_at"), F.col("passed_at")))
    return df.withColumn("gap_us", gap)
