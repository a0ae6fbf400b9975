"""Data-quality counts and load reports.

Every report is a grouped aggregation with map-side partial aggregation,
so its shuffle carries one partial row per task and group, never the
passages themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocam.functions.columns import day_start, ntz
from velocam.operators.clean import complete
from velocam.operators.extract import EXTRACT_COLUMNS
from velocam.operators.speed import SPEED_LIMIT, rejected
from velocam.plans.windows import WindowScheme, tag_windows
from velocam.sources.tables import Tables


def audit_cleaning(extract: DataFrame) -> DataFrame:
    """Per window: extract rows before and after the missing-value drop."""
    return (
        extract.groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(complete(EXTRACT_COLUMNS)).alias("rows_after"))
        .withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))
    )


def null_profile(extract: DataFrame) -> DataFrame:
    """Per window and extract column, the rows where that column is NULL."""
    wide = extract.groupBy("window_start").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in EXTRACT_COLUMNS]
    )
    return wide.unpivot("window_start", EXTRACT_COLUMNS, "column_name", "null_rows")


def audit_rejected_rows(trajectory: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Per window: trajectory rows with no or zero distance, or over the limit."""
    return trajectory.groupBy("window_start").agg(F.count_if(rejected(limit)).alias("rejected_rows"))


def window_quality_report(extract: DataFrame, resolved_all: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Per window: the row count after every stage, with the output's bounds.

    ``resolved_all`` holds every distinct passage (single-passage plates
    included) with its count, resolved distance and whole-second gap.
    """
    front = extract.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("extract_rows"), F.count_if(complete(EXTRACT_COLUMNS)).alias("complete_rows")
    )
    traj = F.col("passage_count") >= 2
    bad = traj & rejected(limit)
    zero_gap = traj & ~rejected(limit) & (F.col("elapsed_s") == 0)
    kept = traj & ~rejected(limit) & (F.col("elapsed_s") != 0)
    back = resolved_all.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(traj).alias("repeat_plate_rows"),
        F.count_if(bad).alias("rejected_rows"),
        F.count_if(zero_gap).alias("zero_gap_rows"),
        F.count_if(kept).alias("output_rows"),
        F.min(F.when(kept, F.col("passed_at"))).alias("first_passed_at"),
        F.max(F.when(kept, F.col("passed_at"))).alias("last_passed_at"),
    )
    zero = F.lit(0).cast("long")
    return front.join(back, "window_start", "left").select(
        "window_start",
        "extract_rows",
        "complete_rows",
        F.coalesce("distinct_rows", zero).alias("distinct_rows"),
        F.coalesce("repeat_plate_rows", zero).alias("repeat_plate_rows"),
        F.coalesce("rejected_rows", zero).alias("rejected_rows"),
        F.coalesce("zero_gap_rows", zero).alias("zero_gap_rows"),
        F.coalesce("output_rows", zero).alias("output_rows"),
        "first_passed_at",
        "last_passed_at",
    )


def distance_resolution_breakdown(trajectory: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Per window: how trajectory rows got their distance, and other flags."""
    fwd = F.col("forward_m").isNotNull()
    back = F.col("back_m").isNotNull()
    first = F.col("prev_passed_at").isNull()
    last = F.col("next_passed_at").isNull()
    return trajectory.groupBy("window_start").agg(
        F.count_if(fwd).alias("forward_rows"),
        F.count_if(~fwd & last & back).alias("fallback_last_rows"),
        F.count_if(~fwd & ~first & ~last & back).alias("fallback_interior_rows"),
        F.count_if(F.col("distance_m").isNull()).alias("no_distance_rows"),
        F.count_if(F.col("distance_m") == 0).alias("zero_distance_rows"),
        F.count_if(F.col("speed_measured") > limit).alias("overspeed_rows"),
        F.count_if(F.col("elapsed_s") == 0).alias("zero_gap_rows"),
        F.count_if(~first & (F.col("passed_at") == F.col("prev_passed_at"))).alias("tied_rows"),
    )


def batch_time_bounds(speeds: DataFrame) -> DataFrame:
    """Earliest and latest output passage time per window."""
    return speeds.groupBy("window_start").agg(
        F.min("passed_at").alias("first_passed_at"), F.max("passed_at").alias("last_passed_at")
    )


def row_counts(distances: DataFrame, speeds: DataFrame) -> DataFrame:
    """Rows of the distance table and of the speed output, as one row."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = distances.select(one.alias("d"), zero.alias("o")).unionByName(speeds.select(zero.alias("d"), one.alias("o")))
    return both.agg(
        F.coalesce(F.sum("d"), zero).alias("distance_rows"), F.coalesce(F.sum("o"), zero).alias("output_rows")
    )


def dangling_dimension_keys(tables: Tables) -> DataFrame:
    """Non-NULL reference keys with no dimension row, and how many rows carry each."""
    refs = {
        "passages": (tables.passages, {"equipment_id": tables.equipment, "lane_id": tables.lanes, "class_id": tables.classes}),
        "lanes": (tables.lanes, {"site_id": tables.sites}),
        "sites": (tables.sites, {"region_id": tables.regions}),
    }
    used, known = [], []
    for table, (referencing, dimensions) in refs.items():
        # All keys of a table are counted in one scan.
        keys = referencing.select(*dimensions).unpivot([], list(dimensions), "key_name", "key_value").where("key_value IS NOT NULL")
        reference = F.concat(F.lit(f"{table}."), "key_name").alias("reference")
        used.append(keys.groupBy(reference, "key_value").agg(F.count(F.lit(1)).alias("referencing_rows")))
        known += [d.select(F.lit(f"{table}.{key}").alias("reference"), F.col("id").alias("key_value")) for key, d in dimensions.items()]
    counts, ids = reduce(DataFrame.unionByName, used), reduce(DataFrame.unionByName, known)
    return counts.join(ids, ["reference", "key_value"], "left_anti")


def plate_skew_top(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` plate-windows with the most distinct passages, ranked."""
    top = counts.orderBy(F.desc("passage_count"), "window_start", "plate").limit(k)
    # Ranking the k rows left after the distributed top-k needs no partitioning.
    w = Window.orderBy(F.desc("passage_count"), "window_start", "plate")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "window_start", "plate", "passage_count")


def load_state_by_day(spark, passages: DataFrame, history: DataFrame, scheme: WindowScheme) -> DataFrame:
    """Per day of the scheme: loaded rows, passages in its window, and pending."""
    days = scheme.windows(spark).select("day").distinct()
    hist = (
        history.select(F.to_date("data_hora").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("history_rows"))
    )
    pas = (
        tag_windows(passages.select("passed_at"), scheme)
        .groupBy(F.to_date("window_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("passage_rows"))
    )
    zero = F.lit(0).cast("long")
    return (
        days.join(hist, "day", "left")
        .join(pas, "day", "left")
        .select(
            "day",
            F.coalesce("history_rows", zero).alias("history_rows"),
            F.coalesce("passage_rows", zero).alias("passage_rows"),
            (F.coalesce("history_rows", zero) == 0).alias("pending"),
        )
    )


def day_boundary_losses(passages: DataFrame, scheme: WindowScheme) -> DataFrame:
    """Per day: reads after 23:59:59.000000 that a closed daily window drops."""
    t = F.col("passed_at")
    last_second = day_start(t) + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59))
    inside = (t >= ntz(scheme.span_start)) & (t < ntz(scheme.span_end)) & (t > last_second)
    return passages.where(inside).groupBy(F.to_date(t).alias("day")).agg(F.count(F.lit(1)).alias("lost_rows"))
