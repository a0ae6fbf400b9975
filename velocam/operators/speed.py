"""The speed transform: from extracted passages to per-passage average speeds.

For each window and plate with ``n >= 2`` distinct passages ``p1..pn``:

* ``elapsed_s(i)`` is the whole seconds since ``p(i-1)``; ``p1`` takes
  ``p2``'s gap.
* ``distance(i)`` is ``D(pi -> p(i+1))``, else ``D(pi -> p(i-1))``. Interior
  rows therefore divide the distance to the *next* camera by the time since
  the *previous* one, and the last row measures against the direction of
  travel. A forward distance of 0 is kept and blocks the fallback.
* A row is kept when its distance is neither NULL nor 0, its measured
  speed is at most 400 and its elapsed time is not 0. Removed rows still
  serve as neighbours and still count in ``n``.
* ``avg_speed_kmh = round3((distance / elapsed_s) * 3.6)``, rounding half to
  even after scaling by 1000.

The plan has one hash shuffle of the passages (on window, plate and time
slice, shared by the deduplication and the window); dimensions, edges and
the skew summary are broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.columns import (
    average_speed,
    hour_minute,
    metres_to_km,
    resolve_distance,
    round_half_even_3,
)
from velocam.operators import clean, distances, extract, trajectory
from velocam.operators.clean import PASSAGE_COLUMNS
from velocam.plans.windows import WindowScheme, tag_windows
from velocam.sources.schemas import PUBLISHED_NAMES
from velocam.sources.tables import Tables

SPEED_LIMIT = 400

SPEED_COLUMNS = [
    *PASSAGE_COLUMNS,
    "passage_count",
    "distance_km",
    "elapsed_s",
    "avg_speed_kmh",
    "hhmm",
]


class Lookups:
    """The static lookup side of the transform: dimensions and road edges.

    Each is built on first use, then reused (a stream keeps one for all its
    micro-batches). Spark broadcasts those that are small enough.
    """

    def __init__(self, tables: Tables) -> None:
        self.tables = tables

    @cached_property
    def dims(self) -> extract.Dimensions:
        return extract.Dimensions.of(self.tables)

    @cached_property
    def edges(self) -> DataFrame:
        return distances.directed_edges(self.tables.distances)


def resolve(trajectory_rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``forward_m``, ``back_m``, ``distance_m``, ``gap_us`` and ``elapsed_s``."""
    df = distances.lookup(trajectory_rows, edges, "lat", "lon", "next_lat", "next_lon", "forward_m")
    df = distances.lookup(df, edges, "lat", "lon", "prev_lat", "prev_lon", "back_m")
    df = trajectory.backfilled_gap_micros(df)
    return df.withColumn("distance_m", resolve_distance(F.col("forward_m"), F.col("back_m"))).withColumn(
        "elapsed_s", trajectory.backfilled_gap_seconds()
    )


def filter_zero_distance(df: DataFrame) -> DataFrame:
    """Drop rows whose resolved distance is 0; NULL distances pass this step."""
    return df.where(F.col("distance_m").isNull() | (F.col("distance_m") != 0))


def filter_overspeed(df: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Keep measured spot speeds up to ``limit``; exactly ``limit`` stays."""
    return df.where(F.col("speed_measured") <= limit)


def filter_zero_elapsed(df: DataFrame) -> DataFrame:
    """Drop rows whose whole-second gap is 0 (tied and sub-second reads)."""
    return df.where(F.col("elapsed_s") != 0)


def rejected(limit: int = SPEED_LIMIT):
    """Rows removed for a missing or zero distance or an overspeed read."""
    d = F.col("distance_m")
    return d.isNull() | (d == 0) | (F.col("speed_measured") > limit)


def kept(limit: int = SPEED_LIMIT):
    """Rows that pass every quality filter."""
    return ~rejected(limit) & (F.col("elapsed_s") != 0)


def quality_filters(resolved: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """All quality filters; runs after every neighbour has been taken."""
    with_distance = resolved.where(F.col("distance_m").isNotNull())
    return filter_zero_elapsed(filter_overspeed(filter_zero_distance(with_distance), limit))


def derive(kept: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Output columns of the kept rows: km, whole seconds, speed and ``HH:MM``.

    ``carry`` names extra columns (such as an id) kept in front.
    """
    raw = average_speed(F.col("distance_m"), F.col("elapsed_s"))
    return kept.select(
        *(carry or []),
        *PASSAGE_COLUMNS,
        F.col("passage_count").cast("long").alias("passage_count"),
        metres_to_km(F.col("distance_m")).alias("distance_km"),
        F.col("elapsed_s").cast("long").alias("elapsed_s"),
        round_half_even_3(raw).alias("avg_speed_kmh"),
        hour_minute(F.col("passed_at")).alias("hhmm"),
    )


class Stages:
    """Intermediate frames of the transform, each built on first use.

    All frames are lazy and share one plan. Building the trajectory stages
    first probes for hot plate-days (a small job), so jobs that only need
    the extract never pay for it.

    With ``in_order`` the passages are dealt out by ranges of window, plate and
    time, so sorting each part by these sorts all rows. The lookups are then
    always broadcast, as any other join would deal the rows out anew.
    """

    def __init__(
        self,
        tables: Tables,
        scheme: WindowScheme,
        policy: trajectory.SkewPolicy | None = None,
        limit: int = SPEED_LIMIT,
        lookups: Lookups | None = None,
        in_order: bool = False,
    ) -> None:
        self.tables = tables
        self.scheme = scheme
        self.policy = policy or trajectory.SkewPolicy()
        self.limit = limit
        self.lookups = lookups or Lookups(tables)
        self.in_order = in_order

    @cached_property
    def extract(self) -> DataFrame:
        """Window passages with their attributes, plates present."""
        return extract.extract_passages(self.tables, self.scheme, self.lookups.dims)

    @cached_property
    def complete(self) -> DataFrame:
        return clean.drop_incomplete(self.extract)

    @cached_property
    def pruned(self) -> DataFrame:
        return clean.prune_columns(self.complete)

    @cached_property
    def reads(self) -> int:
        """The number of reads in the windows, with or without a plate."""
        return tag_windows(self.tables.passages.select("passed_at"), self.scheme).count()

    @cached_property
    def hot(self) -> DataFrame | None:
        """The plates that are cut into time slices, None if there are none."""
        if self.reads <= self.policy.split_rows:
            return None
        probe = clean_plates(self.tables, self.scheme)
        return trajectory.find_hot_groups(probe, self.policy)

    @cached_property
    def sliced(self) -> DataFrame:
        """Clean passages with their ``_slice``, repeats included.

        The narrow source rows are shuffled once, on window, plate and time
        slice, right after the window filter; the dimension joins, the
        cleaning and all that follows per plate run on that partitioning
        without another exchange.
        """
        plates = extract.filter_plate_present(tag_windows(self.tables.passages, self.scheme))
        sliced = trajectory.assign_slices(plates, self.hot)
        sliced = trajectory.spread(sliced, self.reads, *trajectory.GROUP, "_slice", in_order=self.in_order)
        dims = self.lookups.dims.broadcast() if self.in_order else self.lookups.dims
        joined = extract.join_dimensions(self.tables, sliced, dims)
        narrowed = extract.project_extract(joined, ["window_start", "_slice"])
        return clean.prune_columns(clean.drop_incomplete(narrowed), ["_slice"])

    @cached_property
    def distinct(self) -> DataFrame:
        """Distinct clean passages; repeats are found where the shuffle has brought them together."""
        return self.sliced.distinct().select(*PASSAGE_COLUMNS)

    @cached_property
    def neighbours(self) -> DataFrame:
        """Distinct passages with trajectory neighbours and plate counts."""
        return trajectory.neighbours(self.sliced, self.hot, partitioned=True)

    @cached_property
    def checked(self) -> DataFrame:
        """Neighbours, failing on a non-numeric coordinate of a repeat plate."""
        return clean.require_numeric_coordinates(self.neighbours)

    @cached_property
    def trajectory(self) -> DataFrame:
        """Rows of plates with at least two distinct passages in their window."""
        return trajectory.trajectory_rows(self.checked)

    @cached_property
    def resolved_all(self) -> DataFrame:
        """Every distinct passage with distances and whole-second gaps."""
        edges = self.lookups.edges
        return resolve(self.checked, F.broadcast(edges) if self.in_order else edges)

    @cached_property
    def resolved(self) -> DataFrame:
        """Trajectory rows with distances and gaps, before the quality filters."""
        return trajectory.trajectory_rows(self.resolved_all)

    @cached_property
    def output(self) -> DataFrame:
        """The per-passage speed rows."""
        return derive(quality_filters(self.resolved, self.limit))


def stages(
    tables: Tables,
    scheme: WindowScheme,
    policy: trajectory.SkewPolicy | None = None,
    limit: int = SPEED_LIMIT,
    lookups: Lookups | None = None,
    in_order: bool = False,
) -> Stages:
    """Every stage of the transform for the windows of ``scheme``."""
    return Stages(tables, scheme, policy, limit, lookups, in_order)


def clean_plates(tables: Tables, scheme: WindowScheme) -> DataFrame:
    """Window, plate and time of every read with a plate: the skew probe's input."""
    tagged = tag_windows(tables.passages.select("passed_at", "plate"), scheme)
    return extract.filter_plate_present(tagged).select("window_start", "plate", "passed_at")


def passage_speeds(
    tables: Tables,
    scheme: WindowScheme,
    policy: trajectory.SkewPolicy | None = None,
    limit: int = SPEED_LIMIT,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Per-passage average speeds for every window of ``scheme``."""
    return stages(tables, scheme, policy, limit, lookups).output


def publish_columns(speeds: DataFrame, with_id: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Rename to the target's published names, in the target's order.

    ``keep`` names engine columns (such as ``window_start``) kept in front.
    """
    pairs = PUBLISHED_NAMES if with_id else PUBLISHED_NAMES[1:]
    return speeds.select(*(keep or []), *[F.col(engine).alias(published) for published, engine in pairs])
