"""Load windows: which window a passage belongs to, and which are pending.

A load is cut into tumbling windows; counts, neighbours and trips never
cross a window edge. Two schemes exist:

* :class:`DailyWindows` -- one window per calendar day, closed at
  ``23:59:59.000000``; reads later in that last second belong to no window.
* :class:`HalfDayWindows` -- half-open ``[s, s + 12 h)`` windows aligned to
  midnight, so no read is lost at an edge.

Tagging a row with its window is a pure column expression (no join), and
the overall range is added as literal bounds so it reaches the Parquet scan.
Pending windows are those whose calendar date has no loaded row; one
loaded row marks its whole day as done, for both schemes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.functions.columns import day_start, hours, ntz


@dataclass(frozen=True)
class DailyWindows:
    """Closed daily windows ``[d 00:00:00, d 23:59:59]`` for ``first_day..last_day``."""

    first_day: date
    last_day: date
    only: tuple[datetime, ...] | None = field(default=None)

    @property
    def span_start(self) -> datetime:
        return datetime(self.first_day.year, self.first_day.month, self.first_day.day)

    @property
    def span_end(self) -> datetime:
        """Exclusive end of the whole range."""
        return self.span_start + timedelta(days=(self.last_day - self.first_day).days + 1)

    @property
    def width(self) -> timedelta:
        return timedelta(days=1)

    def window_start(self, ts: Column) -> Column:
        return day_start(ts)

    def membership(self, ts: Column, start: Column) -> Column:
        return ts <= start + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59))

    def starts(self) -> list[datetime]:
        n = (self.last_day - self.first_day).days + 1
        return [self.span_start + timedelta(days=i) for i in range(n)]

    def windows(self, spark: SparkSession) -> DataFrame:
        """One row per window: ``day``, ``window_start`` and closed ``window_end``."""
        days = spark.range(1).select(
            F.explode(F.sequence(F.lit(self.first_day), F.lit(self.last_day), F.expr("INTERVAL 1 DAY"))).alias("day")
        )
        start = F.col("day").cast("timestamp_ntz")
        return days.select(
            "day",
            start.alias("window_start"),
            (start + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59))).alias("window_end"),
        )

    def restricted(self, starts: list[datetime]) -> "DailyWindows":
        return DailyWindows(self.first_day, self.last_day, tuple(sorted(starts)))


@dataclass(frozen=True)
class HalfDayWindows:
    """Half-open windows ``[s, s + width)`` from ``first_day`` 00:00 to the end of ``last_day``."""

    first_day: date
    last_day: date
    width_hours: int = 12
    only: tuple[datetime, ...] | None = field(default=None)

    def __post_init__(self) -> None:
        if 24 % self.width_hours:
            raise ValueError("window width must divide a day")

    @property
    def span_start(self) -> datetime:
        return datetime(self.first_day.year, self.first_day.month, self.first_day.day)

    @property
    def span_end(self) -> datetime:
        return self.span_start + timedelta(days=(self.last_day - self.first_day).days + 1)

    @property
    def width(self) -> timedelta:
        return timedelta(hours=self.width_hours)

    def window_start(self, ts: Column) -> Column:
        slot = F.floor(F.hour(ts) / F.lit(self.width_hours)).cast("int") * F.lit(self.width_hours)
        return day_start(ts) + hours(slot)

    def membership(self, ts: Column, start: Column) -> Column:
        return F.lit(True)

    def starts(self) -> list[datetime]:
        step = timedelta(hours=self.width_hours)
        n = int((self.span_end - self.span_start) / step)
        return [self.span_start + i * step for i in range(n)]

    def windows(self, spark: SparkSession) -> DataFrame:
        """One row per window: ``window_start``, exclusive ``window_end`` and ``day``."""
        step = F.expr(f"INTERVAL {self.width_hours} HOURS")
        last_start = self.span_end - timedelta(hours=self.width_hours)
        starts = spark.range(1).select(
            F.explode(F.sequence(ntz(self.span_start), ntz(last_start), step)).alias("window_start")
        )
        return starts.select(
            "window_start",
            (F.col("window_start") + hours(self.width_hours)).alias("window_end"),
            F.to_date("window_start").alias("day"),
        )

    def restricted(self, starts: list[datetime]) -> "HalfDayWindows":
        return HalfDayWindows(self.first_day, self.last_day, self.width_hours, tuple(sorted(starts)))


@dataclass(frozen=True)
class WholePeriod:
    """All reads that fall in a window of ``scheme``, as one window without inner edges."""

    scheme: DailyWindows | HalfDayWindows
    only: tuple[datetime, ...] | None = field(default=None, init=False)

    @property
    def span_start(self) -> datetime:
        return self.scheme.span_start

    @property
    def span_end(self) -> datetime:
        return self.scheme.span_end

    def window_start(self, ts: Column) -> Column:
        # The start for every time of the period. Spark would put a plain constant in the place of the column,
        # no longer see that rows dealt out by it are together, and shuffle them again.
        return F.least(ts, ntz(self.span_start))

    def membership(self, ts: Column, start: Column) -> Column:
        return self.scheme.membership(ts, self.scheme.window_start(ts))


WindowScheme = DailyWindows | HalfDayWindows | WholePeriod


def tag_windows(df: DataFrame, scheme: WindowScheme, ts: str = "passed_at") -> DataFrame:
    """Keep rows inside a window of ``scheme`` and add their ``window_start``.

    NULL times and times outside the range belong to no window. When the
    scheme is restricted to some windows, only those are kept; their bounds
    are also pushed to the scan as literals.
    """
    t = F.col(ts)
    lo, hi = scheme.span_start, scheme.span_end
    if scheme.only is not None:
        if not scheme.only:
            return df.where(F.lit(False)).withColumn("window_start", F.lit(None).cast("timestamp_ntz"))
        lo = max(lo, min(scheme.only))
        hi = min(hi, max(scheme.only) + scheme.width)
    start = scheme.window_start(t)
    cond = (t >= ntz(lo)) & (t < ntz(hi)) & scheme.membership(t, start)
    if scheme.only is not None:
        cond = cond & start.isin([ntz(s) for s in scheme.only])
    return df.where(cond).withColumn("window_start", start)


def loaded_days(history: DataFrame, ts: str = "data_hora") -> DataFrame:
    """Distinct calendar days that already have at least one loaded row."""
    return history.select(F.to_date(ts).alias("day")).where(F.col("day").isNotNull()).distinct()


def pending_windows(
    spark: SparkSession, scheme: WindowScheme, history: DataFrame, loaded: DataFrame | None = None
) -> DataFrame:
    """Windows of ``scheme`` whose calendar date has no loaded row.

    The window table holds one row per window, so the anti-join's probe
    side is tiny; the loaded days come from a partial aggregation of
    ``history``, or directly from ``loaded`` (a ``day`` column) when given.
    """
    days = loaded if loaded is not None else loaded_days(history)
    return scheme.windows(spark).join(days, "day", "left_anti")


def pending_starts(
    spark: SparkSession, scheme: WindowScheme, history: DataFrame, loaded: DataFrame | None = None
) -> list[datetime]:
    """Collect the pending window starts: at most one value per window."""
    rows = pending_windows(spark, scheme, history, loaded).select("window_start").collect()
    return sorted(r["window_start"] for r in rows)


def day_key(history: DataFrame) -> DataFrame:
    """Calendar day of every loaded row, as a date and as ``yyyy-MM-dd`` text."""
    day = F.to_date("data_hora")
    return history.select("id", day.alias("day"), F.date_format(day, "yyyy-MM-dd").alias("day_text"))
