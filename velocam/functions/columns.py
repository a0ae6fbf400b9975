"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation. Timestamps are ``timestamp_ntz`` throughout;
the helpers below avoid functions that would route a zone-less value
through the session time zone (``date_trunc``, ``date_format``).
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns that order a plate's passages at one instant, after the time
# itself. Distinct passages are unique over these, so the order is total.
TIE_BREAK = [
    "lat",
    "lon",
    "serial_no",
    "speed_measured",
    "district",
    "region",
    "class_code",
    "class_desc",
]

# Trajectory order inside a window and plate.
TRAJECTORY_ORDER = ["passed_at", *TIE_BREAK]

# Full sort key of the output: window, plate, then trajectory order.
SORT_KEY = ["window_start", "plate", *TRAJECTORY_ORDER]

# A coordinate in point form: optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def ntz(value: datetime | date) -> Column:
    """A zone-less timestamp literal, usable in pushed-down filters."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def day_start(ts: Column) -> Column:
    """Midnight of the calendar day of a zone-less timestamp."""
    return F.to_date(ts).cast("timestamp_ntz")


def hours(n: Column | int) -> Column:
    """A day-time interval of ``n`` hours."""
    return F.make_dt_interval(F.lit(0), n if isinstance(n, Column) else F.lit(n), F.lit(0), F.lit(0))


def decimal_point(c: Column) -> Column:
    """Replace every decimal comma by a point; other characters untouched."""
    return F.translate(c, ",", ".")


def is_decimal_number(c: Column) -> Column:
    """True when a point-form coordinate is a plain decimal number."""
    return c.rlike(DECIMAL_NUMBER)


def plate_present(plate: Column) -> Column:
    """A plate that is not NULL and not empty once trailing spaces are ignored."""
    return plate.isNotNull() & (F.rtrim(plate) != F.lit(""))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both zone-less).

    Subtracting two zone-less timestamps gives a day-time interval without
    consulting any time zone; ``timestamp_diff`` would instead pass both
    through the session zone and be off across a daylight-saving change.
    """
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to a later ``end`` (both zone-less), fraction dropped.

    Much cheaper than counting microseconds first, which takes decimals.
    """
    return (end - start).cast("interval second").cast("long")


def whole_seconds(micros: Column) -> Column:
    """Whole seconds of a non-negative microsecond count, fraction dropped."""
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def resolve_distance(forward_m: Column, back_m: Column) -> Column:
    """Forward distance to the next camera, else the one back to the previous."""
    return F.coalesce(forward_m, back_m)


def average_speed(distance_m: Column, elapsed_s: Column) -> Column:
    """``(metres / seconds) * 3.6`` in doubles, in that order; NULL for 0 s."""
    return F.try_divide(distance_m.cast("double"), elapsed_s.cast("double")) * F.lit(3.6)


def round_half_even_3(x: Column) -> Column:
    """Three decimals: scale by 1000, round half to even, unscale."""
    return F.rint(x * F.lit(1000.0)) / F.lit(1000.0)


def metres_to_km(distance_m: Column) -> Column:
    """Metres as kilometres with three decimals, exact for whole metres."""
    return (distance_m.cast("decimal(12,0)") * F.lit(Decimal("0.001"))).cast("decimal(12,3)")


def hour_minute(ts: Column) -> Column:
    """24-hour ``HH:MM`` of a zone-less timestamp, seconds dropped."""
    return F.concat(
        F.lpad(F.hour(ts).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.minute(ts).cast("string"), 2, "0"),
    )


def compact_stamp(ts: Column) -> Column:
    """``yyyyMMdd'T'HHmmss.SSSSSS`` text of a zone-less timestamp (no colons)."""
    micros = micros_between(day_start(ts), ts) % F.lit(1_000_000)

    def pad(c: Column, n: int) -> Column:
        return F.lpad(c.cast("string"), n, "0")

    return F.concat(
        pad(F.year(ts), 4),
        pad(F.month(ts), 2),
        pad(F.dayofmonth(ts), 2),
        F.lit("T"),
        pad(F.hour(ts), 2),
        pad(F.minute(ts), 2),
        pad(F.second(ts), 2),
        F.lit("."),
        pad(micros, 6),
    )
