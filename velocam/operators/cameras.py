"""Health of the cameras: reads and silences of every unit on every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocam.functions.columns import day_start, micros_between, ntz, plate_present
from velocam.operators.clean import complete
from velocam.operators.extract import EXTRACT_COLUMNS, join_dimensions
from velocam.operators.speed import SPEED_LIMIT
from velocam.plans.windows import DailyWindows
from velocam.sources.tables import Tables

DAY_SECONDS = 86_400


def camera_day_health(tables: Tables, scheme: DailyWindows, limit: int = SPEED_LIMIT) -> DataFrame:
    """Reads, usable reads, misread speeds and longest silence per camera unit and day.

    Every unit has a row for every day of ``scheme``, silent ones included. A read
    is usable if the speed transform keeps it after dropping incomplete rows.

    Reads are first summed up by camera and second. Silences within a second are
    shorter than one, so the longest silence in whole seconds is between reads
    of different seconds. What is sorted is never more than a day's seconds,
    whatever the traffic.
    """
    t = F.col("passed_at")
    inside = (t >= ntz(scheme.span_start)) & (t < ntz(scheme.span_end)) & F.col("equipment_id").isNotNull()
    usable = scheme.membership(t, scheme.window_start(t)) & plate_present(F.col("plate")) & complete(EXTRACT_COLUMNS)
    second = F.floor(micros_between(day_start(t), t) / 1_000_000)
    reads = join_dimensions(tables, tables.passages.where(inside))
    seconds = reads.groupBy("equipment_id", F.to_date(t).alias("day"), second.alias("second")).agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_if(usable).alias("usable_reads"),
        F.count_if(F.col("speed_measured") > limit).alias("overspeed_reads"),
        F.min(t).alias("first"),
        F.max(t).alias("last"),
    )
    before = F.lag("last").over(Window.partitionBy("equipment_id", "day").orderBy("second"))
    silence = micros_between(F.coalesce(before, F.col("day").cast("timestamp_ntz")), F.col("first"))
    totals = [F.sum(c).alias(c) for c in ("reads", "usable_reads", "overspeed_reads")]
    days = seconds.withColumn("silence", silence).groupBy("equipment_id", "day").agg(*totals, F.max("silence").alias("silence"), F.max("last").alias("last"))
    midnight = F.date_add("day", 1).cast("timestamp_ntz")
    longest = F.floor(F.greatest("silence", micros_between(F.col("last"), midnight)) / 1_000_000)
    calendar = tables.equipment.select(
        F.col("id").alias("equipment_id"), F.explode(F.sequence(F.lit(scheme.first_day), F.lit(scheme.last_day), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return calendar.join(days.withColumn("longest", longest), ["equipment_id", "day"], "left").select(
        "equipment_id",
        "day",
        number("reads"),
        number("usable_reads"),
        number("overspeed_reads"),
        F.coalesce("longest", F.lit(DAY_SECONDS)).cast("long").alias("longest_silence_s"),
    )
