"""A log of late reads: what each day's arrivals changed in windows of earlier days.

The reads that arrive on one date are one batch of the feed. They can be spread
over any files and be read in any number of micro-batches, so the stream keeps
sums by arrival date and window day: at most one row for each pair of days.
The log follows from these sums. A window is recomputed on every date that brings
reads for it after the first such date.

The sums are Spark's streaming state and are saved with the stream's progress, so
a restart neither loses nor repeats a read. Every micro-batch adds a small new
revision of the sums to the output folder; readers take the latest one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocam.functions.columns import micros_between, plate_present
from velocam.plans.windows import DailyWindows
from velocam.sources.schemas import ARRIVALS

SUMS = "batch_date date, day date, reads long, max_delay_us long, revision long"


def arrival_sums(arrivals: DataFrame, scheme: DailyWindows) -> DataFrame:
    """Reads by arrival date and the window ``day`` they belong to, NULL for none."""
    t = F.col("passed_at")
    inside = (t >= F.lit(scheme.span_start).cast("timestamp_ntz")) & (t < F.lit(scheme.span_end).cast("timestamp_ntz"))
    belongs = inside & scheme.membership(t, scheme.window_start(t)) & plate_present(F.col("plate"))
    return arrivals.groupBy(F.to_date("arrived_at").alias("batch_date"), F.when(belongs, F.to_date(t)).alias("day")).agg(
        F.count(F.lit(1)).alias("reads"), F.max(micros_between(t, F.col("arrived_at"))).alias("max_delay_us")
    )


def revision_log(sums: DataFrame) -> DataFrame:
    """One row for each arrival date: ``batch_date, reads, late_reads, max_delay_s, recomputed_days``."""
    earlier = F.row_number().over(Window.partitionBy("day").orderBy("batch_date")) > 1
    late = F.col("day") < F.col("batch_date")
    again = F.when(F.col("day").isNotNull() & F.col("earlier"), F.col("day"))
    return (
        sums.withColumn("earlier", earlier)
        .groupBy("batch_date")
        .agg(
            F.sum("reads").alias("reads"),
            F.coalesce(F.sum(F.when(late, F.col("reads"))), F.lit(0)).cast("long").alias("late_reads"),
            F.floor(F.max(F.when(late, F.col("max_delay_us"))) / 1_000_000).cast("long").alias("max_delay_s"),
            F.sort_array(F.collect_list(again)).alias("recomputed_days"),
        )
    )


def start(
    spark: SparkSession,
    source_path: str,
    scheme: DailyWindows,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the log over Parquet files of arrivals under ``source_path``.

    With ``available_now`` the query takes in what has arrived and stops;
    started again, it goes on with the files that are new.
    """
    reader = spark.readStream.schema(ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def save(sums: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch adds the same rows again, which readers count once.
        # The few rows are shuffled into one file: coalesced, all parts of the state would be opened in a single task.
        sums.withColumn("revision", F.lit(batch_id).cast("long")).repartition(1).write.mode("append").parquet(output_path)

    sums = arrival_sums(reader.parquet(source_path), scheme)
    writer = sums.writeStream.outputMode("complete").foreachBatch(save).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_log(spark: SparkSession, output_path: str) -> DataFrame:
    """The log of all arrivals taken in so far; empty before the first ones."""
    try:
        saved = spark.read.schema(SUMS).parquet(output_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        saved = spark.createDataFrame([], SUMS)
    latest = saved.agg(F.max("revision")).first()[0]
    return revision_log(saved.where(F.col("revision") == F.lit(latest)).distinct())
