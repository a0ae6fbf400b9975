"""CSV snapshots: one folder of semicolon-separated files per load window.

Each window with output rows is written under ``span=<first>_<last>``,
named by its earliest and latest output passage time
(``yyyyMMdd'T'HHmmss.SSSSSS`` on each side, so no colon reaches a path).
Every file is UTF-8 with a header of the 16 published names. Text is
written without trimming, quotes are doubled, times keep microseconds and
distances keep three decimals, so reading a snapshot back yields the
written values exactly. Writes replace only the spans being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from velocam.functions.columns import compact_stamp
from velocam.plans.windows import WindowScheme
from velocam.sources.schemas import SPEED_TARGET

SPAN_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"

NULL_TEXT = "\\N"

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Readers take this text for NULL; read_snapshots gives it back.
    "nullValue": NULL_TEXT,
    "multiLine": "true",
}


def span_names(speeds: DataFrame) -> DataFrame:
    """``window_start -> span``: one row per window with output rows."""
    bounds = speeds.groupBy("window_start").agg(F.min("data_hora").alias("_lo"), F.max("data_hora").alias("_hi"))
    span = F.concat(compact_stamp(F.col("_lo")), F.lit("_"), compact_stamp(F.col("_hi")))
    return bounds.select("window_start", span.alias("span"))


def write_snapshots(published: DataFrame, path: str) -> None:
    """Write ``published`` (``window_start`` plus the 16 published columns).

    The span table has one row per window, so it is broadcast. Rows are
    written in id order within each span.
    """
    spans = F.broadcast(span_names(published))
    cols = SPEED_TARGET.fieldNames()
    (
        published.join(spans, "window_start")
        .select(*cols, "span")
        .sortWithinPartitions("span", "id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("span")
        .csv(path)
    )


def read_snapshots(spark: SparkSession, path: str, scheme: WindowScheme) -> DataFrame:
    """Every snapshot under ``path`` with the published types and ``window_start``."""
    schema = StructType(SPEED_TARGET.fields + [StructField("span", StringType(), True)])
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    first = F.to_timestamp_ntz(F.substring_index(F.col("span"), "_", 1), F.lit(SPAN_FORMAT))
    # Speed rows have no NULL text, so a NULL can only have been the text that means it.
    columns = [
        F.coalesce(f.name, F.lit(NULL_TEXT)).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in SPEED_TARGET.fields
    ]
    return df.select(scheme.window_start(first).alias("window_start"), *columns)
