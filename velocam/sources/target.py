"""The speed target: numbered rows stored as Parquet, by load and day.

Every load writes its files to a folder of its own. When all of them are there, one
small record in the folder ``_loads`` names the load and its days, and only loads
with a record are read. So a load is either fully present or absent, on any
storage: nothing depends on folders being renamed at once. What a failed load
has left is never read, and loading again starts afresh. Days that already have
rows are refused, so loading the same rows twice adds nothing.

Loads are numbered, and a day has the rows of the latest load that names it. So days
are replaced in the same way: one record hides their old rows and shows the new ones.

Two loads of the same day must not run at the same time: neither would see the
other's record.

A JDBC target is also supported for databases; there Spark commits per
task, so a day is atomic only when written through a staging table.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velocam.sources.schemas import LOADS, SPEED_TARGET, SPEED_TARGET_STORED


class AlreadyLoaded(RuntimeError):
    """Raised when an append would touch a day that already has rows."""


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def finished_loads(spark: SparkSession, path: str) -> DataFrame:
    """``load, day`` for every day with rows, and the load that they are from."""
    latest = F.max("number").over(Window.partitionBy("day"))
    records = _read_or_empty(spark, f"{path}/_loads", LOADS).withColumn("_latest", latest)
    return records.where("load IS NOT NULL AND number = _latest").select("load", "day")


def _part() -> Column:
    """Names the files of one load and day; made of partition columns only, so that other files are not opened."""
    return F.concat_ws("/", F.col("load"), F.coalesce(F.col("day").cast("string"), F.lit("")))


def read_target(spark: SparkSession, path: str, days: list[date] | None = None) -> DataFrame:
    """The rows of every day, or of some ``days`` only; empty if nothing was loaded."""
    records = finished_loads(spark, path)
    if days is not None:
        records = records.where(F.col("day").isin(days))
    # One short text for each loaded day.
    parts = [r["part"] for r in records.select(_part().alias("part")).collect()]
    if not parts:
        return spark.createDataFrame([], SPEED_TARGET)
    rows = spark.read.schema(SPEED_TARGET_STORED).parquet(path).where(_part().isin(parts))
    return rows.select(*SPEED_TARGET.fieldNames())


def stored_days(spark: SparkSession, path: str, first_day: date, last_day: date) -> DataFrame:
    """Days of ``first_day..last_day`` with rows in the target.

    Read from the records of loads, so the cost does not grow with the rows
    already loaded.
    """
    days = finished_loads(spark, path).select("day").distinct()
    return days.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))


def max_id(target: DataFrame) -> int:
    """Highest id in the target, 0 when it is empty."""
    return int(target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("max_id")).first()["max_id"])


def _write_files(rows: DataFrame, path: str, load: str) -> list[date]:
    """Write the files of a load and return its days: at most one value per load window."""
    folder = f"{path}/load={load}"
    rows.select(*SPEED_TARGET.fieldNames()).withColumn("day", F.to_date("data_hora")).write.partitionBy("day").parquet(folder)
    written = rows.sparkSession.read.schema("id long, day date").parquet(folder)
    return sorted((r["day"] for r in written.select("day").distinct().collect()), key=lambda day: day or date.min)


def _record(spark: SparkSession, path: str, load: str, days: list[date], emptied: list[date] | None = None) -> None:
    """Make a load visible by adding a single file that names it and its days."""
    number = 1 + _read_or_empty(spark, f"{path}/_loads", LOADS).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    rows = [(load, day, number) for day in days] + [(None, day, number) for day in emptied or []]
    spark.createDataFrame(rows, LOADS).coalesce(1).write.mode("append").parquet(f"{path}/_loads")


def append_days(spark: SparkSession, rows: DataFrame, path: str) -> list[date]:
    """Append the 16-column ``rows`` to the target, all or nothing.

    Returns the days written. Raises :class:`AlreadyLoaded` if any of them
    already has a row in the target.
    """
    load = uuid.uuid4().hex
    days = _write_files(rows, path, load)
    if days:
        present = finished_loads(spark, path).where(F.col("day").isin(days)).select("day").distinct().collect()
        if present:
            raise AlreadyLoaded(f"days already loaded: {sorted(r['day'] for r in present)}")
        _record(spark, path, load, days)
    return days


def replace_days(spark: SparkSession, rows: DataFrame, path: str, days: list[date]) -> None:
    """Replace all rows of ``days`` by the 16-column ``rows``, all days or none.

    A day without new rows ends up empty. ``rows`` may be made from the
    target's own rows, as no file is changed. Rows of other days are an error.
    """
    load = uuid.uuid4().hex
    written = _write_files(rows, path, load)
    if not set(written) <= set(days):
        raise ValueError(f"rows of days that are not to be replaced: {sorted(set(written) - set(days), key=str)}")
    if days:
        _record(spark, path, load, written, [day for day in days if day not in written])


def write_target(rows: DataFrame, path: str) -> None:
    """Create a target from ``rows`` (the 16 published columns)."""
    if not finished_loads(rows.sparkSession, path).isEmpty():
        raise AlreadyLoaded(f"there is a target in {path} already")
    append_days(rows.sparkSession, rows, path)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append the 16-column ``rows`` to a database table in batched inserts."""
    props = {"batchsize": "10000", "isolationLevel": "READ_COMMITTED", **(properties or {})}
    rows.select(*SPEED_TARGET.fieldNames()).write.jdbc(url, table, mode="append", properties=props)
