"""Read text tables in a way that suits operators written in Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows that Python gets at once. Spark's default of 10,000 is meant for numbers;
# as many texts take hundreds of megabytes in every worker.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches that suit long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read_texts(spark: SparkSession, root: str, table: str = "documents") -> DataFrame:
    """A table of texts under ``root``, for processing in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{root}/{table}.parquet")


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until ``frame`` has no such column."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
