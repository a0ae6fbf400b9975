"""Readers for the camera tables, from Parquet folders or a JDBC database.

A ``Tables`` bundle holds one lazily read DataFrame per source table. All
readers apply the declared schemas of :mod:`velocam.sources.schemas`, so
columns bind by name and keep their declared types (zone-less timestamps,
coordinates as text).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.sources.schemas import SOURCE_SCHEMAS


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source table with its declared schema, columns bound by name."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict[str, str] | None = None,
    predicates: list[str] | None = None,
    source_columns: dict[str, str] | None = None,
) -> DataFrame:
    """Read one source table over JDBC with its declared schema.

    ``predicates`` splits the read into one partition per ``WHERE`` clause,
    for example one per load window, so executors read windows in parallel.
    ``source_columns`` maps each declared name to the database's column
    name; without it, columns are taken in stored order (as for the routing
    table, whose 13 columns are fixed). ``preferTimestampNTZ`` keeps
    passage times zone-less.
    """
    schema = SOURCE_SCHEMAS[name]
    props = {"preferTimestampNTZ": "true", "fetchsize": "10000", **(properties or {})}
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if source_columns:
        df = df.select(*[F.col(source_columns[f.name]).alias(f.name) for f in schema.fields])
    else:
        df = df.toDF(*schema.fieldNames())
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def window_predicates(column: str, starts: list, width_hours: int, closed_daily: bool = False) -> list[str]:
    """One JDBC ``WHERE`` clause per load window, for :func:`read_jdbc_table`.

    Daily windows that close at ``23:59:59`` use ``<=`` on that second;
    other windows are half-open.
    """
    out = []
    for s in starts:
        if closed_daily:
            end = s + timedelta(hours=23, minutes=59, seconds=59)
            out.append(f"{column} >= '{s:%Y-%m-%d %H:%M:%S}' AND {column} <= '{end:%Y-%m-%d %H:%M:%S}'")
        else:
            end = s + timedelta(hours=width_hours)
            out.append(f"{column} >= '{s:%Y-%m-%d %H:%M:%S}' AND {column} < '{end:%Y-%m-%d %H:%M:%S}'")
    return out


@dataclass(frozen=True)
class Tables:
    """The source tables of one camera database."""

    passages: DataFrame
    equipment: DataFrame
    lanes: DataFrame
    sites: DataFrame
    regions: DataFrame
    classes: DataFrame
    distances: DataFrame
    history: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, suffix: str = ".parquet") -> "Tables":
        """Bind every table under ``root``, each a Parquet file or folder named ``<table><suffix>``."""
        folder = root.rstrip("/")
        return cls(**{name: read_parquet_table(spark, f"{folder}/{name}{suffix}", name) for name in SOURCE_SCHEMAS})

    def replace(self, **frames: DataFrame) -> "Tables":
        values = {name: getattr(self, name) for name in SOURCE_SCHEMAS}
        values.update(frames)
        return Tables(**values)
