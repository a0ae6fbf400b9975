"""Jobs that read the source tables as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.jobs.common import tables

SCAN_PASSAGES_SQL = """
SELECT passed_at, plate, speed_measured, speed_considered, equipment_id, lane_id, class_id FROM passages"""

SCAN_DISTANCES_SQL = """
SELECT id, from_camera, from_lat, from_lon, to_camera, to_lat, to_lon, to_address, from_address,
       distance_text, distance_m, duration_text, duration_s
FROM distances"""

SCAN_HISTORY_SQL = "SELECT data_hora FROM history"

PARSE_TIMESTAMP_SQL = """
SELECT 'passages' AS source, passed_at AS ts, CAST(passed_at AS DATE) AS day FROM passages
UNION ALL
SELECT 'history' AS source, data_hora AS ts, CAST(data_hora AS DATE) AS day FROM history"""

COORDS_TO_TEXT_SQL = """
SELECT 'sites' AS source, id AS ref, lat, lon FROM sites
UNION ALL
SELECT 'distances_from' AS source, id AS ref, from_lat AS lat, from_lon AS lon FROM distances
UNION ALL
SELECT 'distances_to' AS source, id AS ref, to_lat AS lat, to_lon AS lon FROM distances"""


def scan_passages(spark: SparkSession, root: str) -> DataFrame:
    """The raw passages, every stored row, bound to the declared schema."""
    return tables(spark, root).passages


def scan_distances(spark: SparkSession, root: str) -> DataFrame:
    """The whole distance table, 13 columns in stored order, coordinates as text."""
    return tables(spark, root).distances


def scan_history(spark: SparkSession, root: str) -> DataFrame:
    """Passage times of the rows already loaded into the speed target."""
    return tables(spark, root).history.select("data_hora")


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Passage and load times as zone-less timestamps, with their calendar date."""
    t = tables(spark, root)
    p = t.passages.select(F.lit("passages").alias("source"), F.col("passed_at").alias("ts"))
    h = t.history.select(F.lit("history").alias("source"), F.col("data_hora").alias("ts"))
    return p.unionByName(h).withColumn("day", F.to_date("ts"))


def coords_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Site and distance-endpoint coordinates as text, exactly as stored."""
    t = tables(spark, root)
    sites = t.sites.select(F.lit("sites").alias("source"), F.col("id").alias("ref"), "lat", "lon")
    d = t.distances
    frm = d.select(F.lit("distances_from").alias("source"), F.col("id").alias("ref"), F.col("from_lat").alias("lat"), F.col("from_lon").alias("lon"))
    to = d.select(F.lit("distances_to").alias("source"), F.col("id").alias("ref"), F.col("to_lat").alias("lat"), F.col("to_lon").alias("lon"))
    text = F.col("lat").cast("string"), F.col("lon").cast("string")
    return sites.unionByName(frm).unionByName(to).select("source", "ref", text[0].alias("lat"), text[1].alias("lon"))
