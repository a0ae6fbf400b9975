"""Road distances between camera sites, looked up by coordinate text.

The routing table may repeat a directed pair under other ids. Pairs are
collapsed to one edge first: repeated rows with one value count once, a
row without a distance is a failed lookup and is ignored, and two
different values for a pair are an error that stops any job using the
edges. Coordinates are compared as exact text (``-20.1`` is not
``-20.10``), and directions are never merged (A→B is not B→A).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.columns import decimal_point

PAIR = ["from_lat", "from_lon", "to_lat", "to_lon"]


def directed_edges(distances: DataFrame) -> DataFrame:
    """One row per directed coordinate pair with a distance: ``PAIR + distance_m``.

    A pair with conflicting distances raises when the edges are computed.
    """
    grouped = distances.where(F.col("distance_m").isNotNull()).groupBy(*PAIR).agg(
        F.min("distance_m").alias("_lo"), F.max("distance_m").alias("_hi")
    )
    conflict = F.raise_error(
        F.concat(
            F.lit("conflicting road distances for pair "),
            F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("NULL")) for c in PAIR]),
        )
    )
    value = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(conflict.cast("long"))
    return grouped.select(*PAIR, value.alias("distance_m"))


def lookup(df: DataFrame, edges: DataFrame, a_lat: str, a_lon: str, b_lat: str, b_lon: str, out: str) -> DataFrame:
    """Add ``out`` = D(a→b), NULL when the pair has no edge."""
    e = edges.select(
        F.col("from_lat").alias("_e_from_lat"),
        F.col("from_lon").alias("_e_from_lon"),
        F.col("to_lat").alias("_e_to_lat"),
        F.col("to_lon").alias("_e_to_lon"),
        F.col("distance_m").alias(out),
    )
    cond = (
        (F.col(a_lat) == F.col("_e_from_lat"))
        & (F.col(a_lon) == F.col("_e_from_lon"))
        & (F.col(b_lat) == F.col("_e_to_lat"))
        & (F.col(b_lon) == F.col("_e_to_lon"))
    )
    return df.join(e, cond, "left").drop("_e_from_lat", "_e_from_lon", "_e_to_lat", "_e_to_lon")


def edge_conflicts(distances: DataFrame) -> DataFrame:
    """Directed pairs whose non-NULL distances are not all equal."""
    return (
        distances.groupBy(*PAIR)
        .agg(F.count_distinct("distance_m").alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
    )


def duplicate_edges(distances: DataFrame) -> DataFrame:
    """Directed pairs stored in more than one row, with their distinct values."""
    return (
        distances.groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("edge_rows"), F.count_distinct("distance_m").alias("distinct_values"))
        .where(F.col("edge_rows") > 1)
    )


def unmatched_sites(sites: DataFrame, distances: DataFrame) -> DataFrame:
    """Sites whose point-form coordinates are no endpoint of any distance pair."""
    points = sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "id", decimal_point(F.col("lat")).alias("lat"), decimal_point(F.col("lon")).alias("lon")
    )
    endpoints = (
        distances.select(F.col("from_lat").alias("lat"), F.col("from_lon").alias("lon"))
        .unionByName(distances.select(F.col("to_lat").alias("lat"), F.col("to_lon").alias("lon")))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .distinct()
    )
    return points.join(endpoints, ["lat", "lon"], "left_anti").select("id", "lat", "lon")
