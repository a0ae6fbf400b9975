"""Ways through the network of known road distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.operators.distances import PAIR
from velocam.session import stored

FROM, TO = PAIR[:2], PAIR[2:]


def shortest_ways(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """The shortest way from every start to every point it reaches: ``PAIR + distance_m``.

    ``edges`` has one-way pairs with their distance, ``starts`` the points
    ``from_lat, from_lon``. Points are equal only as exact text. Pairs with a
    NULL or negative distance are no way. A way has one edge or more, so a
    start is reached from itself over a round trip only.

    Each round makes the ways that the last one found or shortened one edge
    longer, and keeps the best way to each point. It ends when no way gets
    shorter, after as many rounds as the longest best way has edges.
    """
    roads = stored(edges.where("distance_m >= 0").groupBy(*PAIR).agg(F.min("distance_m").alias("distance_m")), "roads")
    known = roads.join(starts.select(*FROM).distinct(), FROM, "left_semi").select(*PAIR, "distance_m", F.lit(True).alias("new"))
    known = stored(known, "ways")
    onward = roads.select(*[F.col(a).alias(b) for a, b in zip(FROM, TO)], *[F.col(c).alias(f"next_{c}") for c in TO], F.col("distance_m").alias("more"))
    while not (latest := known.where("new")).isEmpty():
        longer = latest.join(onward, TO).groupBy(*FROM, *[F.col(f"next_{c}").alias(c) for c in TO]).agg(F.min(F.col("distance_m") + F.col("more")).alias("found"))
        merged = known.drop("new").join(longer, PAIR, "full")
        shorter = F.col("found").isNotNull() & (F.col("distance_m").isNull() | (F.col("found") < F.col("distance_m")))
        known = stored(merged.select(*PAIR, F.least("distance_m", "found").alias("distance_m"), shorter.alias("new")), "ways")
    return known.drop("new")


def missing_distance_pairs(trajectory_rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Directed pairs of points that vehicles drive but ``edges`` lacks: ``PAIR, legs, detour_m``.

    ``trajectory_rows`` has each passage's point and ``next_lat, next_lon``.
    ``legs`` counts how often a pair was driven, ``detour_m`` is the shortest
    known way round, NULL if there is none.
    """
    moves = F.col("next_lat").isNotNull() & ((F.col("lat") != F.col("next_lat")) | (F.col("lon") != F.col("next_lon")))
    columns = [F.col(c).alias(name) for c, name in zip(["lat", "lon", "next_lat", "next_lon"], PAIR)]
    # Summed up by pair before the lookup: there are far fewer pairs than passages.
    driven = trajectory_rows.where(moves).select(*columns).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("legs"))
    missing = stored(driven.join(edges, PAIR, "left_anti"), "missing-pairs")
    ways = shortest_ways(edges, missing).withColumnRenamed("distance_m", "detour_m")
    return missing.join(ways, PAIR, "left").select(*PAIR, "legs", "detour_m")
