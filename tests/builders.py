"""Small, hand-built source tables for unit tests.

All plates, cameras, places and distances here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from velocam.sources.schemas import SOURCE_SCHEMAS
from velocam.sources.tables import Tables

# Sites A-D, stored with decimal commas as the camera database does.
SITES = {
    "A": ("-19,90", "-43,90"),
    "B": ("-19,91", "-43,91"),
    "C": ("-19,92", "-43,92"),
    "D": ("-19,93", "-43,93"),
}
SITE_IDS = {"A": 1, "B": 2, "C": 3, "D": 4}

# Directed edges in metres, keyed by point-form coordinates; A->B twice.
EDGES = [("A", "B", 1000), ("A", "B", 1000), ("B", "A", 1200), ("B", "C", 3000), ("C", "B", 3300), ("C", "D", 500), ("A", "A", 0)]


def point(site: str) -> tuple[str, str]:
    lat, lon = SITES[site]
    return lat.replace(",", "."), lon.replace(",", ".")


def tables(
    spark: SparkSession,
    passages: list[tuple],
    edges: list[tuple] = EDGES,
    sites: dict[str, tuple[str, str]] = SITES,
    history: list[tuple] | None = None,
) -> Tables:
    """Tables where lane ``n`` sits at site ``n``; every passage uses camera 1 and class 1.

    ``passages`` rows are ``(time, plate, site, measured, considered)``.
    """
    site_ids = {name: i + 1 for i, name in enumerate(sites)}
    p_rows = [(t, plate, m, c, 1, site_ids[s] if s else 99, 1) for t, plate, s, m, c in passages]
    d_rows = []
    for i, (a, b, metres) in enumerate(edges):
        (alat, alon), (blat, blon) = (sites[a][0].replace(",", "."), sites[a][1].replace(",", ".")), (
            sites[b][0].replace(",", "."),
            sites[b][1].replace(",", "."),
        )
        d_rows.append((i + 1, a, alat, alon, b, blat, blon, "to", "from", f"{metres} m", metres, "1 min", 60))
    frames = {
        "passages": p_rows,
        "equipment": [(1, "S")],
        "lanes": [(i, i, "D") for i in site_ids.values()],
        "sites": [(i, 1, sites[name][0], sites[name][1]) for name, i in site_ids.items()],
        "regions": [(1, "R")],
        "classes": [(1, 1, "car")],
        "distances": d_rows,
        "history": history or [],
    }
    return Tables(**{name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in frames.items()})


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)
