"""Extraction: passages of each load window with their dimension attributes.

The fact table is joined to five small dimension tables, one by one: lanes
lead to sites and these to regions. Spark knows the size of each of these tables
and broadcasts them as long as they are small, so the fact side never shuffles.
It would not know the size of a table that is joined from them beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.columns import plate_present
from velocam.plans.windows import WindowScheme, tag_windows
from velocam.sources.tables import Tables

EXTRACT_COLUMNS = [
    "passed_at",
    "plate",
    "speed_measured",
    "speed_considered",
    "lat",
    "lon",
    "serial_no",
    "district",
    "region",
    "class_code",
    "class_desc",
]


@dataclass(frozen=True)
class Dimensions:
    """The lookup tables joined to passages."""

    equipment: DataFrame
    lanes: DataFrame
    sites: DataFrame
    regions: DataFrame
    classes: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "Dimensions":
        """The lookups in the shape the fact table joins them."""
        return cls(
            tables.equipment.select(F.col("id").alias("equipment_id"), "serial_no"),
            tables.lanes.select(F.col("id").alias("lane_id"), "site_id", "district"),
            tables.sites.select(F.col("id").alias("site_id"), "region_id", "lat", "lon"),
            tables.regions.select(F.col("id").alias("region_id"), "region"),
            tables.classes.select(F.col("id").alias("class_id"), "class_code", "class_desc"),
        )

    def broadcast(self) -> "Dimensions":
        """The same lookups, sent to every executor whatever their size."""
        return Dimensions(*[F.broadcast(getattr(self, f.name)) for f in fields(self)])


def join_dimensions(tables: Tables, passages: DataFrame | None = None, dims: Dimensions | None = None) -> DataFrame:
    """Attach camera serial, lane district, site coordinates, region and class.

    Every passage row is kept (left equality joins); a NULL or unmatched key
    gives NULL for everything it would bring, and for what hangs below it.
    """
    p = tables.passages if passages is None else passages
    dims = dims or Dimensions.of(tables)
    return (
        p.join(dims.equipment, "equipment_id", "left")
        .join(dims.lanes, "lane_id", "left")
        .join(dims.sites, "site_id", "left")
        .join(dims.regions, "region_id", "left")
        .join(dims.classes, "class_id", "left")
    )


def project_extract(joined: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eleven extract columns, in extract order, after any leading keys."""
    return joined.select(*(keep or []), *EXTRACT_COLUMNS)


def filter_plate_present(df: DataFrame) -> DataFrame:
    """Rows with a plate that is not NULL, empty or only spaces; plates unchanged."""
    return df.where(plate_present(F.col("plate")))


def extract_passages(tables: Tables, scheme: WindowScheme, dims: Dimensions | None = None) -> DataFrame:
    """Each window's passages with camera, lane, site, region and class attributes.

    Window and plate filters run on the fact table before the joins, and
    the window bounds reach the Parquet scan as pushed filters.
    """
    windowed = filter_plate_present(tag_windows(tables.passages, scheme))
    return project_extract(join_dimensions(tables, windowed, dims), ["window_start"])
