"""Declared schemas of the source tables, the speed target and its snapshot.

Every reader binds columns by name to these types, so a table whose
physical schema drifts fails loudly instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PASSAGES = _struct(
    ("passed_at", TimestampNTZType()),
    ("plate", StringType()),
    ("speed_measured", IntegerType()),
    ("speed_considered", IntegerType()),
    ("equipment_id", LongType()),
    ("lane_id", LongType()),
    ("class_id", LongType()),
)

# When each read reached the feed; ``id`` follows the order of arrival.
ARRIVALS = _struct(
    ("id", LongType()),
    ("arrived_at", TimestampNTZType()),
    ("passed_at", TimestampNTZType()),
    ("plate", StringType()),
)

EQUIPMENT = _struct(("id", LongType()), ("serial_no", StringType()))

LANES = _struct(("id", LongType()), ("site_id", LongType()), ("district", StringType()))

SITES = _struct(
    ("id", LongType()),
    ("region_id", LongType()),
    ("lat", StringType()),
    ("lon", StringType()),
)

REGIONS = _struct(("id", LongType()), ("region", StringType()))

CLASSES = _struct(("id", LongType()), ("class_code", IntegerType()), ("class_desc", StringType()))

# The routing-service distance table, in its stored column order. Only the
# four coordinate columns and distance_m take part in the transform.
DISTANCES = _struct(
    ("id", LongType()),
    ("from_camera", StringType()),
    ("from_lat", StringType()),
    ("from_lon", StringType()),
    ("to_camera", StringType()),
    ("to_lat", StringType()),
    ("to_lon", StringType()),
    ("to_address", StringType()),
    ("from_address", StringType()),
    ("distance_text", StringType()),
    ("distance_m", LongType()),
    ("duration_text", StringType()),
    ("duration_s", LongType()),
)

# Rows already loaded: the passage time and the target id of each.
HISTORY = _struct(("id", LongType()), ("data_hora", TimestampNTZType()))

SOURCE_SCHEMAS: dict[str, StructType] = {
    "passages": PASSAGES,
    "equipment": EQUIPMENT,
    "lanes": LANES,
    "sites": SITES,
    "regions": REGIONS,
    "classes": CLASSES,
    "distances": DISTANCES,
    "history": HISTORY,
}

# Published names of the speed target, in the target's column order,
# paired with the engine's own column names.
PUBLISHED_NAMES: list[tuple[str, str]] = [
    ("id", "id"),
    ("data_hora", "passed_at"),
    ("placa_veiculo", "plate"),
    ("velocidade_medida", "speed_measured"),
    ("latitude", "lat"),
    ("longitude", "lon"),
    ("numero_serie", "serial_no"),
    ("bairro", "district"),
    ("regiao", "region"),
    ("cod_veiculo", "class_code"),
    ("desc_veiculo", "class_desc"),
    ("contador", "passage_count"),
    ("distancia", "distance_km"),
    ("tempo", "elapsed_s"),
    ("velocidade_media", "avg_speed_kmh"),
    ("hora_minuto", "hhmm"),
]

SPEED_TARGET = _struct(
    ("id", LongType()),
    ("data_hora", TimestampNTZType()),
    ("placa_veiculo", StringType()),
    ("velocidade_medida", IntegerType()),
    ("latitude", StringType()),
    ("longitude", StringType()),
    ("numero_serie", StringType()),
    ("bairro", StringType()),
    ("regiao", StringType()),
    ("cod_veiculo", IntegerType()),
    ("desc_veiculo", StringType()),
    ("contador", LongType()),
    ("distancia", DecimalType(12, 3)),
    ("tempo", LongType()),
    ("velocidade_media", DoubleType()),
    ("hora_minuto", StringType()),
)

# The target as stored: the published columns, and the load and day of each folder.
SPEED_TARGET_STORED = StructType(SPEED_TARGET.fields + [StructField("load", StringType(), True), StructField("day", DateType(), True)])

# What the target records of each finished load: a row for every day it brought or, without a ``load``, emptied.
LOADS = _struct(("load", StringType()), ("day", DateType()), ("number", LongType()))
