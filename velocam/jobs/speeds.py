"""Jobs for the speed output and its derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.functions import columns
from velocam.jobs.common import HALF_DAY, daily_stages, tables
from velocam.jobs.speeds_sql import SPEED_CTES, SPEED_SELECT, with_daily, with_half_day
from velocam.operators import speed
from velocam.operators.clean import PASSAGE_COLUMNS

PASSAGE_LIST = ", ".join(PASSAGE_COLUMNS)

AVERAGE_SPEED_SQL = with_daily(
    SPEED_CTES,
    f" SELECT {PASSAGE_LIST}, distance_m, elapsed_s, (CAST(distance_m AS DOUBLE) / elapsed_s) * 3.6 AS speed_raw"
    " FROM output",
)
ROUND_SPEED_SQL = with_daily(SPEED_CTES, f" SELECT {PASSAGE_LIST}, avg_speed_kmh FROM output")
METRES_TO_KM_SQL = with_daily(SPEED_CTES, f" SELECT {PASSAGE_LIST}, distance_km FROM output")
HOUR_MINUTE_SQL = with_daily(SPEED_CTES, f" SELECT {PASSAGE_LIST}, hhmm FROM output")
PUBLISH_COLUMNS_SQL = with_daily(
    SPEED_CTES,
    " SELECT passed_at AS data_hora, plate AS placa_veiculo, speed_measured AS velocidade_medida,"
    " lat AS latitude, lon AS longitude, serial_no AS numero_serie, district AS bairro, region AS regiao,"
    " class_code AS cod_veiculo, class_desc AS desc_veiculo, passage_count AS contador,"
    " distance_km AS distancia, elapsed_s AS tempo, avg_speed_kmh AS velocidade_media, hhmm AS hora_minuto"
    " FROM output",
)

PASSAGE_SPEEDS_SQL = with_daily(SPEED_CTES, SPEED_SELECT)
PASSAGE_SPEEDS_HALF_DAY_SQL = with_half_day(SPEED_CTES, SPEED_SELECT)


def passage_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Per daily window, each repeat plate's passages with distance, time and speed."""
    return daily_stages(spark, root).output


def passage_speeds_half_day(spark: SparkSession, root: str) -> DataFrame:
    """As ``passage_speeds``, with half-open 12-hour windows."""
    return speed.passage_speeds(tables(spark, root), HALF_DAY)


def _kept_rows(spark: SparkSession, root: str) -> DataFrame:
    return speed.quality_filters(daily_stages(spark, root).resolved)


def average_speed(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded average speed of each output passage, in km/h."""
    raw = columns.average_speed(F.col("distance_m"), F.col("elapsed_s"))
    return _kept_rows(spark, root).select(*PASSAGE_COLUMNS, "distance_m", "elapsed_s", raw.alias("speed_raw"))


def round_speed(spark: SparkSession, root: str) -> DataFrame:
    """Average speed rounded to three decimals, halves to even."""
    return passage_speeds(spark, root).select(*PASSAGE_COLUMNS, "avg_speed_kmh")


def metres_to_km(spark: SparkSession, root: str) -> DataFrame:
    """Resolved distance of each output passage in kilometres."""
    return passage_speeds(spark, root).select(*PASSAGE_COLUMNS, "distance_km")


def hour_minute(spark: SparkSession, root: str) -> DataFrame:
    """Time of day of each output passage as ``HH:MM``."""
    return passage_speeds(spark, root).select(*PASSAGE_COLUMNS, "hhmm")


def publish_columns(spark: SparkSession, root: str) -> DataFrame:
    """Speed rows under the target's published names, without id."""
    return speed.publish_columns(passage_speeds(spark, root))
