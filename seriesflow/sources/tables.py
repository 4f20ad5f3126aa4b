"""Declared schemas of the tables the jobs read, and a reader that applies them.

Every table is read with its schema spelled out, so a job never depends on inference and
Parquet files with extra columns still give the same plan. A table lives at
``<root>/<name>.parquet``, which may be a single file or a directory of files (for
example ``trend_log`` partitioned by ``date_value``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEATHER_STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("link", T.StringType()),
    T.StructField("anchor_point_id", T.LongType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("last_run", T.TimestampNTZType()),
])

TREND_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("point_name", T.StringType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("building_id", T.LongType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("hidden", T.BooleanType()),
])

TREND_LOG = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("date_value", T.DateType()),
    T.StructField("time_value", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("numeric_value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DATE_DIM = T.StructType([
    T.StructField("date_value", T.DateType()),
    T.StructField("year_num", T.IntegerType()),
    T.StructField("month_num", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
])

POINT_META = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("metadata_id", T.IntegerType()),
    T.StructField("metadata_value", T.StringType()),
])

DEGREE_DAY_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
])

BUILDING_STATIONS = T.StructType([
    T.StructField("building_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
])

BUILDING_DIM = T.StructType([
    T.StructField("building_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("building_name", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

POINT_DAILY = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("date_value", T.DateType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("new_records", T.TimestampType()),
    T.StructField("has_weather", T.BooleanType()),
])

# Over a base folder, the points whose readings a store holds on the dates it has written.
WRITTEN_POINTS = T.StructType([T.StructField("point_id", T.LongType())])

# What a continuous refresh has written, with the response that a weather reading came from.
REFRESHED_READINGS = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("date_value", T.DateType()),
    T.StructField("time_value", T.StringType()),
    T.StructField("numeric_value", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("station_id", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "weather_stations": WEATHER_STATIONS,
    "trend_points": TREND_POINTS,
    "trend_log": TREND_LOG,
    "date_dim": DATE_DIM,
    "point_meta": POINT_META,
    "degree_day_points": DEGREE_DAY_POINTS,
    "building_stations": BUILDING_STATIONS,
    "building_dim": BUILDING_DIM,
    "weather_payloads": WEATHER_PAYLOADS,
    "point_daily": POINT_DAILY,
    "refreshed_readings": REFRESHED_READINGS,
    "written_points": WRITTEN_POINTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


class Tables:
    """Lazy accessors for the tables under one root folder.

    Attribute access reads the table once per ``Tables`` object. ``read`` replaces the plain
    reader, for tables that do not lie in one folder.
    """

    def __init__(self, spark: SparkSession, root: str, read: Callable[[str], DataFrame] | None = None):
        self._read = read or (lambda name: read_table(spark, root, name))
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]
