"""Jobs over the point catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesflow.config import DEFAULT_SETTINGS, Settings
from seriesflow.operators import catalog as C
from seriesflow.sources.tables import Tables


def expected_station_points(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The twelve series every enabled station should have."""
    return C.expected_station_points(Tables(spark, tables_dir).weather_stations, settings)


def resolve_station_points(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The existing weather-site point of each expected series, or NULL."""
    t = Tables(spark, tables_dir)
    return C.resolve_station_points(t.weather_stations, t.trend_points, settings)


def duplicate_point_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names used by more than one point in a site."""
    return C.duplicate_point_names(Tables(spark, tables_dir).trend_points)


def new_station_points(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Catalogue rows to append for station series without a point."""
    t = Tables(spark, tables_dir)
    return C.new_station_points(t.weather_stations, t.trend_points, settings)


def register_station_points(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each enabled station's twelve series with existing or newly assigned point ids."""
    t = Tables(spark, tables_dir)
    return C.register_station_points(t.weather_stations, t.trend_points, settings)


def loose_name_matches(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Points that belong to a station only if case and trailing spaces in names are ignored."""
    t = Tables(spark, tables_dir)
    return C.loose_name_matches(t.weather_stations, t.trend_points, settings)
