"""Jobs on the stored weather of the stations: wide export, estimates, missing metrics and revisions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seriesflow.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from seriesflow.operators import payloads as P
from seriesflow.operators import station_weather as W
from seriesflow.session import new_workspace
from seriesflow.sources.tables import Tables


def hourly_station_weather(
    spark: SparkSession, tables_dir: str, target: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the wide hourly weather of all stations as a Parquet table and return it as read back.

    ``target`` is the folder to write, which must not exist yet; by default a new one is made
    under the shared checkpoint folder.
    """
    t = Tables(spark, tables_dir)
    rows = W.hourly_station_weather(t.weather_stations, t.trend_points, t.trend_log, settings)
    return _written(rows, target, "hourly_station_weather")


def estimate_missing_station_days(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write estimates for the stations' missing days as a Parquet table and return it as read back.

    They never go to the readings table, where such days would count as collected. ``target`` is
    as in ``hourly_station_weather``.
    """
    t = Tables(spark, tables_dir)
    rows = W.estimate_missing_station_days(t.weather_stations, t.trend_points, t.trend_log, t.date_dim, as_of, settings)
    return _written(rows, target, "estimated_station_days")


def _written(rows: DataFrame, target: str | None, name: str) -> DataFrame:
    target = target or f"{new_workspace(rows.sparkSession, 'station-weather')}/{name}.parquet"
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def station_metric_gaps(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Metrics without a value on days that the gap check takes as collected."""
    t = Tables(spark, tables_dir)
    return W.station_metric_gaps(t.weather_stations, t.trend_points, t.trend_log, settings)


def revised_station_readings(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Stored station readings that are missing or differ from the latest landed responses."""
    t = Tables(spark, tables_dir)
    expected = P.reprocess_rows(t.weather_payloads, t.weather_stations, t.trend_points, settings)
    return W.revised_station_readings(expected, t.trend_log, settings)
