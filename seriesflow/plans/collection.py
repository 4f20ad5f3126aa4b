"""Jobs of the collection side: stations, gaps, request plans, completeness and links."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seriesflow.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from seriesflow.operators import links as L
from seriesflow.operators import markers as M
from seriesflow.operators import payloads as P
from seriesflow.operators import stations as S
from seriesflow.sources.tables import Tables


def _missing(t: Tables, as_of: datetime, settings: Settings) -> DataFrame:
    return S.missing_station_days(t.weather_stations, t.trend_log, t.date_dim, as_of, settings)


def enabled_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations the collector works on, with coordinates, code and anchor point."""
    return S.enabled_stations(Tables(spark, tables_dir).weather_stations)


def gap_check_window(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Calendar dates a run may treat as missing."""
    return S.gap_check_window(Tables(spark, tables_dir).date_dim, as_of, settings)


def missing_station_days(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Window dates on which an enabled station's anchor point has no weather-site reading."""
    return _missing(Tables(spark, tables_dir), as_of, settings)


def plan_weather_requests(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One API request (path, include, elements) per enabled station and missing day."""
    t = Tables(spark, tables_dir)
    return S.plan_requests(_missing(t, as_of, settings), t.weather_stations, settings)


def capped_request_plan(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    max_calls: int = 1000,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The request plan cut to a call budget, oldest missing days first."""
    t = Tables(spark, tables_dir)
    plan = S.plan_requests(_missing(t, as_of, settings), t.weather_stations, settings)
    return S.cap_requests(plan, max_calls).select("call_rank", "station_id", "request_date", "path")


def station_gap_summary(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per enabled station: missing days, first and last gap and the longest run."""
    t = Tables(spark, tables_dir)
    return S.station_gap_summary(t.weather_stations, t.trend_log, t.date_dim, as_of, settings)


def station_day_completeness(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per station and day with weather readings: how complete the day is."""
    t = Tables(spark, tables_dir)
    return S.station_day_completeness(t.weather_stations, t.trend_points, t.trend_log, settings)


def point_daily_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point and date: reading count and latest write time."""
    return M.point_daily_markers(Tables(spark, tables_dir).trend_log).drop("has_weather")


def orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows naming stations, points or buildings that do not exist."""
    t = Tables(spark, tables_dir)
    return L.orphan_links(t.degree_day_points, t.building_stations, t.weather_stations, t.trend_points, t.building_dim)


def unfetched_missing_days(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Missing station days with no usable landed response yet."""
    t = Tables(spark, tables_dir)
    return P.unfetched_missing_days(_missing(t, as_of, settings), t.weather_payloads)


def touch_station_last_run(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The station table with ``last_run`` stamped on stations that had a gap."""
    t = Tables(spark, tables_dir)
    return S.touch_last_run(t.weather_stations, _missing(t, as_of, settings), as_of)


def fetch_run_status(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per enabled station with a gap: responses used, failures and ``ok``."""
    t = Tables(spark, tables_dir)
    return P.fetch_run_status(t.weather_stations, _missing(t, as_of, settings), t.weather_payloads)
