"""Jobs that compute degree days of dependent points from their stations' anchor series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.config import DEFAULT_SETTINGS, Settings
from seriesflow.operators import degree_days as D
from seriesflow.operators import merge as G
from seriesflow.sources.tables import Tables

ROW_COLUMNS = ["site_id", "point_id", "date_value", "time_value", "numeric_value"]


def _targets(t: Tables, settings: Settings) -> DataFrame:
    return D.degree_day_targets(t.degree_day_points, t.weather_stations, t.trend_points, t.point_meta, settings)


def _stale(t: Tables, settings: Settings) -> DataFrame:
    targets = _targets(t, settings)
    return D.stale_degree_days(targets, D.linked_day_activity(targets, t.trend_log, settings))


def base_temperatures(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Numeric base temperature of each point with base-temperature metadata."""
    return D.base_temperatures(Tables(spark, tables_dir).point_meta, settings)


def degree_day_targets(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each degree-day point tied to an enabled station, with anchor and base."""
    return _targets(Tables(spark, tables_dir), settings)


def stale_degree_days(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Link-days whose stored degree day is missing or older than the anchor data."""
    return _stale(Tables(spark, tables_dir), settings).drop("anchor_point_id", "_sum", "_n")


def stale_anchor_readings(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Anchor readings behind each stale degree day, NULL rows for days without any."""
    t = Tables(spark, tables_dir)
    return D.stale_anchor_readings(_stale(t, settings), t.trend_log, settings)


def anchor_daily_means(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily mean per dependent point and stale day, pooled over its stale stations."""
    return D.pooled_daily_means(_stale(Tables(spark, tables_dir), settings))


def refresh_rows(t: Tables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return D.refresh_rows(
        t.degree_day_points, t.weather_stations, t.trend_points, t.point_meta, t.trend_log, settings
    )


def cooling_degree_days(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cooling degree-day rows for stale days of cooling-class points."""
    rows = refresh_rows(Tables(spark, tables_dir), settings)
    return rows.where(F.col("class_id") == F.lit(settings.cooling_class_id)).select(*ROW_COLUMNS)


def heating_degree_days(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Heating degree-day rows for stale days of every other dependent point."""
    rows = refresh_rows(Tables(spark, tables_dir), settings)
    return rows.where(F.col("class_id") != F.lit(settings.cooling_class_id)).select(*ROW_COLUMNS)


def refresh_degree_days(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Degree-day rows for every point and day with a stale link.

    The writing form is :func:`seriesflow.plans.runs.refresh_degree_days_into`, which stages the
    rows and upserts the numbers into the readings it read.
    """
    return refresh_rows(Tables(spark, tables_dir), settings).select(*ROW_COLUMNS)


def full_rebuild(t: Tables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return D.full_rebuild_rows(
        t.degree_day_points, t.weather_stations, t.trend_points, t.point_meta, t.trend_log, settings
    ).select(*ROW_COLUMNS)


def full_degree_day_rebuild(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Degree days for every linked point and every anchor day, ignoring markers."""
    return full_rebuild(Tables(spark, tables_dir), settings)


def degree_day_consistency_check(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stored degree-day rows that are missing or differ from a full recomputation."""
    t = Tables(spark, tables_dir)
    return D.degree_day_consistency(full_rebuild(t, settings), t.trend_log, settings)


def merge_derived_values(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The readings table after the degree-day batch is upserted (numbers only)."""
    t = Tables(spark, tables_dir)
    return G.merge_values(t.trend_log, refresh_rows(t, settings))


def monthly_degree_day_totals(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly heating and cooling degree-day totals per dependent point."""
    t = Tables(spark, tables_dir)
    return D.monthly_degree_day_totals(t.degree_day_points, t.trend_points, t.trend_log, settings)
