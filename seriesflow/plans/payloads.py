"""Jobs over landed weather API responses: checks, hourly entries and station readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from seriesflow.operators import catalog as C
from seriesflow.operators import merge as G
from seriesflow.operators import payloads as P
from seriesflow.operators import stations as S
from seriesflow.sources.tables import Tables


def parse_weather_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable response and hourly entry, with the zone and twelve metrics."""
    return P.parse_weather_payloads(Tables(spark, tables_dir).weather_payloads)


def classify_payload_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response that cannot be used, with the first reason it fails."""
    return P.classify_payload_failures(Tables(spark, tables_dir).weather_payloads)


def halt_station_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: whether the day's response failed and whether it may be used."""
    return P.halt_station_after_failure(Tables(spark, tables_dir).weather_payloads)


def localize_payload_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local wall-clock time of every hourly entry of every usable response."""
    return P.localize_payload_hours(Tables(spark, tables_dir).weather_payloads)


def dedupe_repeated_local_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of each response without repeats of a local time."""
    return P.dedupe_repeated_local_hours(Tables(spark, tables_dir).weather_payloads)


def unpivot_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve narrow rows per kept hourly entry."""
    return P.unpivot_hourly_metrics(Tables(spark, tables_dir).weather_payloads)


def format_station_readings(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Unpivoted payload values as readings of the stations' weather-site points."""
    t = Tables(spark, tables_dir)
    return P.format_station_readings(t.weather_payloads, t.weather_stations, t.trend_points, settings)


def latest_reading_per_key(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One reading per station, metric, local date and time, from the latest response."""
    t = Tables(spark, tables_dir)
    return P.latest_reading_per_key(t.weather_payloads, t.weather_stations, t.trend_points, settings)


def reprocess_all_payloads(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Station readings rebuilt from every day's latest usable response."""
    t = Tables(spark, tables_dir)
    return P.reprocess_rows(t.weather_payloads, t.weather_stations, t.trend_points, settings)


def payload_hour_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable response: entries, distinct local hours, repeats and spill."""
    return P.payload_hour_audit(Tables(spark, tables_dir).weather_payloads)


def ingest_batch(t: Tables, as_of: datetime, settings: Settings, create_points: bool = True) -> DataFrame:
    """Readings from the landed responses of the enabled stations' gap days."""
    missing = S.missing_station_days(t.weather_stations, t.trend_log, t.date_dim, as_of, settings)
    created = C.new_station_points(t.weather_stations, t.trend_points, settings) if create_points else None
    return P.ingest_rows(missing, t.weather_payloads, t.weather_stations, t.trend_points, created, settings)


def ingest_weather_payloads(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Hourly weather-site readings for the enabled stations' gap days, ready to upsert.

    Series without a point carry the id that registration assigns to the new point. The
    writing run (quarantine, point creation, upsert, ``last_run``, failure at the end)
    is :func:`seriesflow.plans.runs.collect_weather`.
    """
    return ingest_batch(Tables(spark, tables_dir), as_of, settings)


def merge_raw_readings(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The readings table after the ingest batch is upserted (raw text and number replaced).

    Rows of points that the run would create are left out. Stored rows keep all their
    values; batch rows are stamped with the current time.
    """
    t = Tables(spark, tables_dir)
    batch = ingest_batch(t, as_of, settings, create_points=False).where(F.col("point_id").isNotNull())
    return G.merge_raw(t.trend_log, batch)
