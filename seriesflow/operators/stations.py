"""Stations, the gap-check window, missing days and request planning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.config import DEFAULT_SETTINGS, METRIC_NAMES, Settings
from seriesflow.functions.clock import as_of_literal, window_dates
from seriesflow.functions.text import decimal_text


def enabled_stations(stations: DataFrame) -> DataFrame:
    """Stations the collector works on: ``enabled`` is true (false and NULL are skipped)."""
    return stations.where(F.col("enabled") == F.lit(True)).select(
        "station_id", "latitude", "longitude", "link", "anchor_point_id"
    )


def gap_check_window(
    date_dim: DataFrame, as_of: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Calendar dates a run may treat as missing (only dates present in the calendar)."""
    first, last = window_dates(as_of, settings.lookback_months)
    return date_dim.where((F.col("date_value") >= first) & (F.col("date_value") <= last)).select(
        "date_value"
    )


def station_window_days(
    stations: DataFrame, date_dim: DataFrame, as_of: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every (station, window date) pair for the given stations.

    Each station row expands to the window's date range with ``sequence`` (at most a
    few hundred dates), then a semi join keeps the dates the calendar has. The calendar
    side is a filtered dimension whose size is bounded by the lookback.
    """
    first, last = window_dates(as_of, settings.lookback_months)
    dates = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    window = gap_check_window(date_dim, as_of, settings)
    return stations.withColumn("date_value", F.explode(dates)).join(
        window, "date_value", "left_semi"
    )


def weather_anchor_days(
    readings: DataFrame,
    as_of: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Distinct (point_id, date_value) of weather-site readings, optionally window-bounded.

    Bounding by the window lets the date filter reach the Parquet scan and prune
    ``date_value`` partitions.
    """
    rows = readings.where(F.col("site_id") == F.lit(settings.weather_site_id))
    if as_of is not None:
        first, last = window_dates(as_of, settings.lookback_months)
        rows = rows.where((F.col("date_value") >= first) & (F.col("date_value") <= last))
    return rows.select(F.col("point_id").alias("anchor_point_id"), "date_value").distinct()


def missing_station_days(
    stations: DataFrame,
    readings: DataFrame,
    date_dim: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Window dates on which an enabled station's anchor point has no weather-site reading.

    Any site-140 row of the anchor fills the day, even a NULL one and even when other
    metrics are absent. A station without an anchor point misses every window date.
    """
    days = station_window_days(enabled_stations(stations), date_dim, as_of, settings)
    filled = weather_anchor_days(readings, as_of, settings)
    return days.join(filled, ["anchor_point_id", "date_value"], "left_anti").select(
        "station_id", "anchor_point_id", "date_value"
    )


def request_path(latitude, longitude, request_date):
    """``<lat>,<lon>/<yyyy-MM-dd>`` with each coordinate as shortest decimal text."""
    return F.concat(
        decimal_text(latitude), F.lit(","), decimal_text(longitude), F.lit("/"),
        request_date.cast("string"),
    )


def plan_requests(
    missing: DataFrame, stations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One API request per station and missing day. The API key is never part of it."""
    coords = stations.select("station_id", "latitude", "longitude")
    return (
        missing.join(coords, "station_id")
        .select(
            "station_id",
            F.col("date_value").alias("request_date"),
            request_path(F.col("latitude"), F.col("longitude"), F.col("date_value")).alias("path"),
            F.lit(settings.request_include).alias("include"),
            F.lit(settings.request_elements()).alias("elements"),
        )
    )


def cap_requests(requests: DataFrame, max_calls: int) -> DataFrame:
    """Keep the first ``max_calls`` requests, oldest day first, then lowest station id.

    ``orderBy().limit()`` runs as a distributed top-k (each partition keeps at most
    ``max_calls`` rows before the merge), so only the kept rows meet in one task; the
    rank is numbered over those bounded rows.
    """
    order = [F.col("request_date").asc(), F.col("station_id").asc()]
    kept = requests.orderBy(*order).limit(max_calls)
    return kept.withColumn("call_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def station_gap_summary(
    stations: DataFrame,
    readings: DataFrame,
    date_dim: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per enabled station: missing-day count, first and last gap, longest run of gaps.

    Each station expands to its window dates (bounded by the lookback), flagged as
    filled or missing. A run is a maximal set of missing dates with no filled window
    date between them: numbering the station's window dates and its missing dates and
    subtracting gives one constant per run (gaps and islands).
    """
    days = station_window_days(enabled_stations(stations), date_dim, as_of, settings)
    filled = weather_anchor_days(readings, as_of, settings).withColumn("_filled", F.lit(True))
    flagged = days.join(filled, ["anchor_point_id", "date_value"], "left").withColumn(
        "_missing", F.col("_filled").isNull()
    )
    by_station = Window.partitionBy("station_id")
    flagged = flagged.withColumn("_pos", F.row_number().over(by_station.orderBy("date_value")))
    missing = flagged.where("_missing")
    runs = (
        missing.withColumn(
            "_island", F.col("_pos") - F.row_number().over(by_station.orderBy("_pos"))
        )
        .groupBy("station_id", "_island")
        .agg(F.count(F.lit(1)).alias("_run"))
        .groupBy("station_id")
        .agg(F.max("_run").alias("longest_run"))
    )
    summary = flagged.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("window_days"),
        F.count_if(F.col("_missing")).alias("gap_days"),
        F.min(F.when(F.col("_missing"), F.col("date_value"))).alias("first_gap"),
        F.max(F.when(F.col("_missing"), F.col("date_value"))).alias("last_gap"),
    )
    return (
        enabled_stations(stations)
        .select("station_id")
        .join(summary, "station_id", "left")
        .join(runs, "station_id", "left")
        .select(
            "station_id",
            F.coalesce("gap_days", F.lit(0)).cast("long").alias("gap_days"),
            "first_gap",
            "last_gap",
            F.coalesce("longest_run", F.lit(0)).cast("long").alias("longest_run"),
            F.coalesce("window_days", F.lit(0)).cast("long").alias("window_days"),
        )
    )


def station_series(
    stations: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """(station_id, metric, point_id): each station's lowest-id point named ``<link>-<metric>``."""
    names = stations.select(
        "station_id", "link", F.explode(F.array(*[F.lit(m) for m in METRIC_NAMES])).alias("metric")
    ).withColumn("point_name", F.concat(F.col("link"), F.lit("-"), F.col("metric")))
    lookup = (
        points.where(F.col("site_id") == F.lit(settings.weather_site_id))
        .groupBy("point_name")
        .agg(F.min("point_id").alias("point_id"))
    )
    return names.join(lookup, "point_name").select("station_id", "metric", "point_id")


def station_day_completeness(
    stations: DataFrame,
    points: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per station and day with any weather reading: rows, non-NULL values, metrics, anchor rows.

    Readings are reduced to per point-day counts first (a partial aggregate over the
    big table), and only those small aggregates are joined to the stations' series.
    """
    weather = readings.where(F.col("site_id") == F.lit(settings.weather_site_id))
    per_point_day = weather.groupBy("point_id", "date_value").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("numeric_value").alias("non_null"),
    )
    series = station_series(stations, points, settings)
    per_station = (
        per_point_day.join(series, "point_id")
        .groupBy("station_id", "date_value")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("non_null").alias("non_null"),
            F.countDistinct("metric").cast("int").alias("metrics"),
        )
    )
    anchors = stations.select("station_id", F.col("anchor_point_id").alias("point_id")).where(
        F.col("point_id").isNotNull()
    )
    anchor_rows = per_point_day.join(anchors, "point_id").select(
        "station_id", "date_value", F.col("n_rows").alias("anchor_rows")
    )
    return per_station.join(anchor_rows, ["station_id", "date_value"], "left").select(
        "station_id",
        "date_value",
        F.col("n_rows").cast("long"),
        F.col("non_null").cast("long"),
        "metrics",
        F.coalesce("anchor_rows", F.lit(0)).cast("long").alias("anchor_rows"),
    )


def touch_last_run(
    stations: DataFrame, missing: DataFrame, as_of: datetime
) -> DataFrame:
    """Stations with ``last_run`` set to ``as_of`` where the run found at least one gap."""
    touched = missing.select("station_id").distinct().withColumn("_touched", F.lit(True))
    return (
        stations.join(touched, "station_id", "left")
        .withColumn(
            "last_run",
            F.when(F.col("_touched"), as_of_literal(as_of)).otherwise(F.col("last_run")),
        )
        .select("station_id", "latitude", "longitude", "link", "anchor_point_id", "enabled", "last_run")
    )
