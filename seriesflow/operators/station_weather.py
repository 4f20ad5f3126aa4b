"""Stored station weather: wide hourly rows, estimates for missing days, missing metrics and revisions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.config import DEFAULT_SETTINGS, METRIC_NAMES, Settings
from seriesflow.functions.clock import window_dates
from seriesflow.operators.merge import READINGS_KEY
from seriesflow.operators.payloads import station_series_ids
from seriesflow.operators.stations import station_window_days

EARTH_RADIUS_KM = 6371.0


def hourly_station_weather(
    stations: DataFrame, points: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per station, local date and time, with a column for each of the twelve metrics.

    Disabled stations count, and stations that share a code get rows each. A row stays even if
    all its numbers are NULL.
    """
    series = station_series_ids(stations, points, settings).where(F.col("point_id").isNotNull())
    stored = readings.where(F.col("site_id") == F.lit(settings.weather_site_id)).select(
        "point_id", "date_value", "time_value", "numeric_value"
    )
    return stored.join(series, "point_id").groupBy("station_id", "date_value", "time_value").agg(
        *[F.max(F.when(F.col("metric") == name, F.col("numeric_value"))).alias(name) for name in METRIC_NAMES]
    )


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance between two places in degrees, by the haversine formula."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (latitude, longitude, other_latitude, other_longitude))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def estimate_missing_station_days(
    stations: DataFrame, points: DataFrame, readings: DataFrame, date_dim: DataFrame, as_of: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Hourly weather for the window days without a temperature, from the nearest station that has one.

    Enabled stations get estimates, all stations may give them; of equally near ones the lowest
    station_id gives. The donor's rows are taken over whole, local times included. A day that no
    other station has, and a station without finite coordinates, gets none.

    Each date's donors meet its gaps as one array, which holds at most every station once; so no
    row arises per pair of stations.
    """
    finite = " and ".join(f"{c} is not null and not isnan({c}) and abs({c}) < double('infinity')" for c in ("latitude", "longitude"))
    placed = stations.where(finite)
    first, last = window_dates(as_of, settings.lookback_months)
    in_window = readings.where(F.col("date_value").between(first, last))
    temperature = station_series_ids(stations, points, settings).where(F.col("metric") == "temp").select("station_id", "point_id")
    present = (
        in_window.where((F.col("site_id") == F.lit(settings.weather_site_id)) & F.col("numeric_value").isNotNull())
        .join(temperature, "point_id").select("station_id", "date_value").distinct()
    )
    donors = present.join(placed, "station_id").groupBy("date_value").agg(
        F.collect_list(F.struct("station_id", "latitude", "longitude")).alias("donors")
    )
    wanted = placed.where(F.col("enabled")).select("station_id", "latitude", "longitude")
    gaps = station_window_days(wanted, date_dim, as_of, settings).join(present, ["station_id", "date_value"], "left_anti")

    def offer(donor: Column) -> Column:
        km = distance_km(F.col("latitude"), F.col("longitude"), donor["latitude"], donor["longitude"])
        # Equal distances may differ in their last digits, so they are compared to the millimetre.
        return F.struct(F.round(km, 6).alias("rounded"), donor["station_id"].alias("station_id"), km.alias("km"))

    nearest = gaps.join(donors, "date_value").select(
        "station_id", "date_value", F.array_min(F.transform("donors", offer)).alias("donor")
    ).select("station_id", "date_value", F.col("donor.station_id").alias("donor_station_id"), F.col("donor.km").alias("distance_km"))
    hours = hourly_station_weather(stations, points, in_window, settings).withColumnRenamed("station_id", "donor_station_id")
    return nearest.join(hours, ["donor_station_id", "date_value"]).select(
        "station_id", "date_value", "time_value", "donor_station_id", "distance_km", *METRIC_NAMES
    )


def station_metric_gaps(
    stations: DataFrame, points: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per station, day with an anchor reading and metric: the readings, and whether none has a value.

    The gap check looks at the anchor only, so it takes such a day as collected.
    """
    series = station_series_ids(stations, points, settings)
    anchors = stations.where(F.col("anchor_point_id").isNotNull()).select("station_id", "anchor_point_id")
    wanted = series.select("point_id").unionByName(anchors.select(F.col("anchor_point_id").alias("point_id"))).distinct()
    counts = (
        readings.where(F.col("site_id") == F.lit(settings.weather_site_id))
        .join(wanted, "point_id", "left_semi")
        .groupBy("point_id", "date_value")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.count("numeric_value").alias("n_values"))
    )
    days = anchors.join(counts.select(F.col("point_id").alias("anchor_point_id"), "date_value"), "anchor_point_id")
    return (
        days.select("station_id", "date_value").join(series, "station_id")
        .join(counts, ["point_id", "date_value"], "left")
        .select(
            "station_id", "date_value", "metric", "point_id",
            F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
            F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
            (F.coalesce("n_values", F.lit(0)) == 0).alias("missing"),
        )
    )


def revised_station_readings(
    expected: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Readings rebuilt from the landed responses that are missing from the log or differ there.

    Raw text is not compared. Where stations share a point, the larger number is expected, which
    is the one that a full rebuild stores.
    """
    rebuilt = expected.groupBy(*READINGS_KEY).agg(F.max("numeric_value").alias("expected"))
    stored = readings.where(F.col("site_id") == F.lit(settings.weather_site_id)).select(
        *READINGS_KEY, F.col("numeric_value").alias("stored"), "loaded_at", F.lit(True).alias("_found")
    )
    issue = F.when(F.col("_found").isNull(), F.lit("missing")).when(
        ~F.col("expected").eqNullSafe(F.col("stored")), F.lit("different")
    )
    return rebuilt.join(stored, READINGS_KEY, "left").withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "point_id", "date_value", "time_value", "expected", "stored", "loaded_at", "issue"
    )
