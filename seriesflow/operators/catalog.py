"""The point catalogue: expected station series, name lookups and new point ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.config import DEFAULT_SETTINGS, Settings
from seriesflow.functions.ids import assign_new_ids
from seriesflow.operators.stations import enabled_stations


def metric_array(settings: Settings = DEFAULT_SETTINGS):
    """The twelve metrics as an array literal of (metric, ordinal, class_id) structs."""
    return F.array(*[
        F.struct(
            F.lit(name).alias("metric"),
            F.lit(ordinal).cast("int").alias("ordinal"),
            F.lit(class_id).cast("int").alias("class_id"),
        )
        for name, ordinal, class_id in settings.metric_rows()
    ])


def expected_station_points(
    stations: DataFrame, settings: Settings = DEFAULT_SETTINGS, enabled_only: bool = True
) -> DataFrame:
    """Each enabled station (or every station) times the twelve metrics, named ``<link>-<metric>``.

    The link is used exactly as stored; a NULL link gives a NULL name. Each station row
    expands to its twelve metrics with ``explode``, so no join is needed.
    """
    chosen = enabled_stations(stations) if enabled_only else stations
    return (
        chosen
        .select("station_id", "link", F.explode(metric_array(settings)).alias("m"))
        .select(
            "station_id",
            F.col("m.metric").alias("metric"),
            F.col("m.ordinal").alias("ordinal"),
            F.concat(F.col("link"), F.lit("-"), F.col("m.metric")).alias("point_name"),
            F.col("m.class_id").alias("class_id"),
        )
    )


def weather_points_by_name(points: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per weather-site point name: the lowest point id, its class and how many points match.

    Names are compared exactly, as stored. ``min`` over a (point_id, class_id) struct
    picks the lowest id together with its class in one partial aggregate.
    """
    return (
        points.where((F.col("site_id") == F.lit(settings.weather_site_id)) & F.col("point_name").isNotNull())
        .groupBy("point_name")
        .agg(
            F.min(F.struct("point_id", "class_id")).alias("_first"),
            F.count(F.lit(1)).alias("matches"),
        )
        .select(
            "point_name",
            F.col("_first.point_id").alias("point_id"),
            F.col("_first.class_id").alias("class_id"),
            F.col("matches").cast("int").alias("matches"),
        )
    )


def resolve_station_points(
    stations: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Existing weather-site point of every expected station series, NULL when absent."""
    expected = expected_station_points(stations, settings).select("station_id", "metric", "point_name")
    found = weather_points_by_name(points, settings)
    return expected.join(found, "point_name", "left").select(
        "station_id",
        "metric",
        "point_name",
        "point_id",
        "class_id",
        F.coalesce("matches", F.lit(0)).cast("int").alias("matches"),
    )


def duplicate_point_names(points: DataFrame) -> DataFrame:
    """Names held by more than one point in a site, and the lowest id that lookups use."""
    return (
        points.where(F.col("point_name").isNotNull())
        .groupBy("site_id", "point_name")
        .agg(F.count(F.lit(1)).alias("n_points"), F.array_sort(F.collect_list("point_id")).alias("_ids"))
        .where(F.col("n_points") > 1)
        .select(
            "site_id",
            "point_name",
            F.col("n_points").cast("int").alias("n_points"),
            F.col("_ids")[0].alias("kept_point_id"),
            F.slice("_ids", 2, F.size("_ids")).alias("other_point_ids"),
        )
    )


def max_point_id(points: DataFrame) -> int:
    """Highest point id in the catalogue (0 when empty): new ids start above it."""
    value = points.agg(F.max("point_id")).first()[0]
    return int(value or 0)


def missing_station_point_names(
    stations: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS, enabled_only: bool = True
) -> DataFrame:
    """Distinct expected series names with no weather-site point, with the metric's class."""
    expected = expected_station_points(stations, settings, enabled_only).where(F.col("point_name").isNotNull())
    existing = points.where(F.col("site_id") == F.lit(settings.weather_site_id)).select("point_name")
    return (
        expected.join(existing, "point_name", "left_anti")
        .groupBy("point_name")
        .agg(F.min("class_id").alias("class_id"))
    )


def new_station_points(
    stations: DataFrame,
    points: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    start_id: int | None = None,
    enabled_only: bool = True,
) -> DataFrame:
    """Catalogue rows to append for station series without a point, with new ids.

    Ids are dense above the current maximum and depend only on the names, so a rerun
    over the same catalogue gives the same ids, and a run after the append gives none.
    """
    start = max_point_id(points) if start_id is None else start_id
    missing = missing_station_point_names(stations, points, settings, enabled_only)
    return assign_new_ids(missing, ["point_name"], start).select(
        "point_id",
        F.lit(settings.weather_site_id).cast("long").alias("site_id"),
        "point_name",
        F.col("class_id").cast("int"),
        F.lit(None).cast("long").alias("building_id"),
        F.lit(None).cast("int").alias("type_id"),
        F.lit(False).alias("hidden"),
    )


def register_station_points(
    stations: DataFrame,
    points: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    new_points: DataFrame | None = None,
) -> DataFrame:
    """Every enabled station's twelve series with the point that holds each.

    Existing points are reused (lowest id, stored class). Otherwise the row carries the
    id from :func:`new_station_points`, shared by every row with that name. NULL names
    cannot be catalogued and keep a NULL id.
    """
    created = new_points if new_points is not None else new_station_points(stations, points, settings)
    expected = expected_station_points(stations, settings).select(
        "station_id", "metric", "point_name", F.col("class_id").alias("metric_class")
    )
    found = weather_points_by_name(points, settings).select(
        "point_name", F.col("point_id").alias("found_id"), F.col("class_id").alias("found_class")
    )
    fresh = created.select("point_name", F.col("point_id").alias("new_id"))
    return (
        expected.join(found, "point_name", "left")
        .join(fresh, "point_name", "left")
        .select(
            "station_id",
            "metric",
            "point_name",
            F.coalesce("found_class", "metric_class").cast("int").alias("class_id"),
            F.coalesce("found_id", "new_id").alias("point_id"),
            F.col("found_id").isNull().alias("is_new"),
        )
    )


def loose_name_matches(stations: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Weather-site points that belong to a station only if case and trailing spaces are ignored.

    ``use`` tells what the exact comparison misses: ``series`` for a point named like one of the
    station's twelve series, which would be created a second time when ``exact_point_id`` is
    NULL, and ``mirror`` for a point that begins with the station's code and is not mirrored.
    """
    def loose(name: Column) -> Column:
        return F.lower(F.rtrim(name))

    code = F.substring("point_name", 1, settings.station_code_length)
    named = points.where(F.col("site_id") == F.lit(settings.weather_site_id)).select("point_id", "point_name", code.alias("_code"))
    expected = expected_station_points(stations, settings, enabled_only=False).select(
        "station_id", "metric", F.col("point_name").alias("_expected"))
    exact = weather_points_by_name(points, settings).select(F.col("point_name").alias("_expected"), F.col("point_id").alias("exact_point_id"))
    series = (
        expected.join(named, (loose(F.col("_expected")) == loose(F.col("point_name"))) & (F.col("_expected") != F.col("point_name")))
        .join(exact, "_expected", "left").withColumn("use", F.lit("series"))
    )
    mirror = stations.select("station_id", "link").join(
        named, (loose(F.col("link")) == loose(F.col("_code"))) & (F.col("link") != F.col("_code"))
    ).select("*", F.lit(None).cast("string").alias("metric"), F.lit(None).cast("long").alias("exact_point_id"), F.lit("mirror").alias("use"))
    columns = ["station_id", "point_id", "use", "metric", "point_name", "exact_point_id"]
    return series.select(*columns).unionByName(mirror.select(*columns)).distinct()


def duplicate_series(points: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every point of a series that the catalogue holds more than once, with the id that is kept.

    Points are one series when site, exact name, class and building agree and both or neither
    are aliases. The lowest id is kept; ``any_visible`` tells whether one of them is visible.
    """
    is_alias = F.coalesce(F.col("type_id") == F.lit(settings.alias_type_id), F.lit(False))
    key = ["site_id", "point_name", "class_id", "building_id", is_alias]
    return (
        points.where(F.col("point_name").isNotNull()).groupBy(*key)
        .agg(F.collect_set("point_id").alias("_ids"), F.max(F.coalesce(~F.col("hidden"), F.lit(False))).alias("any_visible"))
        .where(F.size("_ids") > 1)
        .select(F.array_min("_ids").alias("kept_point_id"), "any_visible", F.explode("_ids").alias("point_id"))
    )


def merged_readings(readings: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Readings of duplicate points under the ids that are kept, one for each site, date and time.

    Values of different points are never mixed: all come from the row written last, on a tie
    from the lowest of the former ids, which ``former_point_id`` tells.
    """
    moved = readings.join(duplicates.select("point_id", "kept_point_id"), "point_id")
    # Greatest by write time, then by the negated id.
    last = F.max(F.struct("loaded_at", (-F.col("point_id")).alias("_id"), "raw_value", "numeric_value")).alias("_last")
    return moved.groupBy("site_id", "kept_point_id", "date_value", "time_value").agg(last).select(
        "site_id", F.col("kept_point_id").alias("point_id"), "date_value", "time_value", "_last.raw_value", "_last.numeric_value",
        "_last.loaded_at", (-F.col("_last._id")).alias("former_point_id"),
    )
