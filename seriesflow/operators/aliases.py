"""Building alias points: copies of station series in each building that mirrors a station.

A station's sources are the weather-site points whose leading characters equal the
station's code. The code join is an equality on a computed prefix, so Spark plans it
as a hash join rather than a nested loop. Targets that copy the same sources on a day
share one feed. Clashes between sources are settled once per feed, and only the result is
copied to the targets, so no copies are shuffled or aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.config import DEFAULT_SETTINGS, Settings
from seriesflow.functions.ids import assign_new_ids
from seriesflow.operators.markers import point_daily_markers


def linked_buildings(building_stations: DataFrame, buildings: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct (building, station) links whose building and station both exist."""
    return (
        building_stations.select("building_id", "station_id").distinct()
        .join(buildings.select("building_id", F.col("site_id").alias("building_site_id"), "building_name"), "building_id")
        .join(stations.select("station_id", "link"), "station_id")
    )


def _comparable(name: Column, settings: Settings) -> Column:
    return F.collate(name, settings.name_collation) if settings.name_collation else name


def alias_sources(
    building_stations: DataFrame,
    buildings: DataFrame,
    stations: DataFrame,
    points: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per linked building and station: weather-site points whose name starts with the code.

    ``enabled`` is ignored and hidden points count. Case and spaces are compared exactly,
    unless ``settings`` name a collation.
    """
    weather = points.where(F.col("site_id") == F.lit(settings.weather_site_id)).select(
        F.col("point_id").alias("source_point_id"),
        "class_id",
        "point_name",
        F.substring("point_name", 1, settings.station_code_length).alias("_code"),
    )
    links = linked_buildings(building_stations, buildings, stations)
    return links.join(weather, _comparable(links["link"], settings) == _comparable(weather["_code"], settings)).select(
        "building_id", "station_id", "source_point_id", "class_id", "point_name",
        "building_site_id", "building_name",
    )


def visible_points(points: DataFrame) -> DataFrame:
    """Points with ``hidden`` false; NULL is not visible."""
    return points.where(F.col("hidden") == F.lit(False))


def new_alias_candidates(sources: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Building and source class pairs with no visible point of that class in the building."""
    held = visible_points(points).where(F.col("building_id").isNotNull()).select("building_id", "class_id")
    first = F.min(F.struct("source_point_id", "point_name")).alias("_first")
    return (
        sources.join(held, ["building_id", "class_id"], "left_anti")
        .groupBy("building_id", "class_id", "building_site_id", "building_name")
        .agg(first)
        .select(
            "building_id",
            "class_id",
            F.col("building_site_id").alias("site_id"),
            F.concat(
                F.col("building_name"), F.lit(" "),
                F.substring(F.col("_first.point_name"), settings.metric_name_start, 1 << 30),
            ).alias("point_name"),
        )
    )


def new_alias_points(
    sources: DataFrame,
    points: DataFrame,
    start_id: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Alias points to create, with new ids above ``start_id``, type 7 and visible."""
    candidates = new_alias_candidates(sources, points, settings)
    return assign_new_ids(candidates, ["building_id", "class_id"], start_id).select(
        "building_id",
        F.col("class_id").cast("int"),
        "point_id",
        "site_id",
        "point_name",
        F.lit(settings.alias_type_id).cast("int").alias("type_id"),
        F.lit(False).alias("hidden"),
    )


def alias_point_rows(new_points: DataFrame) -> DataFrame:
    """New alias points shaped as catalogue rows."""
    return new_points.select(
        "point_id", "site_id", "point_name", "class_id", "building_id", "type_id", "hidden"
    )


def alias_targets(sources: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Source and target pairs: the building's visible type-7 points of the source's class."""
    targets = visible_points(points).where(F.col("type_id") == F.lit(settings.alias_type_id)).select(
        "building_id", "class_id", F.col("point_id").alias("target_point_id")
    )
    return sources.join(targets, ["building_id", "class_id"]).select(
        "building_id", "station_id", "source_point_id", "target_point_id", "class_id",
        F.col("building_site_id").alias("site_id"),
    )


def stale_alias_days(pairs: DataFrame, markers: DataFrame) -> DataFrame:
    """Pairs and days where the source has weather-site rows and the target's copy is
    absent or older than the source's marker."""
    source = markers.where("has_weather").select(
        F.col("point_id").alias("source_point_id"), "date_value", F.col("new_records").alias("source_marker")
    )
    target = markers.select(
        F.col("point_id").alias("target_point_id"), "date_value", F.col("new_records").alias("target_marker")
    )
    return (
        pairs.select("source_point_id", "target_point_id").distinct()
        .join(source, "source_point_id")
        .join(target, ["target_point_id", "date_value"], "left")
        .where(F.col("target_marker").isNull() | (F.col("target_marker") < F.col("source_marker")))
        .select("source_point_id", "target_point_id", "date_value", "source_marker", "target_marker")
    )


def copy_source_rows(
    triples: DataFrame,
    readings: DataFrame,
    target_cols: list[str],
    settings: Settings = DEFAULT_SETTINGS,
    by_date: bool = True,
) -> DataFrame:
    """Copy weather-site source readings to targets; lowest source wins per target row.

    ``triples`` holds ``source_point_id``, the target columns ``target_cols`` and,
    when ``by_date``, ``date_value``. Returns the target columns plus date, time,
    value and the winning ``source_point_id``.

    A feed is a set of sources that some targets copy together.
    """
    weather = readings.where(F.col("site_id") == F.lit(settings.weather_site_id)).select(
        F.col("point_id").alias("source_point_id"), "date_value", "time_value", "numeric_value"
    )
    day = ["date_value"] if by_date else []
    feed = F.array_sort(F.collect_set("source_point_id")).alias("_feed")
    targets = triples.groupBy(*target_cols, *day).agg(feed)
    sources = targets.select("_feed", *day).distinct().withColumn("source_point_id", F.explode("_feed"))
    best = F.min(F.struct("source_point_id", "numeric_value")).alias("_best")
    fed = sources.join(weather, ["source_point_id", *day]).groupBy("_feed", "date_value", "time_value").agg(best)
    return targets.join(fed, ["_feed", *day]).select(
        *target_cols,
        "date_value",
        "time_value",
        F.col("_best.numeric_value").alias("numeric_value"),
        F.col("_best.source_point_id").alias("source_point_id"),
    )


def pair_markers(pairs: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Markers of the pairs' sources and targets only (semi join first)."""
    ids = pairs.select(F.col("source_point_id").alias("point_id")).unionByName(
        pairs.select(F.col("target_point_id").alias("point_id"))
    ).distinct()
    return point_daily_markers(readings.join(ids, "point_id", "left_semi"), settings)


def alias_readings(
    pairs: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS, stale: DataFrame | None = None,
    labels: tuple[str, ...] = (),
) -> DataFrame:
    """Rows to upsert into existing alias targets for their stale days.

    With the stale days at hand, ``readings`` may hold just those dates. ``labels`` are columns
    of ``pairs`` that describe the target and come with its rows.
    """
    if stale is None:
        stale = stale_alias_days(pairs, pair_markers(pairs, readings, settings))
    sites = pairs.select("target_point_id", "site_id", *labels).distinct()
    triples = stale.select("source_point_id", "target_point_id", "date_value").join(sites, "target_point_id")
    return copy_source_rows(triples, readings, ["site_id", "target_point_id", *labels], settings).select(
        "site_id", F.col("target_point_id").alias("point_id"), "date_value", "time_value",
        "numeric_value", "source_point_id", *labels,
    )


def full_alias_rows(pairs: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every source row copied to every target, ignoring markers."""
    triples = pairs.select("source_point_id", "target_point_id", "site_id").distinct()
    return copy_source_rows(triples, readings, ["site_id", "target_point_id"], settings, by_date=False).select(
        "site_id", F.col("target_point_id").alias("point_id"), "date_value", "time_value",
        "numeric_value", "source_point_id",
    )


def alias_collision_report(sources: DataFrame) -> DataFrame:
    """Building and class pairs fed by more than one source point, and the winner."""
    return (
        sources.groupBy("building_id", "class_id")
        .agg(
            F.array_sort(F.collect_set("source_point_id")).alias("source_point_ids"),
            F.countDistinct("station_id").cast("int").alias("n_stations"),
        )
        .where(F.size("source_point_ids") > 1)
        .select(
            "building_id",
            "class_id",
            F.size("source_point_ids").cast("int").alias("n_sources"),
            F.col("source_point_ids")[0].alias("winner_point_id"),
            "source_point_ids",
            "n_stations",
        )
    )


def alias_blocked_classes(sources: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Building and class pairs held only by visible points that are not aliases."""
    visible = visible_points(points).where(F.col("building_id").isNotNull())
    held = visible.groupBy("building_id", "class_id").agg(
        F.array_sort(F.collect_list("point_id")).alias("blocking_point_ids"),
        F.max(F.coalesce(F.col("type_id") == F.lit(settings.alias_type_id), F.lit(False))).alias("_has_alias"),
    )
    classes = sources.select("building_id", "class_id").distinct()
    return classes.join(held, ["building_id", "class_id"]).where(~F.col("_has_alias")).select(
        "building_id", "class_id", "blocking_point_ids"
    )


def alias_orphans(
    sources: DataFrame,
    points: DataFrame,
    building_stations: DataFrame,
    stations: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Alias points, hidden ones too, whose building has no source of their class any more.

    ``linked_stations`` counts the existing stations tied to the building: above 0, none of
    them feeds the class (or the building is not listed).
    """
    aliases = points.where(F.col("type_id") == F.lit(settings.alias_type_id))
    fed = sources.select("building_id", "class_id").distinct()
    linked = (
        building_stations.select("building_id", "station_id").distinct()
        .join(stations.select("station_id"), "station_id", "left_semi")
        .groupBy("building_id").agg(F.count(F.lit(1)).alias("_stations"))
    )
    return aliases.join(fed, ["building_id", "class_id"], "left_anti").join(linked, "building_id", "left").select(
        "point_id", "site_id", "point_name", "building_id", "class_id", "hidden",
        F.coalesce("_stations", F.lit(0)).cast("long").alias("linked_stations"),
    )


def sensor_station_bias(
    sources: DataFrame, points: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """How far each building sensor is off the station series of its class, hour by hour.

    A visible sensor keeps the station series from being mirrored, so a large bias tells which
    sensors stand in the way of better data. Readings are averaged per point and clock hour
    before sensors and sources meet. Pairs without a common hour stay, with NULL measures.
    """
    sensors = visible_points(points).where(F.col("type_id") == F.lit(settings.sensor_type_id)).select(
        "point_id", "site_id", "building_id", "class_id"
    )
    pairs = sources.select("building_id", "class_id", "source_point_id").distinct().join(
        sensors, ["building_id", "class_id"]
    )
    weather_site = F.lit(settings.weather_site_id).cast("long").alias("site_id")
    wanted = pairs.select("point_id", "site_id").unionByName(
        pairs.select(F.col("source_point_id").alias("point_id"), weather_site)
    ).distinct()
    hourly = (
        readings.where(F.col("numeric_value").isNotNull())
        .join(wanted, ["point_id", "site_id"], "left_semi")
        .groupBy("point_id", "date_value", F.substring("time_value", 1, 2).alias("hour"))
        .agg(F.avg("numeric_value").alias("value"))
    )
    source = hourly.select(F.col("point_id").alias("source_point_id"), "date_value", "hour", F.col("value").alias("_source"))
    difference = F.col("value") - F.col("_source")
    measured = (
        pairs.select("point_id", "source_point_id").join(hourly, "point_id")
        .join(source, ["source_point_id", "date_value", "hour"])
        .groupBy("point_id", "source_point_id")
        .agg(
            F.count(F.lit(1)).alias("_hours"),
            F.avg(difference).alias("bias"),
            F.sqrt(F.avg(difference * difference)).alias("rmse"),
        )
    )
    return pairs.join(measured, ["point_id", "source_point_id"], "left").select(
        "point_id", "source_point_id", "building_id", "class_id",
        F.coalesce("_hours", F.lit(0)).cast("long").alias("n_hours"), "bias", "rmse",
    )


def alias_consistency(expected: DataFrame, readings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Expected alias rows whose stored row is missing or holds another value.

    Stored rows are matched on point, date and time in any site; when several match,
    the one in the building's site is preferred. Only readings of the targets in
    ``pairs`` reach the join.
    """
    targets = pairs.select(F.col("target_point_id").alias("point_id")).distinct()
    stored = readings.join(targets, "point_id", "left_semi").select(
        "point_id", "date_value", "time_value",
        F.col("site_id").alias("_stored_site"), F.col("numeric_value").alias("_stored"),
    )
    joined = expected.join(stored, ["point_id", "date_value", "time_value"], "left")
    preference = F.when(F.col("_stored_site") == F.col("site_id"), 0).otherwise(1)
    best = F.min(F.struct(preference.alias("_rank"), F.col("_stored").alias("stored"),
                          F.col("_stored_site").isNotNull().alias("found"))).alias("_b")
    picked = joined.groupBy("point_id", "date_value", "time_value", "numeric_value").agg(best)
    issue = F.when(~F.col("_b.found"), F.lit("missing")).when(
        ~F.col("_b.stored").eqNullSafe(F.col("numeric_value")), F.lit("different")
    )
    return picked.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "point_id", "date_value", "time_value",
        F.col("numeric_value").alias("expected"), F.col("_b.stored").alias("stored"), "issue",
    )


def sync_rows(
    sources: DataFrame,
    points: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Copies for a sync run and the alias points it must create.

    Returns (rows, candidates). Rows have building_id, class_id, site_id, point_id
    (NULL for points created by this run), date_value, time_value, numeric_value.
    New points have no marker, so every source day is stale for them.
    """
    existing = alias_targets(sources, points, settings)
    stale = stale_alias_days(existing, pair_markers(existing, readings, settings))
    existing_triples = stale.join(
        existing.select("source_point_id", "target_point_id", "building_id", "class_id", "site_id").distinct(),
        ["source_point_id", "target_point_id"],
    ).select("source_point_id", "date_value", "building_id", "class_id", "site_id",
             F.col("target_point_id").alias("point_id"))
    candidates = new_alias_candidates(sources, points, settings)
    new_sources = sources.join(candidates.select("building_id", "class_id"), ["building_id", "class_id"], "left_semi")
    new_triples = new_sources.select(
        "source_point_id", "building_id", "class_id", F.col("building_site_id").alias("site_id"),
        F.lit(None).cast("long").alias("point_id"),
    )
    cols = ["building_id", "class_id", "site_id", "point_id"]
    old_rows = copy_source_rows(existing_triples, readings, cols, settings)
    new_rows = copy_source_rows(new_triples, readings, cols, settings, by_date=False)
    rows = old_rows.unionByName(new_rows).select(*cols, "date_value", "time_value", "numeric_value", "source_point_id")
    return rows, candidates
