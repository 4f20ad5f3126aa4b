"""Heating and cooling degree days of dependent points from their stations' anchor series.

The daily mean is pooled over the anchor readings of every stale station of a point.
One partial aggregate over the linked points' readings gives their write times, sums
and counts per day; staleness and means both come from it. Only those small aggregates
are joined to the links, so the fan-out to many points never copies readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.config import DEFAULT_SETTINGS, Settings
from seriesflow.functions.numbers import first_number


def base_temperatures(point_meta: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per point with base-temperature metadata: the lowest parsed base and value counts."""
    parsed = point_meta.where(F.col("metadata_id") == F.lit(settings.base_temperature_metadata_id)).withColumn(
        "_base", first_number(F.col("metadata_value"), settings.number_pattern)
    )
    return parsed.groupBy("point_id").agg(
        F.min("_base").alias("base"),
        F.count(F.lit(1)).cast("int").alias("n_values"),
        F.countDistinct("_base").cast("int").alias("distinct_bases"),
    )


def degree_day_targets(
    links: DataFrame,
    stations: DataFrame,
    points: DataFrame,
    point_meta: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Distinct (point, station) links whose point exists and whose station is enabled."""
    enabled = stations.where(F.col("enabled") == F.lit(True)).select("station_id", "anchor_point_id")
    bases = base_temperatures(point_meta, settings).select("point_id", "base")
    return (
        links.select("point_id", "station_id").distinct()
        .join(points.select("point_id", "site_id", "class_id"), "point_id")
        .join(enabled, "station_id")
        .join(bases, "point_id", "left")
        .select("point_id", "station_id", "site_id", "class_id", "anchor_point_id", "base")
    )


def linked_day_activity(targets: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Markers of dependent points and anchors, with sum and count of their weather-site values.

    (point_id, date_value, new_records, _sum, _n). The readings of all other points are
    dropped before the aggregate.
    """
    value = F.when(F.col("site_id") == F.lit(settings.weather_site_id), F.col("numeric_value"))
    anchors = targets.select(F.col("anchor_point_id").alias("point_id"))
    linked = targets.select("point_id").unionByName(anchors).where(F.col("point_id").isNotNull()).distinct()
    return readings.join(linked, "point_id", "left_semi").groupBy("point_id", "date_value").agg(
        F.max("loaded_at").alias("new_records"), F.sum(value).alias("_sum"), F.count(value).alias("_n")
    )


def stale_degree_days(targets: DataFrame, markers: DataFrame) -> DataFrame:
    """Link-days whose anchor has a marker and whose point has none or an older one.

    Sums and counts of the anchor's values are kept when ``markers`` has them.
    """
    sums = [c for c in ("_sum", "_n") if c in markers.columns]
    anchor = markers.select(
        F.col("point_id").alias("anchor_point_id"), "date_value", F.col("new_records").alias("anchor_marker"), *sums
    )
    own = markers.select("point_id", "date_value", F.col("new_records").alias("point_marker"))
    return (
        targets.select("point_id", "station_id", "anchor_point_id")
        .join(anchor, "anchor_point_id")
        .join(own, ["point_id", "date_value"], "left")
        .where(F.col("point_marker").isNull() | (F.col("point_marker") < F.col("anchor_marker")))
        .select("point_id", "station_id", "anchor_point_id", "date_value", "anchor_marker", "point_marker", *sums)
    )


def stale_anchor_readings(
    stale: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each stale link-day with its anchor's weather-site readings (NULL row when none)."""
    weather = readings.where(F.col("site_id") == F.lit(settings.weather_site_id)).select(
        F.col("point_id").alias("anchor_point_id"), "date_value", "time_value", "numeric_value"
    )
    return stale.join(weather, ["anchor_point_id", "date_value"], "left").select(
        "point_id", "station_id", "date_value", "time_value", "numeric_value"
    )


def anchor_day_sums(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS, days: DataFrame | None = None
) -> DataFrame:
    """(anchor_point_id, date_value, sum, n) over non-NULL weather-site values.

    With ``days`` (anchor_point_id, date_value), only those anchor-days are read: the
    semi join runs before the aggregate, and its date side lets Spark prune date
    partitions of the readings.
    """
    rows = readings.where(F.col("site_id") == F.lit(settings.weather_site_id))
    if days is not None:
        wanted = days.select(F.col("anchor_point_id").alias("point_id"), "date_value").distinct()
        rows = rows.join(wanted, ["point_id", "date_value"], "left_semi")
    return (
        rows
        .groupBy(F.col("point_id").alias("anchor_point_id"), "date_value")
        .agg(F.sum("numeric_value").alias("_sum"), F.count("numeric_value").alias("_n"))
    )


def pooled_daily_means(link_days: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Per (point_id, date_value): mean pooled over the listed link-days' anchor readings.

    ``sums`` is needed only when the link-days don't carry their anchors' sums and counts.
    """
    if sums is not None:
        link_days = link_days.join(sums, ["anchor_point_id", "date_value"], "left")
    return (
        link_days
        .groupBy("point_id", "date_value")
        .agg(
            F.sum("_sum").alias("_sum"),
            F.sum("_n").alias("_n"),
            F.countDistinct("station_id").cast("int").alias("n_stations"),
        )
        .select(
            "point_id",
            "date_value",
            F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("mean"),
            F.coalesce("_n", F.lit(0)).cast("long").alias("n_values"),
            "n_stations",
        )
    )


def floored(difference: Column) -> Column:
    """``difference`` when positive, else 0; NULL stays NULL."""
    return F.when(difference.isNull(), F.lit(None).cast("double")).when(difference > 0, difference).otherwise(
        F.lit(0.0)
    )


def degree_day_value(class_id: Column, mean: Column, base: Column, settings: Settings) -> Column:
    """Cooling (mean above base) for the cooling class, heating (base above mean) otherwise."""
    return F.when(
        class_id == F.lit(settings.cooling_class_id), floored(mean - base)
    ).otherwise(floored(base - mean))


def degree_day_rows(
    means: DataFrame, targets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Readings to write: one per point and date, stamped at the daily time."""
    info = targets.select("point_id", "site_id", "class_id", "base").distinct()
    return means.join(info, "point_id").select(
        "site_id",
        "point_id",
        "date_value",
        F.lit(settings.daily_time_value).alias("time_value"),
        degree_day_value(F.col("class_id"), F.col("mean"), F.col("base"), settings).alias("numeric_value"),
        "class_id",
    )


def refresh_rows(
    links: DataFrame,
    stations: DataFrame,
    points: DataFrame,
    point_meta: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Degree-day rows for every point and date with at least one stale link."""
    targets = degree_day_targets(links, stations, points, point_meta, settings)
    means = pooled_daily_means(stale_degree_days(targets, linked_day_activity(targets, readings, settings)))
    return degree_day_rows(means, targets, settings)


def full_rebuild_rows(
    links: DataFrame,
    stations: DataFrame,
    points: DataFrame,
    point_meta: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Degree-day rows for every linked point and every day its anchors have any reading."""
    targets = degree_day_targets(links, stations, points, point_meta, settings)
    days = linked_day_activity(targets.select("anchor_point_id", F.col("anchor_point_id").alias("point_id")),
                               readings, settings).withColumnRenamed("point_id", "anchor_point_id")
    link_days = targets.select("point_id", "station_id", "anchor_point_id").join(days, "anchor_point_id")
    return degree_day_rows(pooled_daily_means(link_days), targets, settings)


def relative_difference(expected: Column, stored: Column, tolerance: float = 1e-9) -> Column:
    """True when the two values differ: NULL equals NULL, NULL differs from a number,
    and numbers differ when apart by more than ``tolerance`` relative to the larger."""
    scale = F.greatest(F.abs(expected), F.abs(stored))
    both = expected.isNotNull() & stored.isNotNull()
    return F.when(both, F.abs(expected - stored) > F.lit(tolerance) * scale).otherwise(
        expected.isNull() != stored.isNull()
    )


def degree_day_consistency(
    expected: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Expected degree-day rows whose stored row is missing or holds another value."""
    stored = readings.where(F.col("time_value") == F.lit(settings.daily_time_value)).select(
        "site_id", "point_id", "date_value", F.col("numeric_value").alias("stored"), F.lit(True).alias("_found")
    )
    joined = expected.join(stored, ["site_id", "point_id", "date_value"], "left")
    issue = F.when(F.col("_found").isNull(), F.lit("missing")).when(
        relative_difference(F.col("numeric_value"), F.col("stored")), F.lit("different")
    )
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "point_id", "date_value", F.col("numeric_value").alias("expected"), "stored", "issue"
    )


def monthly_degree_day_totals(
    links: DataFrame, points: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Monthly totals of stored degree days per dependent point.

    Reads the daily rows stored at the daily time in each point's own site. ``days``
    counts stored days, ``null_days`` those without a value, and ``total`` sums the
    values (NULL when no day has one). ``kind`` tells cooling from heating.
    """
    dependents = links.select("point_id").distinct().join(points.select("point_id", "site_id", "class_id"), "point_id")
    daily = readings.where(F.col("time_value") == F.lit(settings.daily_time_value)).select(
        "site_id", "point_id", "date_value", "numeric_value"
    )
    kind = F.when(F.col("class_id") == F.lit(settings.cooling_class_id), F.lit("cooling")).otherwise(F.lit("heating"))
    return (
        daily.join(dependents, ["point_id", "site_id"])
        .groupBy("point_id", "site_id", "class_id", F.trunc("date_value", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("numeric_value").isNull()).alias("null_days"),
            F.sum("numeric_value").alias("total"),
        )
        .select("point_id", "site_id", "class_id", "month", kind.alias("kind"), "days", "null_days", "total")
    )
