"""Merging series that the catalogue holds more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.config import DEFAULT_SETTINGS, Settings
from seriesflow.operators import catalog as C
from seriesflow.operators.merge import READINGS_COLUMNS
from seriesflow.plans.runs import next_write_time, workspace_store
from seriesflow.sources.store import TableStore


def merge_duplicates_into(store: TableStore, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Merge duplicate points into the one with the lowest id; returns their readings, staged.

    Readings go first, then anchors, links, metadata and the catalogue together, so a run that
    was cut off is simply repeated. Readings that came from another point count as written now,
    so that whatever is derived from the kept point is refreshed.
    """
    store.store_markers()
    t = store.tables()
    duplicates = store.stage(C.duplicate_series(t.trend_points, settings))
    days = store.read("point_daily").join(duplicates, "point_id", "left_semi")
    readings = store.read_dates("trend_log", days)
    merged = store.stage(C.merged_readings(readings, duplicates))
    if duplicates.limit(1).count() == 0:
        return merged
    now = F.lit(next_write_time(store)).cast("timestamp")
    stamped = merged.withColumn("loaded_at", F.when(F.col("former_point_id") == F.col("point_id"), F.col("loaded_at")).otherwise(now))
    both = F.explode(F.array("point_id", "kept_point_id")).alias("point_id")
    touched = store.stage(days.join(duplicates, "point_id").select(both, "date_value"))
    store.replace_readings(touched, lambda _: stamped.select(*READINGS_COLUMNS))

    def kept(frame: DataFrame, column: str) -> DataFrame:
        ids = duplicates.select(F.col("point_id").alias(column), F.col("kept_point_id").alias("_kept"))
        return frame.join(ids, column, "left").withColumn(column, F.coalesce("_kept", column))

    points = t.trend_points.join(duplicates, "point_id", "left").where("kept_point_id is null or kept_point_id = point_id")
    store.write_all({
        "weather_stations": kept(t.weather_stations, "anchor_point_id"),
        "degree_day_points": kept(t.degree_day_points, "point_id"),
        "point_meta": kept(t.point_meta, "point_id"),
        "trend_points": points.withColumn("hidden", F.when(F.col("any_visible"), F.lit(False)).otherwise(F.col("hidden"))),
    })
    return merged


def merge_duplicate_points(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The readings of every kept point that had duplicates, as they stand after the merge.

    Changes go to a store over the tables, which stay as they are.
    """
    store = workspace_store(spark, tables_dir, "merge-duplicates")
    with store.run():
        return store.keep(merge_duplicates_into(store, settings).drop("loaded_at"))
