"""Point-day markers kept current from a stream of written readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesflow.session import new_workspace
from seriesflow.sources.store import TableStore
from seriesflow.streaming.common import run_batches, stream_of


def markers_stream(store: TableStore, stream: DataFrame, checkpoint: str | None = None, available_now: bool = True):
    """Apply each batch of written readings by key, then recompute the touched days' markers.

    A key written again replaces its earlier row, so it is never counted twice.
    """
    if not store.exists("trend_log"):
        store.empty_table("trend_log")
    if not store.exists("point_daily"):
        store.empty_table("point_daily")
    return run_batches(stream, store, "markers", lambda b, _: store.upsert_rows(b), checkpoint, available_now)


def stream_point_markers(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Markers built by streaming the readings under ``tables_dir`` into a fresh store."""
    store = TableStore(spark, new_workspace(spark, "stream-markers"))
    markers_stream(store, stream_of(spark, tables_dir, "trend_log", max_files_per_trigger))
    return store.read("point_daily").drop("has_weather")
