"""Runs that write: collection, derived-series refresh, the daily run, backfill and fix-point.

Each run works on a :class:`~seriesflow.sources.store.TableStore`. Results that a later
step of the same run reads are staged first (written as Parquet and read back), which
freezes them before the tables they came from are rewritten and cuts their lineage, so
a lost executor only recomputes from the last staged table.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from seriesflow.operators import aliases as A
from seriesflow.operators import catalog as C
from seriesflow.operators import degree_days as D
from seriesflow.operators import payloads as P
from seriesflow.operators import stations as S
from seriesflow.operators.catalog import max_point_id
from seriesflow.operators.merge import READINGS_KEY
from seriesflow.session import new_workspace
from seriesflow.sources.store import TableStore
from seriesflow.sources.tables import Tables
from seriesflow.sources.transport import LandedTransport


class RunFailed(RuntimeError):
    """Raised after all writes when at least one station's responses failed."""


def workspace_store(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    """A store over the tables that keeps its changes under the shared checkpoint folder.

    Used when the source tables must stay untouched (replays, audits, tests). A
    production run opens a :class:`TableStore` on the live folder instead.
    """
    return TableStore(spark, new_workspace(spark, job), base=tables_dir)


def _utc(as_of: dt.datetime) -> dt.datetime:
    return as_of.replace(tzinfo=dt.timezone.utc) if as_of.tzinfo is None else as_of


def next_write_time(store: TableStore, previous: dt.datetime | None = None) -> dt.datetime:
    """A write time later than every stored one, so that rows written with it are fresh.

    ``previous`` is the last write time of the same run, which is later than all others
    already; with it, the stored times need not be read again.
    """
    now = dt.datetime.now(dt.timezone.utc)
    if previous is not None:
        return max(now, _utc(previous) + dt.timedelta(seconds=1))
    # As a number: a timestamp would come back in the time zone of this process.
    name, column = ("point_daily", "new_records") if store.exists("point_daily") else ("trend_log", "loaded_at")
    latest = store.read(name).agg(F.max(F.unix_micros(column))).first()[0]
    if latest is None:
        return now
    return max(now, dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=latest, seconds=1))


# collection --------------------------------------------------------------------------

def collect_weather(
    store: TableStore,
    as_of: dt.datetime,
    settings: Settings = DEFAULT_SETTINGS,
    payloads: DataFrame | None = None,
    write_time: dt.datetime | None = None,
    missing: DataFrame | None = None,
) -> DataFrame:
    """Register station points, ingest the gap days' landed responses and stamp stations.

    Order: missing days are frozen; new station points are appended before any reading
    refers to them; failed responses go to the quarantine table; readings are upserted
    (raw text and number); ``last_run`` is set on stations that had a gap. Returns the
    per-station status (staged). Raising on failures is left to the caller, after all
    writes.
    """
    t = store.tables()
    payloads = payloads if payloads is not None else t.weather_payloads
    missing = store.stage(
        missing if missing is not None
        else S.missing_station_days(t.weather_stations, t.trend_log, t.date_dim, as_of, settings)
    )
    created = store.stage(C.new_station_points(t.weather_stations, t.trend_points, settings))
    store.append_points(created)

    t = store.tables()
    # Each body is parsed once; quarantine, readings and status all read the staged result.
    responses = store.stage(P.gap_day_responses(missing, payloads))
    store.quarantine(P.quarantined(responses))
    rows = P.response_readings(responses, t.weather_stations, t.trend_points, None, settings)
    # Stations that share a code share points; the one with the highest id is written last.
    rows = P.last_written(rows, READINGS_KEY, ["station_id"], ["raw_value", "numeric_value"])
    store.upsert_raw(rows, write_time)
    status = store.stage(P.response_status(missing, responses))
    store.write("weather_stations", S.touch_last_run(t.weather_stations, missing, as_of))
    return status


def raise_if_failed(status: DataFrame) -> None:
    failed = status.where(~F.col("ok")).count()
    if failed:
        raise RunFailed(f"{failed} station(s) had a failed response; some missing days were not collected")


# derived series ----------------------------------------------------------------------

def refresh_degree_days_into(
    store: TableStore, settings: Settings = DEFAULT_SETTINGS, write_time: dt.datetime | None = None
) -> DataFrame:
    """Recompute stale degree days and upsert their numbers. Returns the staged rows.

    Stored markers tell which days are stale; only those are read.
    """
    t = store.tables()
    targets = store.stage(
        D.degree_day_targets(t.degree_day_points, t.weather_stations, t.trend_points, t.point_meta, settings)
    )
    stale = store.stage(D.stale_degree_days(targets, store.read("point_daily")))
    sums = D.anchor_day_sums(store.read_dates("trend_log", stale), settings, stale)
    rows = store.stage(D.degree_day_rows(D.pooled_daily_means(stale, sums), targets, settings))
    store.upsert_values(rows, write_time)
    return rows


def sync_aliases_into(
    store: TableStore, settings: Settings = DEFAULT_SETTINGS, write_time: dt.datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Create missing alias points, then copy stale source days into every alias target.

    Returns (rows written, points created), both staged. New points are appended before
    copying; they have no readings yet, so every source day is stale for them. Stored
    markers tell which days are stale; only those are read.
    """
    t = store.tables()
    sources = store.stage(
        A.alias_sources(t.building_stations, t.building_dim, t.weather_stations, t.trend_points, settings)
    )
    created = store.stage(A.new_alias_points(sources, t.trend_points, max_point_id(t.trend_points), settings))
    store.append_points(A.alias_point_rows(created))
    points = store.read("trend_points")
    pairs = store.stage(A.alias_targets(sources, points, settings))
    stale = store.stage(A.stale_alias_days(pairs, store.read("point_daily")))
    readings = store.read_dates("trend_log", stale)
    rows = store.stage(A.alias_readings(pairs, readings, settings, stale, labels=("building_id", "class_id")))
    store.upsert_values(rows, write_time)
    return rows, created


# full rebuilds -----------------------------------------------------------------------

def rebuild_readings_into(
    store: TableStore, settings: Settings = DEFAULT_SETTINGS, write_time: dt.datetime | None = None
) -> int:
    """Rewrite station readings (raw text and number) from every landed response.

    Returns the number of rows written. Where stations share a code, and so a point, the
    larger number stays.
    """
    t = store.tables()
    rows = P.reprocess_rows(t.weather_payloads, t.weather_stations, t.trend_points, settings)
    return store.upsert_raw(P.last_written(rows, READINGS_KEY, ["numeric_value"], ["raw_value"]), write_time)


def rebuild_degree_days_into(
    store: TableStore, settings: Settings = DEFAULT_SETTINGS, write_time: dt.datetime | None = None
) -> int:
    """Rewrite the numbers of all degree days, fresh ones too. Returns the rows written."""
    t = store.tables()
    rows = D.full_rebuild_rows(
        t.degree_day_points, t.weather_stations, t.trend_points, t.point_meta, t.trend_log, settings
    )
    return store.upsert_values(rows, write_time)


def rebuild_aliases_into(
    store: TableStore, settings: Settings = DEFAULT_SETTINGS, write_time: dt.datetime | None = None
) -> int:
    """Copy every source reading into the existing alias points. Returns the rows written."""
    t = store.tables()
    sources = A.alias_sources(t.building_stations, t.building_dim, t.weather_stations, t.trend_points, settings)
    pairs = A.alias_targets(sources, t.trend_points, settings)
    return store.upsert_values(A.full_alias_rows(pairs, t.trend_log, settings), write_time)


# whole runs --------------------------------------------------------------------------

def land_responses(store: TableStore, as_of: dt.datetime, transport, settings: Settings = DEFAULT_SETTINGS) -> int:
    """Fetch a response for each planned request and add them to ``weather_payloads``.

    They are staged first, so that later reads do not call the API again. Returns how many came.
    """
    with store.run():
        fetched = store.stage(fetch_responses(store.tables(), as_of, settings, transport, store.own_folder("answers")))
        store.append("weather_payloads", fetched)
        return fetched.count()


def daily_refresh(
    store: TableStore,
    as_of: dt.datetime,
    settings: Settings = DEFAULT_SETTINGS,
    payloads: DataFrame | None = None,
    fail_on_error: bool = True,
    transport=None,
) -> DataFrame:
    """The whole daily run in order; returns a per-stage report of rows written.

    Collection, degree days, then aliases (which read the points and degree days just
    written). With a ``transport`` the responses of the missing days are fetched and
    landed first. Markers are refreshed after every stage that writes readings. With
    ``fail_on_error`` the run raises after all writes when a station failed.
    """
    if transport is not None:
        land_responses(store, as_of, transport, settings)
    with store.run():
        store.store_markers()
        write_time = next_write_time(store)
        status = collect_weather(store, as_of, settings, payloads, write_time)
        write_time = next_write_time(store, write_time)
        degree = refresh_degree_days_into(store, settings, write_time)
        aliases, created = sync_aliases_into(store, settings, next_write_time(store, write_time))
        report = store.spark.createDataFrame(
            [
                ("stations_collected", status.count()),
                ("stations_failed", status.where(~F.col("ok")).count()),
                ("degree_day_rows", degree.count()),
                ("alias_points_created", created.count()),
                ("alias_rows", aliases.count()),
                ("readings_after_run", store.read("point_daily").agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0]),
            ],
            "stage string, rows bigint",
        )
        if fail_on_error:
            raise_if_failed(status)
        return report


def daily_weather_refresh(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the whole daily refresh over the tables and report rows per stage.

    Changes go to the shared checkpoint folder, so the source tables are left
    as they are. Failed stations appear in the report instead of raising.
    """
    store = workspace_store(spark, tables_dir, "daily")
    return daily_refresh(store, as_of, settings, fail_on_error=False)


def fetch_weather_payloads(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
    transport=None,
) -> DataFrame:
    """Obtain one response per planned request and land status, body and fetch time.

    By default responses are replayed from the landed ``weather_payloads`` table
    (no network); pass an :class:`~seriesflow.sources.transport.HttpTransport` to call
    the API. Requests run in date order per station and stop after a failure.
    """
    return fetch_responses(Tables(spark, tables_dir), as_of, settings, transport)


def fetch_responses(t: Tables, as_of: dt.datetime, settings: Settings = DEFAULT_SETTINGS, transport=None,
                    journal: str | None = None) -> DataFrame:
    """:func:`fetch_weather_payloads` over tables that are open already."""
    missing = S.missing_station_days(t.weather_stations, t.trend_log, t.date_dim, as_of, settings)
    plan = S.plan_requests(missing, t.weather_stations, settings)
    if settings.max_calls is not None:
        plan = S.cap_requests(plan, settings.max_calls)
    transport = transport or LandedTransport(t.weather_payloads)
    return transport.fetch(plan, journal)


def backfill_under_call_budget(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    max_calls: int = 1000,
    settings: Settings = DEFAULT_SETTINGS,
    store: TableStore | None = None,
) -> DataFrame:
    """Repeat capped collection passes over landed responses until a pass fills nothing.

    Each pass plans the first ``max_calls`` missing days (oldest first), uses each
    day's latest landed response, stops a station at its first failed response, and
    upserts the readings before the next pass plans. Returns, for every day missing
    before the first pass and filled afterwards, the pass after which it was filled.
    """
    store = store or workspace_store(spark, tables_dir, "backfill")
    payloads = store.read("weather_payloads")

    def missing_now() -> DataFrame:
        t = store.tables()
        return store.stage(
            S.missing_station_days(t.weather_stations, t.trend_log, t.date_dim, as_of, settings).select(
                "station_id", "anchor_point_id", "date_value"
            )
        )

    with store.run():
        current = missing_now()
        result = current.select("station_id", "date_value").limit(0).withColumn("pass_no", F.lit(0).cast("int"))
        write_time = None
        for pass_no in count(1):
            planned = S.cap_requests(
                current.withColumnRenamed("date_value", "request_date"), max_calls
            ).withColumnRenamed("request_date", "date_value").select("station_id", "anchor_point_id", "date_value")
            write_time = next_write_time(store, write_time)
            collect_weather(store, as_of, settings, payloads, write_time, missing=planned)
            after = missing_now()
            newly = current.select("station_id", "date_value").join(
                after.select("station_id", "date_value"), ["station_id", "date_value"], "left_anti"
            )
            newly = store.stage(newly.withColumn("pass_no", F.lit(pass_no).cast("int")))
            if newly.count() == 0:
                return store.keep(result)
            result = result.unionByName(newly)
            current = after


def refuse_cycles(store: TableStore, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Raise ``ValueError`` if degree-day points feed each other in a circle, which never settles.

    Links whose anchor nothing feeds are taken off until none is left, or only circles and
    what hangs on them.
    """
    t = store.tables()
    targets = D.degree_day_targets(t.degree_day_points, t.weather_stations, t.trend_points, t.point_meta, settings)
    links, left = store.stage(targets.select("anchor_point_id", "point_id").distinct()), None
    while left != (left := links.count()):
        fed = links.select(F.col("point_id").alias("anchor_point_id")).distinct()
        links = store.stage(links.join(fed, "anchor_point_id", "left_semi"))
    if left:
        some = sorted(r["point_id"] for r in links.select("point_id").distinct().limit(10).collect())
        raise ValueError(f"degree-day points are computed from each other, among them {some}")


def last_of_steps(written: DataFrame, key: list[str]) -> DataFrame:
    """The value that the last ``step`` gave each key. A step writes a key once.

    Only points that several steps have written are compared; the rows of all others stay in place.
    """
    steps = written.groupBy("point_id").agg(F.min("step").alias("_first"), F.max("step").alias("_last"))
    again = F.broadcast(steps.where("_first < _last").select("point_id"))
    rewritten = P.last_written(written.join(again, "point_id", "left_semi"), key, ["step"], ["numeric_value"])
    return written.join(again, "point_id", "left_anti").unionByName(rewritten)


def derived_refresh_to_fixpoint(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    store: TableStore | None = None,
) -> DataFrame:
    """Repeat degree-day refresh and alias sync until a pass writes nothing.

    Each pass writes with a time later than every stored reading, so rows written by
    a pass are fresh for the next one, and only changes propagate (for example a
    degree-day point that is itself an alias source). Returns every row written over
    the passes, the last value per key; ``point_id`` is NULL for alias points created
    during the passes. Points that depend on each other in a circle are an error.
    """
    store = store or workspace_store(spark, tables_dir, "fixpoint")
    columns = ["site_id", "point_id", "building_id", "class_id", "date_value", "time_value", "numeric_value"]
    with store.run():
        refuse_cycles(store, settings)
        store.store_markers()
        written = store.read("trend_log").limit(0).select(
            "site_id", "point_id", F.lit(None).cast("long").alias("building_id"), F.lit(None).cast("int").alias("class_id"),
            "date_value", "time_value", "numeric_value", F.lit(0).alias("step"),
        )
        written = store.stage(written)
        new_ids = written.select("point_id")
        write_time = None
        for pass_no in count(1):
            write_time = next_write_time(store, write_time)
            degree = refresh_degree_days_into(store, settings, write_time)
            points = store.read("trend_points").select("point_id", "building_id", "class_id").distinct()
            degree_rows = store.stage(degree.drop("class_id").join(points, "point_id").select(*columns))
            write_time = next_write_time(store, write_time)
            aliases, created = sync_aliases_into(store, settings, write_time)
            new_ids = new_ids.unionByName(created.select("point_id"))
            if degree.count() + aliases.count() == 0:
                break
            written = written.unionByName(degree_rows.withColumn("step", F.lit(2 * pass_no)))
            written = written.unionByName(aliases.select(*columns, F.lit(2 * pass_no + 1).alias("step")))
        last = last_of_steps(written, [c for c in columns if c != "numeric_value"])
        last = last.join(F.broadcast(new_ids.withColumn("_created", F.lit(True))), "point_id", "left")
        return store.keep(last.withColumn("point_id", F.when(F.col("_created").isNull(), F.col("point_id"))).select(*columns))
