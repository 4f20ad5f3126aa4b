"""Landed weather API responses: checks, choice of response, hourly entries and readings.

A response row keeps its hourly entries as an array while they are checked, localised
and de-duplicated, so those steps run row by row inside one task and need no shuffle.
Only choosing among responses (latest per day, first failure per station, last write
per reading key) groups rows, always through partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.config import DEFAULT_SETTINGS, EPOCH_FIELD, METRIC_NAMES, Settings
from seriesflow.functions.clock import local_wall_clock, time_text
from seriesflow.functions.text import decimal_text
from seriesflow.functions.zones import is_known_zone
from seriesflow.sources.payload_schema import ANY_JSON, DAYS, ENVELOPE, is_whole, read_body

RESPONSE_KEY = ["station_id", "request_date", "fetched_at"]

# Failure reasons in the order they are checked; the first that applies is reported.
FAILURE_REASONS = ("status", "not_json", "unknown_zone", "no_days", "no_hours")


def _no_nan(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def _once(frame: DataFrame, expression: Column, name: str) -> DataFrame:
    """Add ``expression`` as column ``name``, evaluated exactly once per row.

    Filters and projections that reference a derived column are normally rewritten
    to repeat its defining expression; for a JSON parse that means parsing a body
    again for every reference. Producing the value from a one-element ``explode``
    makes it a generator output, which later expressions can only read.
    """
    return frame.select("*", F.explode(F.array(expression)).alias(name))


def checked_payloads(payloads: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Payload rows with the parsed body and ``reason``, NULL when the response is usable.

    Usable: status 200, a body that is one JSON value, a known zone name in it, and a first
    day with at least one hourly entry. Adds ``timezone`` and ``hours`` (the first day's entries,
    each with its 0-based ``position``). Each body is parsed once.
    """
    spark = spark or payloads.sparkSession
    parsed = _once(payloads, read_body(F.col("body"), ENVELOPE), "_env")
    parsed = parsed.withColumn("_object", is_whole(F.col("_env")))
    parsed = _once(parsed, F.when(F.col("_object"), F.from_json(F.col("_env.body.days"), DAYS)), "_days")
    first_hours = F.get(F.col("_days"), 0).getField("hours")
    parsed = parsed.withColumn("timezone", F.when(F.col("_object"), F.col("_env.body.timezone")))
    known = is_known_zone(F.col("timezone"), spark)
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~F.col("_object") & ~is_whole(read_body(F.col("body"), ANY_JSON)), F.lit("not_json"))
        .when(~known, F.lit("unknown_zone"))
        .when(F.coalesce(F.size(F.col("_days")), F.lit(-1)) <= 0, F.lit("no_days"))
        .when(F.coalesce(F.size(first_hours), F.lit(-1)) <= 0, F.lit("no_hours"))
    )
    entries = F.transform(
        first_hours,
        lambda h, i: F.struct(
            i.cast("int").alias("position"),
            h.getField(EPOCH_FIELD).alias("datetime_epoch"),
            *[_no_nan(h.getField(m)).alias(m) for m in METRIC_NAMES],
        ),
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("hours", F.when(F.col("reason").isNull(), entries))
        .drop("_env", "_object", "_days")
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """Checked responses to set aside: failed ones, and usable ones with entries that have no time.

    ``hours_left_out`` counts such entries; the others of the response are used.
    """
    untimed = F.size(F.filter("hours", lambda h: h["datetime_epoch"].isNull()))
    return checked.withColumn("hours_left_out", F.when(F.col("reason").isNull(), untimed)).where(
        F.col("reason").isNotNull() | (F.col("hours_left_out") > 0)
    ).withColumn("reason", F.coalesce("reason", F.lit("untimed_hours")))


def classify_payload_failures(payloads: DataFrame) -> DataFrame:
    """Every distinct landed response the collector cannot use, with the first failing check."""
    return (
        checked_payloads(payloads.distinct())
        .where(F.col("reason").isNotNull())
        .select("station_id", "request_date", "fetched_at", "status", "reason")
    )


def usable_responses(payloads: DataFrame, localize: bool = True) -> DataFrame:
    """Distinct usable responses with their hourly entries (and local times) as an array."""
    checked = checked_payloads(payloads.distinct()).where(F.col("reason").isNull())
    return with_local_times(checked) if localize else checked


LOCAL_ENTRY = T.StructType(
    [T.StructField("position", T.IntegerType()), T.StructField("datetime_epoch", T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in METRIC_NAMES]
    + [T.StructField("local_ts", T.TimestampNTZType())]
)


def with_local_times(responses: DataFrame) -> DataFrame:
    zone = F.col("timezone")
    localized = F.transform(
        "_raw_hours",
        lambda h: h.withField("local_ts", local_wall_clock(h.getField("datetime_epoch"), zone)),
    )
    return _once(responses.withColumnRenamed("hours", "_raw_hours"), localized, "hours").drop("_raw_hours")


def parse_weather_payloads(payloads: DataFrame) -> DataFrame:
    """One row per usable response and hourly entry of its first day."""
    return usable_responses(payloads, localize=False).select(
        *RESPONSE_KEY, "timezone", F.explode("hours").alias("h")
    ).select(
        *RESPONSE_KEY,
        F.col("h.position").alias("position"),
        "timezone",
        F.col("h.datetime_epoch").alias("datetime_epoch"),
        *[F.col(f"h.{m}").alias(m) for m in METRIC_NAMES],
    )


def localize_payload_hours(payloads: DataFrame) -> DataFrame:
    """Local wall-clock time of each hourly entry, from its epoch second and the body's zone."""
    return usable_responses(payloads).select(*RESPONSE_KEY, F.explode("hours").alias("h")).select(
        *RESPONSE_KEY,
        F.col("h.position").alias("position"),
        F.col("h.datetime_epoch").alias("datetime_epoch"),
        F.col("h.local_ts").alias("local_ts"),
    )


def first_of_each_local_time(hours: Column) -> Column:
    """Entries of one response without later repeats of a local time (clocks going back).

    A left fold keeps an entry unless an entry already kept shows the same local time,
    so entries keep their order. Arrays hold about 24 entries, so the quadratic check
    is cheap and stays inside the row.
    """
    empty = F.array().cast(T.ArrayType(LOCAL_ENTRY))
    return F.aggregate(
        hours,
        empty,
        lambda kept, h: F.when(
            F.exists(kept, lambda e: e.getField("local_ts") == h.getField("local_ts")), kept
        ).otherwise(F.concat(kept, F.array(h))),
    )


def kept_responses(payloads_or_responses: DataFrame, already_usable: bool = False) -> DataFrame:
    """Usable responses whose ``hours`` hold only the first entry of each local time."""
    responses = payloads_or_responses if already_usable else usable_responses(payloads_or_responses)
    return responses.withColumn("hours", first_of_each_local_time(F.col("hours")))


def dedupe_repeated_local_hours(payloads: DataFrame) -> DataFrame:
    """Per response and local time, the entry with the lowest position."""
    return kept_responses(payloads).select(*RESPONSE_KEY, F.explode("hours").alias("h")).select(
        *RESPONSE_KEY,
        F.col("h.local_ts").alias("local_ts"),
        F.col("h.position").alias("position"),
        F.col("h.datetime_epoch").alias("datetime_epoch"),
    )


def last_entries(responses: DataFrame, order: list[str], per: str = "station_id") -> DataFrame:
    """Responses whose ``hours`` hold one entry each: per station and local time, that of the response greatest in ``order``.

    All metrics of an entry come from one response, so choosing before they are split takes a
    twelfth of the rows. Entries without a local time are left out.
    """
    entries = responses.select(*dict.fromkeys([per, *order]), F.explode("hours").alias("h")).where(F.col("h.local_ts").isNotNull())
    best = F.max(F.struct(*order, "h")).alias("_best")
    return entries.groupBy(per, F.col("h.local_ts").alias("_at")).agg(best).select(
        per, *[F.col(f"_best.{c}").alias(c) for c in order if c != per], F.array("_best.h").alias("hours")
    )


def one_series_each(series_ids: DataFrame) -> DataFrame:
    """Series with one point for each station and metric."""
    return series_ids.groupBy("station_id", "metric").agg(F.max("point_id").alias("point_id"))


def unpivot_entries(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Explode kept entries to one row per entry and metric; NULL values are kept."""
    metric_values = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"h.{m}").alias("value")) for m in METRIC_NAMES
    ])
    return (
        responses.select(*keep, F.explode("hours").alias("h"))
        .select(*keep, F.col("h.local_ts").alias("local_ts"), F.explode(metric_values).alias("mv"))
        .select(*keep, "local_ts", F.col("mv.metric").alias("metric"), F.col("mv.value").alias("value"))
    )


def unpivot_hourly_metrics(payloads: DataFrame) -> DataFrame:
    """Twelve narrow rows per kept hourly entry, one per metric."""
    return unpivot_entries(kept_responses(payloads), RESPONSE_KEY)


def station_series_ids(
    stations: DataFrame,
    points: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    new_points: DataFrame | None = None,
) -> DataFrame:
    """(station_id, metric, point_id) for every station: lowest weather-site point named
    ``<link>-<metric>``, else the id of a point created for that name (if given).

    The result has twelve rows per station, a small dimension for the reading joins.
    """
    from seriesflow.operators.catalog import metric_array, weather_points_by_name

    names = stations.select("station_id", "link", F.explode(metric_array(settings)).alias("m")).select(
        "station_id",
        F.col("m.metric").alias("metric"),
        F.concat(F.col("link"), F.lit("-"), F.col("m.metric")).alias("point_name"),
    )
    found = weather_points_by_name(points, settings).select("point_name", F.col("point_id").alias("_found"))
    ids = names.join(found, "point_name", "left")
    if new_points is not None:
        created = new_points.select("point_name", F.col("point_id").alias("_new"))
        ids = ids.join(created, "point_name", "left").withColumn("point_id", F.coalesce("_found", "_new"))
    else:
        ids = ids.withColumn("point_id", F.col("_found"))
    return ids.select("station_id", "metric", "point_id")


def format_readings(unpivoted: DataFrame, series_ids: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Shape unpivoted values as weather-site readings of the stations' points.

    Stations absent from ``series_ids`` are dropped; a series without a point keeps a
    NULL ``point_id``. Date and time come from the local timestamp itself; an entry that had
    none gives no readings.
    """
    return unpivoted.where(F.col("local_ts").isNotNull()).join(series_ids, ["station_id", "metric"]).select(
        *[c for c in unpivoted.columns if c not in ("local_ts", "value", "metric")],
        "metric",
        F.lit(settings.weather_site_id).cast("long").alias("site_id"),
        "point_id",
        F.col("local_ts").cast("date").alias("date_value"),
        time_text(F.col("local_ts")).alias("time_value"),
        decimal_text(F.col("value")).alias("raw_value"),
        F.col("value").alias("numeric_value"),
    )


def format_station_readings(
    payloads: DataFrame, stations: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivoted payload values as readings of each station's weather-site points."""
    rows = unpivot_hourly_metrics(payloads)
    return format_readings(rows, station_series_ids(stations, points, settings), settings).select(
        "station_id", "request_date", "fetched_at", "metric", "site_id", "point_id",
        "date_value", "time_value", "raw_value", "numeric_value",
    )


READING_KEY = ["station_id", "metric", "date_value", "time_value"]


def last_written(rows: DataFrame, key: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Per ``key``, the row that is greatest in ``order``; ``carry`` columns come with it.

    ``max`` over a struct that starts with the order columns is a partial aggregate, so
    a hot key is combined on the map side before the shuffle.
    """
    best = F.max(F.struct(*order, *carry)).alias("_best")
    return rows.groupBy(*key).agg(best).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in order + carry]
    )


def latest_reading_per_key(
    payloads: DataFrame, stations: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One reading per station, metric, local date and time: the latest response's value."""
    rows = format_station_readings(payloads, stations, points, settings)
    return last_written(
        rows, READING_KEY, ["request_date", "fetched_at"],
        ["site_id", "point_id", "raw_value", "numeric_value"],
    ).select(
        *READING_KEY, "request_date", "site_id", "point_id", "raw_value", "numeric_value"
    )


def latest_payload_per_day(payloads: DataFrame) -> DataFrame:
    """Per (station_id, request_date), the payload with the latest ``fetched_at``."""
    best = F.max(F.struct("fetched_at", "status", "body")).alias("_p")
    return payloads.groupBy("station_id", "request_date").agg(best).select(
        "station_id", "request_date",
        F.col("_p.fetched_at").alias("fetched_at"),
        F.col("_p.status").alias("status"),
        F.col("_p.body").alias("body"),
    )


def halt_station_after_failure(payloads: DataFrame) -> DataFrame:
    """Per station and day, whether that day's response failed and whether it may be used.

    A station keeps every day before its first failed one. The first failure per station
    is a partial aggregate joined back, so no station's days meet in one ordered window.
    """
    latest = checked_payloads(latest_payload_per_day(payloads)).select(
        "station_id", "request_date", "fetched_at", F.col("reason").isNotNull().alias("failed")
    )
    first_failure = (
        latest.where("failed").groupBy("station_id").agg(F.min("request_date").alias("_first_failed"))
    )
    return latest.join(first_failure, "station_id", "left").select(
        "station_id", "request_date", "fetched_at", "failed",
        (F.col("_first_failed").isNull() | (F.col("request_date") < F.col("_first_failed"))).alias("kept"),
    )


def gap_day_responses(missing: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each missing station day with its latest landed response, checked.

    Adds ``failed``, ``counted`` (the response was used or was the first failure) and
    ``used`` (usable and before the station's first failure). Gap days without any
    response are neither used nor failed.
    """
    days = missing.select("station_id", F.col("date_value").alias("request_date"))
    latest = latest_payload_per_day(payloads.join(days, ["station_id", "request_date"], "left_semi"))
    checked = checked_payloads(latest).withColumn("failed", F.col("reason").isNotNull())
    first_failure = checked.where("failed").groupBy("station_id").agg(
        F.min("request_date").alias("_first_failed")
    )
    before = F.col("_first_failed").isNull() | (F.col("request_date") < F.col("_first_failed"))
    return (
        checked.join(first_failure, "station_id", "left")
        .withColumn("counted", before | (F.col("request_date") == F.col("_first_failed")))
        .withColumn("used", before & ~F.col("failed"))
        .drop("_first_failed")
    )


def fetch_run_status(stations: DataFrame, missing: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per station with a gap day: responses used, failures among them, and ``ok``."""
    return response_status(missing, gap_day_responses(missing, payloads))


def response_status(missing: DataFrame, responses: DataFrame) -> DataFrame:
    """:func:`fetch_run_status` from responses that :func:`gap_day_responses` has checked."""
    counts = responses.where("counted").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("failed")).alias("failures")
    )
    with_gaps = missing.select("station_id").distinct()
    return with_gaps.join(counts, "station_id", "left").select(
        "station_id",
        F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        (F.coalesce("failures", F.lit(0)) == 0).alias("ok"),
    )


def ingest_rows(
    missing: DataFrame,
    payloads: DataFrame,
    stations: DataFrame,
    points: DataFrame,
    new_points: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Hourly weather-site readings from the used responses of the stations' gap days.

    On a clash of station, metric, local date and time the later request date wins.
    Series without an existing point take the id of the point created for them.
    """
    return response_readings(gap_day_responses(missing, payloads), stations, points, new_points, settings)


def response_readings(
    responses: DataFrame,
    stations: DataFrame,
    points: DataFrame,
    new_points: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """:func:`ingest_rows` from responses that :func:`gap_day_responses` has checked."""
    used = responses.where("used").select(*RESPONSE_KEY, "timezone", "hours")
    kept = last_entries(kept_responses(with_local_times(used), already_usable=True), ["request_date"])
    ids = one_series_each(station_series_ids(stations, points, settings, new_points))
    return format_readings(unpivot_entries(kept, ["station_id"]), ids, settings).select("station_id", "metric", "site_id", "point_id", "date_value", "time_value", "raw_value", "numeric_value")


def reprocess_rows(
    payloads: DataFrame, stations: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Station readings rebuilt from every day's latest usable response, without a window."""
    latest = usable_responses(latest_payload_per_day(payloads))
    kept = last_entries(kept_responses(latest, already_usable=True), ["request_date"])
    ids = one_series_each(station_series_ids(stations, points, settings)).where(F.col("point_id").isNotNull())
    return format_readings(unpivot_entries(kept, ["station_id"]), ids, settings).select("site_id", "point_id", "date_value", "time_value", "raw_value", "numeric_value")


def payload_hour_audit(payloads: DataFrame) -> DataFrame:
    """Per usable response: entries, distinct local hours, repeats and entries on other days.

    ``next_day`` counts the entries on any later day, ``other_day`` those on neither the day
    asked for nor the one after it.
    """
    responses = usable_responses(payloads)
    local_dates = F.transform("hours", lambda h: h.getField("local_ts").cast("date"))
    next_day = F.date_add(F.col("request_date"), 1)
    return responses.select(
        *RESPONSE_KEY,
        F.size("hours").alias("entries"),
        F.size(F.array_distinct(F.transform("hours", lambda h: h.getField("local_ts")))).alias("local_hours"),
        F.size(F.filter(local_dates, lambda d: d > F.col("request_date"))).alias("next_day"),
        F.size(
            F.filter(local_dates, lambda d: (d != F.col("request_date")) & (d != next_day))
        ).alias("other_day"),
    ).select(
        *RESPONSE_KEY,
        F.col("entries").cast("int"),
        F.col("local_hours").cast("int"),
        (F.col("entries") - F.col("local_hours")).cast("int").alias("repeated"),
        F.col("next_day").cast("int"),
        F.col("other_day").cast("int"),
    )


def unfetched_missing_days(missing: DataFrame, payloads: DataFrame) -> DataFrame:
    """Missing station days with no usable landed response, with what did land."""
    days = missing.select("station_id", "date_value")
    landed = payloads.join(
        days.withColumnRenamed("date_value", "request_date"), ["station_id", "request_date"], "left_semi"
    )
    stats = (
        checked_payloads(landed)
        .groupBy("station_id", "request_date")
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.max(F.struct("fetched_at", "status")).getField("status").alias("last_status"),
            F.max(F.col("reason").isNull()).alias("_usable"),
        )
        .withColumnRenamed("request_date", "date_value")
    )
    return (
        days.join(stats, ["station_id", "date_value"], "left")
        .where(~F.coalesce("_usable", F.lit(False)))
        .select(
            "station_id", "date_value",
            F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
            F.col("last_status").cast("int"),
        )
    )
