import datetime as dt

from pyspark.sql import functions as F

from seriesflow.operators import payloads as P
from tests.builders import FETCHED, body, frame, hourly, payload_rows

LA = "America/Los_Angeles"


def test_clocks_going_back_keep_first_entry(spark):
    payloads = payload_rows(spark, [(1, dt.date(2024, 11, 3), 200, body(LA, hourly(1730617200, 25)))])
    kept = P.dedupe_repeated_local_hours(payloads).collect()
    assert len(kept) == 24
    one_am = [r for r in kept if r.local_ts == dt.datetime(2024, 11, 3, 1, 0)]
    assert [r.datetime_epoch for r in one_am] == [1730620800]
    audit = P.payload_hour_audit(payloads).first()
    assert (audit.entries, audit.local_hours, audit.repeated) == (25, 24, 1)


def test_clocks_going_forward_skip_an_hour(spark):
    payloads = payload_rows(spark, [(1, dt.date(2024, 3, 10), 200, body(LA, hourly(1710057600, 23)))])
    kept = P.dedupe_repeated_local_hours(payloads).collect()
    assert len(kept) == 23
    assert not [r for r in kept if r.local_ts.hour == 2]


def test_spill_into_next_day(spark):
    payloads = payload_rows(spark, [(1, dt.date(2024, 1, 15), 200, body(LA, hourly(1705305600, 25)))])
    rows = P.unpivot_hourly_metrics(payloads)
    assert rows.count() == 300
    assert rows.where(F.col("local_ts").cast("date") == F.lit(dt.date(2024, 1, 16))).count() == 12
    audit = P.payload_hour_audit(payloads).first()
    assert (audit.next_day, audit.other_day) == (1, 0)


def test_failure_reasons_in_check_order(spark):
    good = body(LA, hourly(1705305600, 24))
    rows = [
        (1, dt.date(2024, 1, 1), 429, "Quota used up"),
        (1, dt.date(2024, 1, 2), 200, good[:100]),
        (1, dt.date(2024, 1, 3), 200, None),
        (1, dt.date(2024, 1, 4), 200, good.replace(LA, "Mars/Olympus_Mons")),
        (1, dt.date(2024, 1, 5), 200, good.replace(LA, "america/los_angeles")),
        (1, dt.date(2024, 1, 6), 200, '{"timezone": "UTC", "days": []}'),
        (1, dt.date(2024, 1, 7), 200, '{"timezone": "UTC", "days": [{"hours": []}]}'),
        (1, dt.date(2024, 1, 8), 200, good),
        (1, dt.date(2024, 1, 8), 200, good),
    ]
    got = {r.request_date.day: r.reason for r in P.classify_payload_failures(payload_rows(spark, rows)).collect()}
    assert got == {1: "status", 2: "not_json", 3: "not_json", 4: "unknown_zone", 5: "unknown_zone",
                   6: "no_days", 7: "no_hours"}
    assert P.parse_weather_payloads(payload_rows(spark, rows)).count() == 24


def test_missing_or_null_metric_is_null_not_nan(spark):
    rows = [
        (1, dt.date(2024, 1, 15), 200, body("UTC", hourly(1705305600, 2), drop="temp"), FETCHED),
        (2, dt.date(2024, 1, 15), 200, body("UTC", hourly(1705305600, 2), null="dew"), FETCHED),
    ]
    parsed = P.parse_weather_payloads(payload_rows(spark, rows))
    assert parsed.where(F.col("station_id") == 1).where(F.col("temp").isNull()).count() == 2
    assert parsed.where(F.col("station_id") == 2).where(F.col("dew").isNull()).count() == 2
    assert parsed.where(F.isnan("temp") | F.isnan("dew")).count() == 0


def test_station_halts_after_first_failure_only(spark):
    good = body("UTC", hourly(1705305600, 24))
    rows = [
        (1, dt.date(2024, 1, 1), 200, good),
        (1, dt.date(2024, 1, 2), 429, "Quota used up"),
        (1, dt.date(2024, 1, 3), 200, good),
        (2, dt.date(2024, 1, 2), 200, good),
    ]
    got = {(r.station_id, r.request_date.day): (r.failed, r.kept)
           for r in P.halt_station_after_failure(payload_rows(spark, rows)).collect()}
    assert got == {(1, 1): (False, True), (1, 2): (True, False), (1, 3): (False, False), (2, 2): (False, True)}


def test_run_status_counts_up_to_first_failure(spark):
    good = body("UTC", hourly(1705305600, 24))
    payloads = payload_rows(spark, [
        (1, dt.date(2024, 1, 1), 200, good),
        (1, dt.date(2024, 1, 2), 429, "Quota used up"),
        (1, dt.date(2024, 1, 3), 200, good),
        (2, dt.date(2024, 1, 2), 200, good),
    ])
    missing = spark.createDataFrame(
        [(1, 10, dt.date(2024, 1, d)) for d in (1, 2, 3, 4)] + [(2, 20, dt.date(2024, 1, 2)), (3, 30, dt.date(2024, 1, 2))],
        "station_id long, anchor_point_id long, date_value date",
    )
    stations = frame(spark, "weather_stations", [])
    got = {r.station_id: (r.calls, r.failures, r.ok) for r in P.fetch_run_status(stations, missing, payloads).collect()}
    assert got == {1: (2, 1, False), 2: (1, 0, True), 3: (0, 0, True)}


def test_later_request_wins_a_spilled_hour(spark):
    first = body("UTC", hourly(1705276800, 25), value=1.0)
    second = body("UTC", hourly(1705363200, 24), value=100.0)
    payloads = payload_rows(spark, [(1, dt.date(2024, 1, 15), 200, first), (1, dt.date(2024, 1, 16), 200, second)])
    stations = frame(spark, "weather_stations", [(1, 1.0, 2.0, "QABC", 3, True, None)])
    points = frame(spark, "trend_points", [(3, 140, "QABC-temp", 13, None, None, False)])
    latest = P.latest_reading_per_key(payloads, stations, points)
    midnight = latest.where((F.col("metric") == "temp") & (F.col("date_value") == F.lit(dt.date(2024, 1, 16)))
                            & (F.col("time_value") == "00:00:00")).collect()
    assert [(r.request_date, r.numeric_value, r.raw_value, r.point_id) for r in midnight] == [
        (dt.date(2024, 1, 16), 100.0, "100.0", 3)]


def test_a_body_must_be_one_json_value(spark):
    good = body("UTC", hourly(1704067200, 1))
    bodies = [good, f" {good}\n", f"{good} and words", good + good, good.replace('"', "'"), good[:-1], "", None, "[]", '"text"']
    rows = payload_rows(spark, [(i, dt.date(2024, 1, 1), 200, b) for i, b in enumerate(bodies)])
    got = {r.station_id: r.reason for r in P.classify_payload_failures(rows).collect()}
    assert got == {**dict.fromkeys(range(2, 8), "not_json"), 8: "unknown_zone", 9: "unknown_zone"}


def test_audit_counts_entries_of_all_later_days(spark):
    epochs = hourly(1704067200, 2) + hourly(1704067200 + 2 * 86400, 3)
    row = P.payload_hour_audit(payload_rows(spark, [(1, dt.date(2024, 1, 1), 200, body("UTC", epochs))])).first()
    assert (row.entries, row.local_hours, row.repeated, row.next_day, row.other_day) == (5, 5, 0, 3, 3)


def test_the_last_response_is_chosen_before_entries_are_split_into_metrics(spark):
    rows = P.reprocess_rows(*(frame(spark, name, []) for name in ("weather_payloads", "weather_stations", "trend_points")))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate")
