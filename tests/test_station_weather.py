"""Audit of stored station readings against made-up landed responses."""

import datetime as dt

from seriesflow.operators import payloads as P
from seriesflow.operators.station_weather import estimate_missing_station_days, revised_station_readings
from tests.builders import body, frame, hourly, payload_rows

DAY = dt.date(2024, 1, 15)
T0 = dt.datetime(2024, 1, 17, tzinfo=dt.timezone.utc)


def test_missing_and_changed_readings_are_reported(spark):
    stations = frame(spark, "weather_stations", [(1, 0.0, 0.0, "QABC", 3, True, None)])
    points = frame(spark, "trend_points", [(3, 140, "QABC-temp", 13, None, None, False)])
    landed = payload_rows(spark, [(1, DAY, 200, body("UTC", hourly(1705276800, 4), 1.0))])
    stored = [("00:00:00", 1.0), ("01:00:00", 7.0), ("02:00:00", None), ("09:00:00", 5.0)]
    log = frame(spark, "trend_log", [(140, 3, DAY, time, None, value, T0) for time, value in stored])
    rows = revised_station_readings(P.reprocess_rows(landed, stations, points), log).collect()
    assert {(r.time_value, r.expected, r.stored, r.loaded_at is None, r.issue) for r in rows} == {
        ("01:00:00", 2.0, 7.0, False, "different"), ("02:00:00", 3.0, None, False, "different"),
        ("03:00:00", 4.0, None, True, "missing")}


def test_missing_day_is_estimated_from_the_nearest_station_that_has_it(spark):
    nan = float("nan")
    places = [  # id, latitude, longitude, enabled
        (1, 0.0, 0.0, True),  # has no weather at all
        (2, 0.0, 2.0, False), (3, 0.0, -2.0, True),  # equally near to 1
        (4, 0.0, 1.0, True),  # nearest to 1, but its readings have no temperature
        (5, nan, 0.0, True), (6, 0.0, 179.0, True), (7, 0.0, -179.0, False)]
    stations = frame(spark, "weather_stations", [(i, lat, lon, f"Q00{i}", None, on, None) for i, lat, lon, on in places])
    points = frame(spark, "trend_points", [
        row for i, *_ in places for row in ((10 * i, 140, f"Q00{i}-temp", 13, None, None, False), (10 * i + 1, 140, f"Q00{i}-dew", 14, None, None, False))])
    days = [DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)]
    log = frame(spark, "trend_log", [
        (140, 20, days[0], "05:00:00", None, 20.0, T0), (140, 21, days[0], "06:00:00", None, 2.0, T0),
        (140, 30, days[0], "05:00:00", None, 30.0, T0), (140, 30, days[1], "05:00:00", None, 31.0, T0),
        (140, 40, days[0], "05:00:00", None, None, T0), (140, 41, days[0], "05:00:00", None, 4.0, T0),
        (140, 50, days[0], "05:00:00", None, 50.0, T0), (140, 70, days[0], "05:00:00", None, 70.0, T0)])
    calendar = frame(spark, "date_dim", [(d, d.year, d.month, d.day, 1, False) for d in days])
    rows = estimate_missing_station_days(stations, points, log, calendar, dt.datetime(2024, 1, 19, 0, 0, 5)).collect()
    degree = 6371 * 3.141592653589793 / 180
    assert {(r.station_id, r.date_value, r.time_value, r.donor_station_id, round(r.distance_km / degree, 6), r.temp, r.dew) for r in rows} == {
        (1, days[0], "05:00:00", 2, 2.0, 20.0, None), (1, days[0], "06:00:00", 2, 2.0, None, 2.0),
        (4, days[0], "05:00:00", 2, 1.0, 20.0, None), (4, days[0], "06:00:00", 2, 1.0, None, 2.0),
        (6, days[0], "05:00:00", 7, 2.0, 70.0, None),
        (1, days[1], "05:00:00", 3, 2.0, 31.0, None), (4, days[1], "05:00:00", 3, 3.0, 31.0, None),
        (6, days[1], "05:00:00", 3, 179.0, 31.0, None)}


def test_expected_readings_are_compared_without_sorting_them_first(spark):
    readings = frame(spark, "trend_log", [])
    plan = revised_station_readings(readings, readings)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
