"""Small hand-built inputs for the unit tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from seriesflow.config import METRIC_NAMES
from seriesflow.sources.tables import SCHEMAS


def body(zone: str, epochs: list[int], value: float = 1.5, drop: str | None = None, null: str | None = None) -> str:
    """A made-up API response body with one day whose hours start at the given epochs."""
    hours = []
    for i, epoch in enumerate(epochs):
        hour = {"datetimeEpoch": epoch}
        for metric in METRIC_NAMES:
            hour[metric] = value + i
        if drop:
            hour.pop(drop)
        if null:
            hour[null] = None
        hours.append(hour)
    day = {"datetime": "x", "datetimeEpoch": epochs[0] if epochs else 0, "hours": hours}
    return json.dumps({"queryCost": 1, "timezone": zone, "tzoffset": 0.0, "days": [day]})


def hourly(start: int, n: int) -> list[int]:
    return [start + 3600 * i for i in range(n)]


FETCHED = dt.datetime(2024, 2, 1, 0, 0, tzinfo=dt.timezone.utc)


def payload_rows(spark, rows):
    """rows: (station_id, request_date, status, body[, fetched_at])."""
    full = [r if len(r) == 5 else (*r, FETCHED) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["weather_payloads"])


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])
