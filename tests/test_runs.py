"""The writing runs on small made-up tables, with a stub in place of the weather API."""

import datetime as dt
import json
import os

import pytest

from seriesflow.plans import runs
from tests.builders import body

D1, D2 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)
AS_OF = dt.datetime(2024, 1, 18, 0, 0, 5)


def _without_time(text, *places):
    """A made-up body whose entries at the given places have no time."""
    answer = json.loads(text)
    for place in places:
        del answer["days"][0]["hours"][place]["datetimeEpoch"]
    return json.dumps(answer)


def test_only_points_that_several_steps_wrote_are_compared(spark):
    rows = [(1, "00:00:00", 5.0, 2), (1, "00:00:00", 3.0, 4), (1, "01:00:00", 7.0, 2), (2, "00:00:00", None, 3)]
    written = spark.createDataFrame(rows, "point_id long, time_value string, numeric_value double, step int")
    last = runs.last_of_steps(written, ["point_id", "time_value"])
    assert {tuple(r) for r in last.select("point_id", "time_value", "numeric_value").collect()} == {
        (1, "00:00:00", 3.0), (1, "01:00:00", 7.0), (2, "00:00:00", None)}
    assert last._jdf.queryExecution().optimizedPlan().toString().lstrip().startswith("Union")
