"""Runs give the same dates and times whatever the zone of the session or the process."""

import datetime as dt
import os
import time

import pytest

from seriesflow.functions.clock import as_of_literal, window_dates

AS_OF = dt.datetime(2026, 2, 1, 0, 0, 5)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_window_and_stamp_do_not_follow_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        first, last = window_dates(AS_OF, 6)
        row = spark.range(1).select(first.alias("a"), last.alias("b"), as_of_literal(AS_OF).cast("string").alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.a, row.b, row.c) == (dt.date(2025, 8, 2), dt.date(2026, 1, 30), "2026-02-01 00:00:05")
