import datetime as dt

from pyspark.sql import functions as F

from seriesflow.functions import  first_number, local_wall_clock, time_text
from seriesflow.operators.stations import gap_check_window


def test_first_number_reads_free_text(spark):
    texts = ["65", "65 F", "base 55.5F", "70 °F", " 65 ", "-2.5 C", "n/a", "TBD", "", None, "65.0", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(first_number(F.col("t"), r"-?[0-9]*[.]?[0-9]+")).collect()]
    assert got == [65.0, 65.0, 55.5, 70.0, 65.0, -2.5, None, None, None, None, 65.0, 0.5]


def test_local_time_ignores_session_zone(spark):
    rows = [(1704067200, "Asia/Kolkata"), (1710057600 + 7200, "America/Los_Angeles")]
    df = spark.createDataFrame(rows, "e long, z string")
    expr = local_wall_clock(F.col("e"), F.col("z"))
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append([(r[0], r[1]) for r in df.select(expr, time_text(expr)).collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    assert results[0][0] == (dt.datetime(2024, 1, 1, 5, 30), "05:30:00")
    # 10:00 UTC on the spring-forward day is 03:00 PDT; 02:00 never shows.
    assert results[0][1] == (dt.datetime(2024, 3, 10, 3, 0), "03:00:00")


def _calendar(spark):
    return spark.sql(
        "SELECT explode(sequence(DATE'2023-01-01', DATE'2024-12-31')) AS date_value"
    )


def test_window_keeps_time_of_day_of_lower_bound(spark):
    dates = gap_check_window(_calendar(spark), dt.datetime(2024, 1, 10, 0, 0, 5))
    got = dates.agg(F.count("*"), F.min("date_value"), F.max("date_value")).first()
    assert tuple(got) == (182, dt.date(2023, 7, 11), dt.date(2024, 1, 8))


def test_window_at_midnight_includes_boundary_date(spark):
    dates = gap_check_window(_calendar(spark), dt.datetime(2024, 1, 10, 0, 0, 0))
    got = dates.agg(F.count("*"), F.min("date_value")).first()
    assert tuple(got) == (183, dt.date(2023, 7, 10))


def test_window_only_has_calendar_dates(spark):
    calendar = _calendar(spark).where(F.col("date_value") != F.lit(dt.date(2023, 12, 25)))
    dates = gap_check_window(calendar, dt.datetime(2024, 1, 10, 0, 0, 5))
    assert dates.count() == 181
