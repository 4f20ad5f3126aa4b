import datetime as dt

from pyspark.sql import functions as F

from seriesflow.config import Settings
from seriesflow.operators import aliases as A
from tests.builders import frame

DAY = dt.date(2024, 1, 5)
T0 = dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc)


def _setup(spark, building_points, links=((7, 1),), stations=((1, "KSEA"),)):
    st = frame(spark, "weather_stations", [(s, 0.0, 0.0, code, None, True, None) for s, code in stations])
    buildings = frame(spark, "building_dim", [(7, 1007, "HQ")])
    bs = frame(spark, "building_stations", list(links))
    weather = [(1, 140, "KSEA-temp", 13, None, None, False), (2, 140, "KSEAX-temp", 13, None, None, False),
               (3, 140, "KSEA-dew", 182, None, None, True)]
    points = frame(spark, "trend_points", weather + list(building_points))
    return A.alias_sources(bs, buildings, st, points), points


def test_new_alias_point_named_after_building(spark):
    sources, points = _setup(spark, [])
    created = {(r.class_id, r.point_name, r.type_id, r.site_id) for r in A.new_alias_points(sources, points, 100).collect()}
    assert created == {(13, "HQ temp", 7, 1007), (182, "HQ dew", 7, 1007)}


def test_long_code_matches_nothing_but_short_code_matches_it(spark):
    sources, _ = _setup(spark, [], links=((7, 1), (7, 2)), stations=((1, "KSEA"), (2, "KSEAX")))
    got = sorted((r.station_id, r.source_point_id) for r in sources.collect())
    assert got == [(1, 1), (1, 2), (1, 3)]


def test_real_sensor_blocks_creation_and_copies(spark):
    sources, points = _setup(spark, [(50, 1007, "HQ temp", 13, 7, 1, False)])
    assert A.new_alias_points(sources, points, 100).where(F.col("class_id") == 13).count() == 0
    assert A.alias_targets(sources, points).count() == 0
    assert [r.blocking_point_ids for r in A.alias_blocked_classes(sources, points).collect()] == [[50]]


def test_hidden_alias_does_not_block(spark):
    sources, points = _setup(spark, [(50, 1007, "HQ temp", 13, 7, 7, True)])
    assert A.new_alias_points(sources, points, 100).where(F.col("class_id") == 13).count() == 1


def test_lowest_source_wins_a_collision(spark):
    sources, points = _setup(spark, [(60, 1007, "HQ temp", 13, 7, 7, False)])
    readings = frame(spark, "trend_log", [
        (140, 1, DAY, "01:00:00", "1.0", 1.0, T0), (140, 2, DAY, "01:00:00", "2.0", 2.0, T0),
        (140, 2, DAY, "02:00:00", "3.0", 3.0, T0),
    ])
    rows = A.alias_readings(A.alias_targets(sources, points), readings).collect()
    got = {(r.point_id, r.time_value): (r.numeric_value, r.source_point_id, r.site_id) for r in rows}
    assert got == {(60, "01:00:00"): (1.0, 1, 1007), (60, "02:00:00"): (3.0, 2, 1007)}
    report = A.alias_collision_report(sources).where(F.col("class_id") == 13).first()
    assert (report.n_sources, report.winner_point_id, report.source_point_ids) == (2, 1, [1, 2])


def test_codes_match_loosely_only_with_a_collation(spark):
    tables = [frame(spark, name, rows) for name, rows in {
        "building_stations": [(7, 1)], "building_dim": [(7, 1007, "HQ")],
        "weather_stations": [(1, 0.0, 0.0, "KSEA", None, True, None)],
        "trend_points": [(1, 140, "ksea-temp ", 13, None, None, False), (2, 140, "KSEA-dew", 182, None, None, False)]}.items()]
    loose = Settings(name_collation="UTF8_LCASE_RTRIM")
    assert [sorted(r.source_point_id for r in A.alias_sources(*tables, s).collect()) for s in (Settings(), loose)] == [[2], [1, 2]]


def test_clashes_are_settled_before_readings_are_copied_to_targets(spark):
    """Two targets copy the same two sources, a third only the one with the higher id."""
    day = dt.date(2024, 1, 1)
    loaded = dt.datetime(2024, 1, 2)
    readings = frame(spark, "trend_log", [
        (140, 1, day, "00:00:00", None, 1.0, loaded), (140, 2, day, "00:00:00", None, 2.0, loaded),
        (140, 2, day, "01:00:00", None, 2.5, loaded), (150, 1, day, "01:00:00", None, 9.0, loaded)])
    triples = spark.createDataFrame([(source, target, day) for source, target in [(1, 10), (2, 10), (1, 11), (2, 11), (2, 12)]],
                                    "source_point_id long, target_point_id long, date_value date")
    copies = A.copy_source_rows(triples, readings, ["target_point_id"])
    assert {(r.target_point_id, r.time_value, r.numeric_value, r.source_point_id) for r in copies.collect()} == {
        (10, "00:00:00", 1.0, 1), (10, "01:00:00", 2.5, 2), (11, "00:00:00", 1.0, 1), (11, "01:00:00", 2.5, 2),
        (12, "00:00:00", 2.0, 2), (12, "01:00:00", 2.5, 2)}
    plan = copies._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
