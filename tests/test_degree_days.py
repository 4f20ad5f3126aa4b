import datetime as dt

from seriesflow.operators import degree_days as D
from tests.builders import frame

DAY = dt.date(2024, 1, 5)
T0 = dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc)


def _reading(site, point, time, value, loaded=T0, day=DAY):
    return (site, point, day, time, None if value is None else str(value), value, loaded)


def _tables(spark, readings, meta, links=((500, 1),), classes=((500, 622),)):
    stations = frame(spark, "weather_stations", [(1, 0.0, 0.0, "QAAA", 3, True, None), (2, 0.0, 0.0, "QBBB", 4, True, None)])
    points = frame(spark, "trend_points", [(p, 1000, f"p{p}", c, None, 5, False) for p, c in classes])
    link_rows = frame(spark, "degree_day_points", list(links))
    point_meta = frame(spark, "point_meta", list(meta))
    return link_rows, stations, points, point_meta, frame(spark, "trend_log", list(readings))


def _values(spark, readings, meta, **kw):
    rows = D.refresh_rows(*_tables(spark, readings, meta, **kw))
    return {(r.point_id, r.date_value): r.numeric_value for r in rows.collect()}


def test_warm_day_cooling_and_heating(spark):
    readings = [_reading(140, 3, f"0{h}:00:00", v) for h, v in ((1, 60.0), (2, 70.0), (3, 80.0))]
    meta = [(500, 624, "65 F"), (501, 624, "65 F")]
    got = _values(spark, readings, meta, links=((500, 1), (501, 1)), classes=((500, 622), (501, 621)))
    assert got == {(500, DAY): 5.0, (501, DAY): 0.0}


def test_cold_day_ignores_null_reading(spark):
    readings = [_reading(140, 3, "01:00:00", 40.0), _reading(140, 3, "02:00:00", 50.0), _reading(140, 3, "03:00:00", None)]
    got = _values(spark, readings, [(500, 624, "65")], classes=((500, 621),))
    assert got == {(500, DAY): 20.0}


def test_missing_base_gives_null_row(spark):
    readings = [_reading(140, 3, "01:00:00", 40.0)]
    assert _values(spark, readings, [(500, 624, "n/a")]) == {(500, DAY): None}
    assert _values(spark, readings, []) == {(500, DAY): None}


def test_staleness_by_marker(spark):
    source = dt.datetime(2024, 1, 6, 5, tzinfo=dt.timezone.utc)
    cases = {"absent": None, "older": dt.datetime(2024, 1, 6, 4, tzinfo=dt.timezone.utc),
             "equal": source, "newer": dt.datetime(2024, 1, 6, 6, tzinfo=dt.timezone.utc)}
    got = {}
    for name, marker in cases.items():
        readings = [_reading(140, 3, "01:00:00", 60.0, loaded=source)]
        if marker is not None:
            readings.append(_reading(1000, 500, "00:00:00", 1.0, loaded=marker))
        got[name] = bool(_values(spark, readings, [(500, 624, "50")]))
    assert got == {"absent": True, "older": True, "equal": False, "newer": False}


def test_anchor_rows_in_other_site_give_null_mean(spark):
    readings = [_reading(141, 3, "01:00:00", 60.0)]
    assert _values(spark, readings, [(500, 624, "50")]) == {(500, DAY): None}
