"""Energy meters on small made-up readings."""

import datetime as dt

import numpy as np
import pytest

from seriesflow.operators import meters as M
from tests.builders import frame

D = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(8)]
T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def _use(spark, rows):
    points = frame(spark, "trend_points", [(1, 5, "kWh", 1002, 7, 1, False)])
    log = frame(spark, "trend_log", [(site, 1, day, time, None, value, T0) for site, day, time, value in rows])
    return {r.date_value: (r.used, r.covered_seconds, r.n_readings) for r in M.daily_meter_use(points, log).collect()}


def test_gap_is_spread_over_its_days_and_restart_counts_from_zero(spark):
    got = _use(spark, [
        (5, D[0], "12:00:00", 100.0), (5, D[0], "18:00:00", 106.0),
        (5, D[2], "06:00:00", 142.0),  # 36 hours, 36 units
        (5, D[2], "12:00:00", 3.0),  # restarted
        (5, D[2], "13:00:00", None), (6, D[2], "14:00:00", 999.0),  # no value; another site
        (5, D[3], "00:00:00", 15.0),
    ])
    assert got == {D[0]: (12.0, 43200, 2), D[1]: (24.0, 86400, 0), D[2]: (6.0 + 3.0 + 12.0, 86400, 2)}


def test_single_reading_gives_no_row(spark):
    assert _use(spark, [(5, D[0], "12:00:00", 1.0)]) == {}


def _fit(spark, used, hdd, cdd):
    """Meter 1 in building 7, whose points 20 and 21 hold heating and cooling degree days."""
    points = frame(spark, "trend_points", [
        (1, 5, "kWh", 1002, 7, 1, False), (20, 5, "h", 621, 7, 5, False), (21, 5, "c", 622, 7, 5, False),
        (22, 5, "h2", 621, 7, 5, False)])
    use = spark.createDataFrame(
        [(1, d, float(u), 86400, 3) for d, u in zip(D, used)] + [(1, dt.date(2025, 1, 1), 1e6, 86399, 3)],
        "point_id long, date_value date, used double, covered_seconds long, n_readings long")
    days = [(p, d, v) for p, values in ((20, hdd), (21, cdd), (22, [9.0] * 8)) for d, v in zip(D, values)]
    degree_days = spark.createDataFrame(days, "point_id long, date_value date, numeric_value double")
    return M.energy_weather_regression(points, use, degree_days).first()


def test_fit_equals_least_squares(spark):
    used, hdd, cdd = [30, 41, 55, 62, 20, 25, 33, 39], [5.0, 9.0, 14.0, 17.0, 0.0, 0.0, 0.0, 2.0], [0.0, 0.0, 1.0, 0.0, 3.0, 5.0, 8.0, None]
    row = _fit(spark, used, hdd, cdd)
    x = np.column_stack([np.ones(7), hdd[:7], cdd[:7]])
    y = np.array(used[:7], float)
    beta, residual, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert row.n_days == 7
    assert (row.intercept, row.hdd_slope, row.cdd_slope) == pytest.approx(tuple(beta))
    assert row.r2 == pytest.approx(1 - residual[0] / ((y - y.mean()) ** 2).sum())


def test_fit_leaves_out_what_the_days_do_not_settle(spark):
    constant = _fit(spark, [1, 2, 3], [2.0, 4.0, 6.0], [0.0, 0.0, 0.0])
    assert (constant.intercept, constant.hdd_slope, constant.cdd_slope, constant.r2) == pytest.approx((0.0, 0.5, None, 1.0))
    same = _fit(spark, [1, 2, 5], [1.0, 2.0, 3.0], [2.0, 4.0, 6.0])
    assert tuple(same)[2:] == (3, None, None, None, None)
    flat = _fit(spark, [4, 4, 4], [1.0, 2.0, 3.0], [None] * 3)
    assert (flat.intercept, flat.hdd_slope, flat.cdd_slope, flat.r2) == (4.0, 0.0, None, None)
    # The next heating point steps in for one without values, and its values never change.
    second = _fit(spark, [4, 8], [None] * 2, [None] * 2)
    assert tuple(second)[2:] == (2, 6.0, None, None, None)


def _savings(spark, used, hdd, cdd, change):
    points = frame(spark, "trend_points", [
        (1, 5, "kWh", 1002, 7, 1, False), (20, 5, "h", 621, 7, 5, False), (21, 5, "c", 622, 7, 5, False)])
    use = spark.createDataFrame([(1, d, float(u), 86400, 3) for d, u in zip(D, used)],
                                "point_id long, date_value date, used double, covered_seconds long, n_readings long")
    days = [(p, d, v) for p, values in ((20, hdd), (21, cdd)) for d, v in zip(D, values)]
    degree_days = spark.createDataFrame(days, "point_id long, date_value date, numeric_value double")
    return tuple(M.energy_savings(points, use, degree_days, change).first())[2:]


def test_savings_compare_later_use_with_the_earlier_fit(spark):
    hdd, cdd = [1.0, 4.0, 2.0, 0.0, 0.0, 3.0, 0.0], [0.0, 0.0, 0.0, 5.0, 2.0, 0.0, 4.0]
    used = [10 + 3 * h + 2 * c for h, c in zip(hdd, cdd)]
    used[5:] = [15.0, 20.0]  # the earlier fit gives 19 and 18
    assert _savings(spark, used, hdd, cdd, D[5]) == pytest.approx((5, 2, 35.0, 37.0, 2.0))
    assert _savings(spark, used, hdd, cdd, D[7]) == (7, 0, None, None, None)
    assert _savings(spark, used, hdd, cdd, D[0]) == (0, 7, sum(used), None, None)
    # Two earlier days don't settle two slopes.
    assert _savings(spark, used, [1.0, 2.0, 3.0], [3.0, 5.0, 1.0], D[2]) == (2, 1, used[2], None, None)
    # Cooling never varied before the change, so it counts as without effect.
    assert _savings(spark, [11, 12, 13, 99], [1.0, 2.0, 3.0, 4.0], [0.0, 0.0, 0.0, 9.0], D[3]) == pytest.approx((3, 1, 99.0, 14.0, -85.0))


def _balance_by_trying(used, mean, low, high):
    """All pairs, each with all subsets of the two kinds, whose slopes may not be negative."""
    shares = {}
    for heating in range(low, high + 1):
        for cooling in range(heating, high + 1):
            kinds = [np.maximum(heating - mean, 0), np.maximum(mean - cooling, 0)]
            best = 0.0
            for chosen in ([0], [1], [0, 1]):
                x = np.column_stack([np.ones(len(mean))] + [kinds[k] for k in chosen])
                beta = np.linalg.lstsq(x, used, rcond=None)[0]
                if (beta[1:] >= -1e-9).all():
                    best = max(best, 1 - ((used - x @ beta) ** 2).sum() / ((used - used.mean()) ** 2).sum())
            shares[heating, cooling] = best
    top = max(shares.values())
    return (None, None, None) if top <= 1e-6 else next((*pair, share) for pair, share in sorted(shares.items()) if share >= top - 1e-6)


def test_balance_points_equal_trying_all_pairs(spark):
    random = np.random.default_rng(3)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    mean = random.uniform(35, 85, 60).round(6)
    cases = {
        1: 20 + 2 * np.maximum(55 - mean, 0) + 3 * np.maximum(mean - 68, 0) + random.normal(0, 1, 60),
        2: 20 + 2 * np.maximum(61 - mean, 0), 3: random.uniform(0, 9, 60), 4: np.full(60, 7.0),
        5: 50 - np.abs(mean - 60),  # less on cold and on hot days
    }
    points = frame(spark, "trend_points", [(i, 5, "kWh", 1002, 7, 1, False) for i in cases] + [(9, 5, "kWh", 1002, None, 1, False)])
    use = spark.createDataFrame([(i, d, float(u), 86400, 3) for i, values in cases.items() for d, u in zip(days, values)],
                                "point_id long, date_value date, used double, covered_seconds long, n_readings long")
    temperatures = spark.createDataFrame([(7, d, float(m)) for d, m in zip(days, mean)], "building_id long, date_value date, mean double")
    got = {r.point_id: tuple(r)[2:] for r in M.meter_balance_points(points, use, temperatures).collect()}
    assert got.pop(9) == (0, None, None, None)
    assert got.pop(4) == (60, None, None, None)
    assert got[2][1] == 61
    for i in got:
        assert got[i] == pytest.approx((60, *_balance_by_trying(cases[i], mean, 40, 80)))


def test_building_temperature_pools_its_distinct_anchors(spark):
    links = frame(spark, "building_stations", [(7, 1), (7, 2), (7, 3), (8, 3)])
    stations = frame(spark, "weather_stations", [(1, 0.0, 0.0, "QA", 3, True, None), (2, 0.0, 0.0, "QB", 3, False, None),
                                                 (3, 0.0, 0.0, "QC", 4, None, None)])
    log = frame(spark, "trend_log", [(site, p, D[0], time, None, v, T0) for site, p, time, v in [
        (140, 3, "01:00:00", 1.0), (140, 3, "02:00:00", 2.0), (140, 4, "01:00:00", 7.0), (140, 4, "02:00:00", None), (5, 4, "03:00:00", 90.0)]])
    got = {r.building_id: r["mean"] for r in M.building_temperatures(links, stations, log).collect()}
    assert got == {7: 3.333333, 8: 7.0}
