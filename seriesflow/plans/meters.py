"""Jobs on energy meters: daily use, how far the weather drives it, and what a change has saved."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesflow.config import DEFAULT_SETTINGS, Settings
from seriesflow.operators import meters as M
from seriesflow.plans.degree_days import full_rebuild
from seriesflow.sources.tables import Tables


def daily_meter_use(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Energy used per meter and day, across counter restarts and gaps."""
    t = Tables(spark, tables_dir)
    return M.daily_meter_use(t.trend_points, t.trend_log, settings)


def energy_weather_regression(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each meter's daily use fitted to its building's heating and cooling degree days."""
    t = Tables(spark, tables_dir)
    use = M.daily_meter_use(t.trend_points, t.trend_log, settings)
    return M.energy_weather_regression(t.trend_points, use, full_rebuild(t, settings), settings)


def energy_savings_since_change(
    spark: SparkSession, tables_dir: str, change_date: date = date(2025, 11, 1), settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Energy each meter saved since its building changed on ``change_date``, at equal weather."""
    t = Tables(spark, tables_dir)
    use = M.daily_meter_use(t.trend_points, t.trend_log, settings)
    return M.energy_savings(t.trend_points, use, full_rebuild(t, settings), change_date, settings)


def meter_balance_points(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Heating and cooling base temperatures that best explain each meter's daily use."""
    t = Tables(spark, tables_dir)
    use = M.daily_meter_use(t.trend_points, t.trend_log, settings)
    temperatures = M.building_temperatures(t.building_stations, t.weather_stations, t.trend_log, settings)
    return M.meter_balance_points(t.trend_points, use, temperatures, settings=settings)
