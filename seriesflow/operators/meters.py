"""Energy meters: use per day from ever-increasing counters, and its relation to the weather.

Successive readings are compared within one meter and day; across days only each day's first
and last reading meet. So no task holds the whole history of a meter that logs every few seconds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.config import DEFAULT_SETTINGS, Settings

DAY_SECONDS = 86400

# Values that differ by less than this share of the largest count as equal.
ROUNDING = 1e-9

# Shares of explained variance that differ by less than this count as equal.
SAME_SHARE = 1e-6


def energy_meters(points: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return points.where(F.col("class_id") == F.lit(settings.energy_class_id)).select("point_id", "site_id", "building_id")


def second_of_day(time_value: Column) -> Column:
    hours, minutes, seconds = (F.substring(time_value, start, 2).cast("long") for start in (1, 4, 7))
    return hours * 3600 + minutes * 60 + seconds


def counter_use(earlier: Column, later: Column) -> Column:
    """Use between two counter readings; a lower later one means a restart at 0."""
    return F.when(later < earlier, later).otherwise(later - earlier)


def daily_meter_use(points: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Energy used per meter and local date, with the seconds covered and the readings counted.

    The use between two readings is spread evenly over the time between them, so a gap of
    several days gives each of them its share and a meter's days add up to its total use.
    Clock times count as stored: each day has 86400 seconds.
    """
    meters = energy_meters(points, settings).select("point_id", "site_id")
    rows = readings.where(F.col("numeric_value").isNotNull()).join(meters, ["point_id", "site_id"]).select(
        "point_id", "date_value", second_of_day(F.col("time_value")).alias("second"), F.col("numeric_value").alias("value")
    )
    in_day = Window.partitionBy("point_id", "date_value").orderBy("second", "value")
    days = (
        rows.withColumn("step", counter_use(F.lag("value").over(in_day), F.col("value")))
        .groupBy("point_id", "date_value")
        .agg(
            F.min(F.struct("second", "value")).alias("first"),
            F.max(F.struct("second", "value")).alias("last"),
            F.coalesce(F.sum("step"), F.lit(0.0)).alias("used"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )
    within = days.select(
        "point_id", "date_value", "used", (F.col("last.second") - F.col("first.second")).alias("covered_seconds"), "n_readings"
    )
    by_day = Window.partitionBy("point_id").orderBy("date_value")
    gaps = days.select(
        "point_id", "date_value", "first",
        F.lag("date_value").over(by_day).alias("from_date"), F.lag("last").over(by_day).alias("from"),
    ).where(F.col("from_date").isNotNull())
    length = F.datediff("date_value", "from_date") * DAY_SECONDS + F.col("first.second") - F.col("from.second")
    share = (
        F.when(F.col("day") == F.col("from_date"), DAY_SECONDS - F.col("from.second"))
        .when(F.col("day") == F.col("date_value"), F.col("first.second"))
        .otherwise(F.lit(DAY_SECONDS))
    )
    between = (
        gaps.withColumn("rate", counter_use(F.col("from.value"), F.col("first.value")) / length)
        .withColumn("day", F.explode(F.sequence("from_date", "date_value")))
        .withColumn("covered_seconds", share)
        .select(
            "point_id", F.col("day").alias("date_value"), (F.col("rate") * F.col("covered_seconds")).alias("used"),
            "covered_seconds", F.lit(0).cast("long").alias("n_readings"),
        )
    )
    return (
        within.unionByName(between)
        .groupBy("point_id", "date_value")
        .agg(*[F.sum(c).alias(c) for c in ("used", "covered_seconds", "n_readings")])
        .where(F.col("covered_seconds") > 0)
    )


def building_degree_days(
    degree_days: DataFrame, points: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """(building_id, date_value, hdd, cdd, has_hdd, has_cdd), each kind from the building's
    lowest-id degree-day point that has any value."""
    kind = F.when(F.col("class_id") == F.lit(settings.cooling_class_id), F.lit("cdd")).otherwise(F.lit("hdd"))
    labelled = degree_days.where(F.col("numeric_value").isNotNull()).select("point_id", "date_value", "numeric_value").join(
        points.where(F.col("building_id").isNotNull()).select("point_id", "building_id", kind.alias("kind")), "point_id"
    )
    chosen = labelled.groupBy("building_id", "kind").agg(F.min("point_id").alias("point_id"))
    values = labelled.join(chosen, ["building_id", "kind", "point_id"], "left_semi").groupBy("building_id", "date_value").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("numeric_value"))).alias(k) for k in ("hdd", "cdd")]
    )
    has = chosen.groupBy("building_id").agg(*[F.max(F.col("kind") == k).alias(f"has_{k}") for k in ("hdd", "cdd")])
    return values.join(has, "building_id")


def _varies(column: str) -> Column:
    """Whether the values of a group differ by more than rounding."""
    low, high = F.min(column), F.max(column)
    return F.coalesce(high - low > ROUNDING * F.greatest(F.abs(low), F.abs(high)), F.lit(False))


def fitted_days(
    points: DataFrame, daily_use: DataFrame, degree_days: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Use and degree days (used, hdd, cdd) of each meter on the days that a fit may rest on.

    Only days covered from midnight to midnight that hold a reading count, and only those with a
    value of each kind that the building has.
    """
    meters = energy_meters(points, settings).select("point_id", "building_id")
    weather = building_degree_days(degree_days, points, settings)
    kinds = weather.select("building_id", "has_hdd", "has_cdd").distinct()
    return (
        full_days(daily_use).join(meters, "point_id")
        .join(kinds, "building_id", "left")
        .join(weather.select("building_id", "date_value", "hdd", "cdd"), ["building_id", "date_value"], "left")
        .where("(hdd is not null or not coalesce(has_hdd, false)) and (cdd is not null or not coalesce(has_cdd, false))")
    )


def full_days(daily_use: DataFrame) -> DataFrame:
    return daily_use.where((F.col("covered_seconds") == DAY_SECONDS) & (F.col("n_readings") > 0))


def least_squares(days: DataFrame, *more: Column) -> DataFrame:
    """Fit used = intercept + hdd_slope * hdd + cdd_slope * cdd per point_id, with n and r2.

    A kind without values, or with equal ones on all days, is left out. Where the days don't
    settle every coefficient, all are NULL. ``more`` are further aggregates of the same groups.

    The fit needs only variances and covariances per meter, which Spark aggregates partially.
    """
    moments = days.groupBy("point_id").agg(
        F.count("used").alias("n"),
        *[F.avg(c).alias(f"mean_{c}") for c in ("used", "hdd", "cdd")],
        *[_varies(c).alias(f"varies_{c}") for c in ("used", "hdd", "cdd")],
        F.var_pop("used").alias("uu"), F.var_pop("hdd").alias("hh"), F.var_pop("cdd").alias("cc"),
        F.covar_pop("used", "hdd").alias("uh"), F.covar_pop("used", "cdd").alias("uc"), F.covar_pop("hdd", "cdd").alias("hc"),
        *more,
    )
    both = F.col("varies_hdd") & F.col("varies_cdd")
    determinant = F.expr("hh * cc - hc * hc")
    settled = ~both | (determinant > ROUNDING * F.col("hh") * F.col("cc"))
    heating = F.when(both, F.expr("uh * cc - uc * hc") / F.nullif(determinant, F.lit(0.0))).when(
        F.col("varies_hdd"), F.try_divide("uh", "hh"))
    cooling = F.when(both, F.expr("uc * hh - uh * hc") / F.nullif(determinant, F.lit(0.0))).when(
        F.col("varies_cdd"), F.try_divide("uc", "cc"))
    fitted = moments.select(
        "*", F.when(settled, heating).alias("hdd_slope"), F.when(settled, cooling).alias("cdd_slope"), settled.alias("settled")
    )
    weather_part = "coalesce(hdd_slope * {0}, 0D) + coalesce(cdd_slope * {1}, 0D)"
    explained = F.try_divide(F.expr(weather_part.format("uh", "uc")), F.col("uu"))
    return fitted.withColumns({
        "intercept": F.when(F.col("settled"), F.col("mean_used") - F.expr(weather_part.format("mean_hdd", "mean_cdd"))),
        "r2": F.when(F.col("settled") & F.col("varies_used") & (F.col("varies_hdd") | F.col("varies_cdd")), explained),
    })


def energy_weather_regression(
    points: DataFrame, daily_use: DataFrame, degree_days: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Least squares of each meter's daily use on its building's heating and cooling degree days.

    See ``fitted_days`` for the days that count, and ``least_squares`` for what stays NULL.
    """
    meters = energy_meters(points, settings).select("point_id", "building_id")
    fit = least_squares(fitted_days(points, daily_use, degree_days, settings))
    return meters.join(fit, "point_id", "left").select(
        "point_id", "building_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_days"),
        "intercept", "hdd_slope", "cdd_slope", "r2",
    )


def energy_savings(
    points: DataFrame, daily_use: DataFrame, degree_days: DataFrame, change_date: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """What each meter used from ``change_date`` on, against what the same weather made it use before.

    The fit of use to degree days rests on the days before the change alone; a kind of degree day
    that it leaves out has no effect. Without later days, or where the earlier ones don't settle
    the fit, ``expected`` and ``saved`` are NULL. Both spans are summed in one pass over the days.
    """
    meters = energy_meters(points, settings).select("point_id", "building_id")
    before = F.col("date_value") < F.lit(change_date)
    days = fitted_days(points, daily_use, degree_days, settings).select(
        "point_id",
        *[F.when(before, F.col(c)).alias(c) for c in ("used", "hdd", "cdd")],
        *[F.when(~before, F.col(c)).alias(f"later_{c}") for c in ("used", "hdd", "cdd")],
    )
    fit = least_squares(
        days, F.count("later_used").alias("report_days"), *[F.sum(f"later_{c}").alias(f"later_{c}") for c in ("used", "hdd", "cdd")]
    )
    expected = F.expr(
        "if(report_days > 0, intercept * report_days + coalesce(hdd_slope * later_hdd, 0D) + coalesce(cdd_slope * later_cdd, 0D), null)"
    )
    return meters.join(fit.withColumn("expected", expected), "point_id", "left").select(
        "point_id", "building_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("baseline_days"),
        F.coalesce("report_days", F.lit(0)).cast("long").alias("report_days"),
        F.col("later_used").alias("used"), "expected", (F.col("expected") - F.col("later_used")).alias("saved"),
    )


def building_temperatures(
    building_stations: DataFrame, stations: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mean outdoor value per building and day, over the anchor readings of all its stations."""
    anchors = building_stations.join(stations.select("station_id", "anchor_point_id"), "station_id").select(
        "building_id", F.col("anchor_point_id").alias("point_id")
    ).distinct()
    # Each point's day is summed once, however many buildings it serves.
    sums = (
        readings.where((F.col("site_id") == F.lit(settings.weather_site_id)) & F.col("numeric_value").isNotNull())
        .join(anchors.select("point_id").distinct(), "point_id", "left_semi")
        .groupBy("point_id", "date_value").agg(F.sum("numeric_value").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    return sums.join(anchors, "point_id").groupBy("building_id", "date_value").agg(
        F.round(F.sum("total") / F.sum("n"), 6).alias("mean")
    )


def meter_balance_points(
    points: DataFrame, daily_use: DataFrame, temperatures: DataFrame,
    bases: tuple[int, int] = (40, 80), settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The heating and cooling base temperatures that best explain each meter's daily use.

    Tries all pairs of whole degrees within ``bases`` whose heating base is not above the cooling
    base; use may only rise with either kind of degree day. Among pairs that explain the same share
    of the variance, within a millionth, the lowest heating base wins, then the lowest cooling base.

    No day is both below the one base and above the other, so the covariance of the two kinds
    follows from their means. One aggregate per meter and base therefore serves all pairs.
    """
    meters = energy_meters(points, settings).select("point_id", "building_id")
    days = full_days(daily_use).join(meters, "point_id").join(temperatures, ["building_id", "date_value"])
    low, high = bases
    by_base = (
        days.withColumn("base", F.explode(F.sequence(F.lit(low), F.lit(high))))
        .withColumns({"h": F.greatest(F.col("base") - F.col("mean"), F.lit(0.0)), "c": F.greatest(F.col("mean") - F.col("base"), F.lit(0.0))})
        .groupBy("point_id", "base").agg(
            F.count(F.lit(1)).alias("n"), _varies("used").alias("varies"), F.var_pop("used").alias("uu"),
            *[F.avg(k).alias(f"mean_{k}") for k in "hc"], *[F.var_pop(k).alias(k * 2) for k in "hc"],
            *[F.covar_pop("used", k).alias(f"u{k}") for k in "hc"],
        )
    )
    sides = by_base.groupBy("point_id").agg(
        F.max("n").alias("n"), F.max("varies").alias("varies"), F.max("uu").alias("uu"),
        F.collect_list(F.struct(F.col("base").alias("heating_base"), "mean_h", "hh", "uh")).alias("heating"),
        F.collect_list(F.struct(F.col("base").alias("cooling_base"), "mean_c", "cc", "uc")).alias("cooling"),
    )
    pairs = (
        sides.where("varies").select("point_id", "uu", F.inline("heating"), "cooling")
        .select("point_id", "uu", "heating_base", "mean_h", "hh", "uh", F.inline("cooling"))
        .where("heating_base <= cooling_base")
        .withColumn("determinant", F.expr("hh * cc - pow(mean_h * mean_c, 2)"))
        .withColumns({"a": F.expr("uh * cc + uc * mean_h * mean_c"), "b": F.expr("uc * hh + uh * mean_h * mean_c")})
    )
    # Daily means have six decimals, so a smaller variance than this is rounding.
    heating, cooling = (f"if({k * 2} > 1e-20 and u{k} > 0, u{k} * u{k} / {k * 2}, 0D)" for k in "hc")
    both = f"if(determinant > {ROUNDING} * hh * cc and hh > 1e-20 and cc > 1e-20 and a >= 0 and b >= 0, (a * uh + b * uc) / determinant, 0D)"
    shares = pairs.select("point_id", "heating_base", "cooling_base", (F.expr(f"greatest({heating}, {cooling}, {both})") / F.col("uu")).alias("r2"))
    ranked = shares.withColumn("best", F.max("r2").over(Window.partitionBy("point_id")))
    chosen = ranked.where(f"best > {SAME_SHARE} and r2 >= best - {SAME_SHARE}").groupBy("point_id").agg(
        F.min(F.struct("heating_base", "cooling_base", "r2")).alias("pair")
    )
    return meters.join(sides.select("point_id", "n"), "point_id", "left").join(chosen, "point_id", "left").select(
        "point_id", "building_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_days"), "pair.heating_base", "pair.cooling_base", "pair.r2"
    )
