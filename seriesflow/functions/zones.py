"""Checks on time-zone names before they reach a conversion that would throw."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession


@lru_cache(maxsize=4)
def _zone_names_from_jvm(spark: SparkSession) -> tuple[str, ...]:
    jvm = spark.sparkContext._jvm
    return tuple(sorted(str(z) for z in jvm.java.time.ZoneId.getAvailableZoneIds()))


def known_zone_names(spark: SparkSession) -> tuple[str, ...]:
    """Region zone ids known to the time-zone database Spark converts with.

    The list comes from the JVM (about 600 names), so it is exactly the set that
    ``convert_timezone`` accepts as region ids. Without a JVM gateway the Python tz
    database is used instead.
    """
    try:
        return _zone_names_from_jvm(spark)
    except Exception:
        from zoneinfo import available_timezones

        return tuple(sorted(available_timezones()))


def is_known_zone(zone: Column, spark: SparkSession) -> Column:
    """True when ``zone`` is a known region id, compared exactly (case matters).

    The membership test compiles to a hash-set lookup over a bounded list; no join.
    """
    return zone.isNotNull() & zone.isin(list(known_zone_names(spark)))
