"""Date and time arithmetic that never depends on the session or machine time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_from_epoch(epoch_seconds: Column) -> Column:
    """Zone-less UTC wall-clock time of an epoch second."""
    return F.timestamp_add("SECOND", epoch_seconds, F.expr(_EPOCH))


def local_wall_clock(epoch_seconds: Column, zone: Column) -> Column:
    """Zone-less local time that ``epoch_seconds`` shows in ``zone``.

    Both steps work on TIMESTAMP_NTZ values, so daylight-saving and half-hour rules
    come from the zone alone and the session time zone plays no part. ``zone`` must
    be a known zone name (see :func:`seriesflow.functions.zones.is_known_zone`).
    """
    return F.convert_timezone(F.lit("UTC"), zone, utc_from_epoch(epoch_seconds))


def time_text(local_ts: Column) -> Column:
    """``HH:mm:ss`` of a zone-less timestamp, read from the value itself.

    ``date_format`` would route a TIMESTAMP_NTZ through the session zone, so the time
    is cut from the canonical string form instead.
    """
    return F.substring(local_ts.cast("string"), 12, 8)


def as_of_literal(as_of: datetime) -> Column:
    """The wall-clock time of ``as_of`` as it is written; an aware time is taken in UTC.

    It goes through text, since a Python datetime literal is read in the session's zone.
    """
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def window_dates(as_of: datetime, lookback_months: int) -> tuple[Column, Column]:
    """First and last date of the gap-check window as date columns.

    A date d is in the window when d, taken as midnight, is not before ``as_of`` minus
    the lookback, and d is before the day before ``as_of``'s date. The lower bound keeps
    the time of day, so the boundary date counts only when ``as_of`` is exactly midnight.
    """
    start_ts = as_of_literal(as_of) - F.make_ym_interval(F.lit(0), F.lit(lookback_months))
    start_date = start_ts.cast("date")
    first = F.when(start_date.cast("timestamp_ntz") >= start_ts, start_date).otherwise(
        F.date_add(start_date, 1)
    )
    last = F.date_sub(as_of_literal(as_of).cast("date"), 2)
    return first, last
