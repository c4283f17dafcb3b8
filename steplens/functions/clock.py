"""Arithmetic on epoch milliseconds. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def period_start(ms: Column | str, period_ms: int) -> Column:
    """Round ``ms`` down to a multiple of ``period_ms``."""
    return _to_column(ms) - F.pmod(ms, F.lit(period_ms))


def whole_periods(ms: Column | str, period_ms: int) -> Column:
    """Floor-divide ``ms`` by ``period_ms`` using integer arithmetic."""
    return F.call_function("div", _to_column(ms), F.lit(period_ms)) - (
        _to_column(ms) % period_ms < 0
    ).cast("int")


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if the date is out of range."""
    return F.date_from_unix_date(whole_periods(ms, DAY_MS).try_cast("int"))


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def date_sequence(date: Column | str, days: int) -> Column:
    """Return an array of ``days`` consecutive dates starting at ``date``.

    These are the end dates of the trailing windows that contain ``date``.
    """
    return F.array(*(F.date_add(date, offset) for offset in range(days)))


def format_utc(ms: Column | str) -> Column:
    """Format epoch milliseconds as a UTC timestamp floored to seconds, e.g. ``2025-03-03 17:05:09``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", whole_periods(ms, SECOND_MS), epoch).cast("string")


def ms_to_minutes(ms: Column | str) -> Column:
    """Convert a duration in milliseconds to fractional minutes."""
    return _to_column(ms) / MINUTE_MS


def arrived_late(tolerance_ms: int = HOUR_MS) -> Column:
    """Check whether an event was received more than ``tolerance_ms`` after its event time."""
    return F.unix_millis("received_at") - tolerance_ms > F.col("ts_ms")
