"""UTC calendar expressions.

Spark's built-in date functions interpret timestamps in the session time zone. These use epoch
arithmetic instead, so they return the same result in any session without changing its config.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
_EPOCH = date(1970, 1, 1)


def time_slot(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return F.expr(f"floor(unix_seconds({timestamp}) / {bucket_seconds})")


def utc_hour(timestamp: str) -> Column:
    """Truncate the timestamp to its UTC hour."""
    return F.timestamp_seconds(time_slot(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_day(timestamp: str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_slot(timestamp, DAY_SECONDS))


def utc_week(timestamp: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def day_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports any year from 1 to 9999."""
    return F.expr(f"DATE '{day.isoformat()}'")


def utc_midnight(day: date) -> Column:
    """Build a constant timestamp for midnight UTC at the start of ``day``."""
    return F.expr(f"timestamp_seconds({(day - _EPOCH).days * DAY_SECONDS})")
