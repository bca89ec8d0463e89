"""Date range helpers for a daily table. The bounds are scalar subqueries that read only ``ts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import DAY_SECONDS, time_slot, utc_day


def first_day(daily: DataFrame) -> Column:
    """Return the UTC date of the table's earliest ``ts``."""
    return daily.agg(utc_day("min(ts)")).scalar()


def last_day(daily: DataFrame) -> Column:
    """Return the UTC date of the table's latest ``ts``."""
    return daily.agg(utc_day("max(ts)")).scalar()


def filter_recent_days(daily: DataFrame, n_days: int) -> DataFrame:
    """Return rows from the last ``n_days`` days, up to and including the table's latest date."""
    cutoff = F.timestamp_seconds(
        (time_slot("max(ts)", DAY_SECONDS) - n_days + 1) * DAY_SECONDS
    )
    return daily.filter(F.col("ts") >= daily.agg(cutoff).scalar())


def driver_calendar(daily: DataFrame) -> DataFrame:
    """Build a date spine with one row per driver ``d`` and date ``dt`` in the table's range."""
    bounds = daily.groupBy("d").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    # These unpartitioned windows process only one row per driver name.
    days = F.sequence(utc_day("min(first) OVER ()"), utc_day("max(last) OVER ()"))
    return bounds.withColumn("days", days).select("d", F.explode("days").alias("dt"))
