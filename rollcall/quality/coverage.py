"""Completeness and reconciliation checks for the stored daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange
from rollcall.functions.dates import utc_day
from rollcall.operators.handshakes import flatten_handshakes, filter_reports_by_window


def missing_days(daily: DataFrame) -> DataFrame:
    """Return each gap between loaded days, with the arguments needed to backfill it."""
    daily_counts = daily.groupBy(utc_day("ts").alias("dt")).agg(
        F.count("*").alias("rows_before")
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("dt")
    return (
        daily_counts.select(
            F.date_add("dt", 1).alias("gap_start"),
            F.lead("dt").over(date_window).alias("gap_end"),
            "rows_before",
            F.lead("rows_before").over(date_window).alias("rows_after"),
        )
        .filter("gap_end > gap_start")
        .select(
            "gap_start",
            "gap_end",
            F.datediff("gap_end", "gap_start").alias("n_days"),
            F.date_format("gap_start", "yyyyMMdd").alias("start_date"),
            F.date_format("gap_end", "yyyyMMdd").alias("end_date"),
            "rows_before",
            "rows_after",
        )
    )


def reconcile(
    daily: DataFrame, reports: DataFrame, catalog: DriverCatalog, window: DayRange
) -> DataFrame:
    """Compare stored and raw connection counts per day, group and driver.

    Both sides are unioned and aggregated together, which takes one shuffle and matches null groups.
    """
    stored_counts = daily.filter(window.covers("ts")).select(
        utc_day("ts").alias("dt"), "gid", "d", F.col("c").alias("stored_c")
    )
    raw_counts = flatten_handshakes(
        filter_reports_by_window(reports, window), catalog, "count"
    ).selectExpr("dt", "gid", "d", "coalesce(count, 0) AS raw_c")
    status = """CASE
        WHEN raw_c IS NULL THEN 'only_stored'
        WHEN stored_c IS NULL THEN 'only_raw'
        WHEN raw_c = stored_c THEN 'equal'
        ELSE 'differs' END"""
    return (
        stored_counts.unionByName(raw_counts, allowMissingColumns=True)
        .groupBy("dt", "gid", "d")
        .agg(F.sum("stored_c").alias("stored_c"), F.sum("raw_c").alias("raw_c"))
        .withColumn("difference", F.expr("coalesce(raw_c, 0) - coalesce(stored_c, 0)"))
        .withColumn("status", F.expr(status))
    )
