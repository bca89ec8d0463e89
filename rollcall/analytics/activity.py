"""Active group counts, cohort retention and growth accounting per driver.

Rows are first deduplicated by driver, group and day or week. This bounds each per-group window
partition by the number of periods, regardless of the group's traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_day, utc_week
from rollcall.functions.measures import total
from rollcall.operators.timeline import driver_calendar, last_day

_ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def _get_active_groups(daily: DataFrame, period: Column) -> DataFrame:
    return daily.filter("gid IS NOT NULL").select("d", "gid", period).distinct()


def rolling_groups(daily: DataFrame) -> DataFrame:
    """Count distinct active groups over rolling 1-, 7- and 28-day windows, per driver and day.

    Each active day emits +1 for its group, then -1 when the window expires or the group is next
    active, whichever is first. Running sums of these deltas avoid a distinct count per window.
    """
    next_active_day = F.lead("dt").over(Window.partitionBy("d", "gid").orderBy("dt"))
    activity_counts = (
        _get_active_groups(daily, utc_day("ts").alias("dt"))
        .withColumn(
            "pause",
            F.least(
                F.datediff(next_active_day, "dt"), F.lit(max(_ACTIVITY_WINDOW_DAYS))
            ),
        )
        .groupBy("d", "dt", "pause")
        .agg(F.count("*").alias("n"))
    )
    deltas = (
        activity_counts.withColumn(
            "span", F.explode(F.lit(list(_ACTIVITY_WINDOW_DAYS)))
        )
        .selectExpr(
            "d", "span", "stack(2, dt, n, dt + least(pause, span), -n) AS (dt, change)"
        )
        .groupBy("d", "dt")
        .agg(
            *(
                total("change", f"span = {days}").alias(f"change_{days}")
                for days in _ACTIVITY_WINDOW_DAYS
            )
        )
    )
    running_window = Window.partitionBy("d").orderBy("dt")
    active_count_cols = (
        F.sum(f"change_{days}").over(running_window).alias(f"active_{days}d")
        for days in _ACTIVITY_WINDOW_DAYS
    )
    return (
        driver_calendar(daily)
        .join(deltas, ["d", "dt"], "left")
        .fillna(0)
        .select("dt", "d", *active_count_cols)
        .withColumn("stickiness", F.try_divide("active_1d", "active_28d"))
    )


def cohort_retention(daily: DataFrame) -> DataFrame:
    """Compute weekly retention per driver, assigning groups to cohorts by first active week."""
    first_week = F.min("week").over(Window.partitionBy("d", "gid"))
    return (
        _get_active_groups(daily, utc_week("ts").alias("week"))
        .withColumn("cohort_week", first_week)
        .groupBy("d", "cohort_week", "week")
        .count()
        .groupBy("d", "cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "active"
            )
        )
        .withColumn("days_followed", F.datediff(last_day(daily), "cohort_week"))
        .selectExpr(
            "*", "explode(sequence(0, int(days_followed div 7))) AS week_offset"
        )
        .selectExpr(
            "d",
            "cohort_week",
            "week_offset",
            "active[cohort_week] AS cohort_size",
            "coalesce(active[cohort_week + 7 * week_offset], 0) AS active_groups",
        )
        .withColumn("retention", F.col("active_groups") / F.col("cohort_size"))
    )


def growth_accounting(daily: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned groups per driver and week."""
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy("d", "gid").orderBy("week_start")
    )
    weekly_counts = (
        _get_active_groups(daily, utc_week("ts").alias("week_start"))
        .withColumn("days_away", F.datediff("week_start", previous_active_week))
        .groupBy("week_start", "d")
        .agg(
            F.count("*").alias("active_groups"),
            F.count_if(F.col("days_away").isNull()).alias("new_groups"),
            F.count_if(F.col("days_away") == 7).alias("retained_groups"),
            F.count_if(F.col("days_away") > 7).alias("returned_groups"),
        )
    )
    calendar = driver_calendar(daily).select(
        F.trunc("dt", "week").alias("week_start"), "d"
    )
    previous_active_count = F.lag("active_groups", 1, 0).over(
        Window.partitionBy("d").orderBy("week_start")
    )
    return (
        calendar.distinct()
        .join(weekly_counts, ["week_start", "d"], "left")
        .fillna(0)
        .withColumn("lost_groups", previous_active_count - F.col("retained_groups"))
    )
