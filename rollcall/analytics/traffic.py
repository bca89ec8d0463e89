"""Connection traffic analytics by driver, group, operating system and day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange, utc_today
from rollcall.functions.dates import utc_day, utc_month
from rollcall.operators.handshakes import flatten_handshakes, filter_reports_by_window
from rollcall.operators.shares import group_shares, usage_by_group
from rollcall.operators.timeline import first_day


def build_daily_usage_series(
    daily: DataFrame,
    reports: DataFrame,
    catalog: DriverCatalog,
    today: date | None = None,
) -> DataFrame:
    """Count connections and groups per day and driver, using raw reports for unloaded days."""
    today = today or utc_today()
    first_unloaded_day = daily.agg(F.date_add(utc_day("max(ts)"), 1)).first()[0]
    unloaded_reports = filter_reports_by_window(
        reports, DayRange(first_unloaded_day, today + timedelta(1))
    )
    raw_usage = flatten_handshakes(unloaded_reports, catalog, "count").withColumns(
        {
            "c": F.col("count"),
            "source": F.when(F.col("dt") == today, "unfinished").otherwise("raw"),
        }
    )
    stored_usage = daily.withColumns({"dt": utc_day("ts"), "source": F.lit("stored")})
    keys = ("dt", "d", "source")
    measures = ("gid", "ts", "c")
    combined = stored_usage.select(*keys, *measures).unionByName(
        raw_usage.select(*keys, *measures)
    )
    return (
        usage_by_group(combined, *keys)
        .groupBy(*keys)
        .agg(
            F.sum("connections").alias("connections"), F.count("gid").alias("n_groups")
        )
    )


def monthly_driver_shares(daily: DataFrame) -> DataFrame:
    """Compute each driver's monthly connection and group shares, rank and group count change."""
    usage = usage_by_group(daily, utc_month("ts").alias("month_start"), "d")
    month_window = Window.partitionBy("month_start")
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("d").orderBy(month_index).rangeBetween(-1, -1)
    )
    group_change = F.col("n_groups") - F.coalesce(
        F.max("n_groups").over(prev_month_window), F.lit(0)
    )
    return group_shares(usage, ["month_start"], ["d"]).select(
        "month_start",
        "d",
        "connections",
        "n_groups",
        F.try_divide("connections", F.sum("connections").over(month_window)).alias(
            "connection_share"
        ),
        "group_share",
        F.rank().over(month_window.orderBy(F.desc("n_groups"))).alias("group_rank"),
        F.when(F.col("month_start") > first_day(daily), group_change).alias(
            "group_change"
        ),
    )


def top_groups(daily: DataFrame, places: int = 10) -> DataFrame:
    """Return the top groups by connections per month and driver, with their share of its traffic.

    Spark applies the rank limit within each task, so only the top rows are shuffled by driver.
    """
    usage = daily.withColumns({"month_start": utc_month("ts"), "dt": utc_day("ts")})
    totals = usage.groupBy("month_start", "d").agg(F.sum("c").alias("total"))
    rank_window = Window.partitionBy("month_start", "d").orderBy(
        F.desc("connections"), "gid"
    )
    top_ranked = (
        usage.filter("gid IS NOT NULL")
        .groupBy("month_start", "d", "gid")
        .agg(
            F.sum("c").alias("connections"),
            F.expr("bit_count(bit_or(shiftleft(1L, day(dt))))").alias("active_days"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .withColumn("so_far", F.sum("connections").over(rank_window))
    )
    return top_ranked.join(totals, ["month_start", "d"]).select(
        "month_start",
        "d",
        "place",
        "gid",
        "connections",
        "active_days",
        F.try_divide("connections", "total").alias("connection_share"),
        F.try_divide("so_far", "total").alias("cumulative_share"),
    )


def aggregate_build_targets(reports: DataFrame, catalog: DriverCatalog) -> DataFrame:
    """Count entries, connections and groups per driver, OS and architecture, with all subtotals.

    ``rolled_up`` is the grouping ID: bits 4, 2 and 1 mark the columns omitted from a subtotal.
    Rows are pre-aggregated per group before the cube expands them eightfold.
    """
    handshakes = flatten_handshakes(reports, catalog, "count", "os", "osa")
    return (
        usage_by_group(handshakes, "d", "os", "osa", count="count")
        .cube("d", "os", "osa")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("n_rows").alias("n_entries"),
            F.sum("connections").alias("connections"),
            F.count_distinct("gid").alias("n_groups"),
        )
        .select("rolled_up", "d", "os", "osa", "n_entries", "connections", "n_groups")
    )


def spikes(
    daily: DataFrame,
    factor: float = 5,
    min_connections: int = 100,
    baseline_span: int = 28,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Find days when a group's connections are at least ``factor`` times its trailing median."""
    daily_totals = (
        daily.filter("gid IS NOT NULL")
        .groupBy("gid", utc_day("ts").alias("dt"), "d")
        .agg(F.sum("c").alias("c"))
        .repartition("gid")
        .groupBy("gid", "dt")
        .agg(
            F.sum("c").alias("connections"),
            F.min(F.struct(-F.col("c"), "d", "c")).alias("top"),
        )
    )
    baseline_window = (
        Window.partitionBy("gid")
        .orderBy(F.unix_date("dt"))
        .rangeBetween(-baseline_span, -1)
    )
    middle_sum_sql = "double(get(usual, (baseline_days - 1) div 2)) + get(usual, baseline_days div 2)"
    return (
        daily_totals.withColumn(
            "usual", F.sort_array(F.collect_list("connections").over(baseline_window))
        )
        .withColumn("baseline_days", F.size("usual"))
        .withColumn("baseline", F.expr(middle_sum_sql) / 2)
        .filter(F.col("baseline_days") >= min_baseline_days)
        .filter(F.col("connections") >= min_connections)
        .filter(F.col("connections") >= factor * F.col("baseline"))
        .selectExpr(
            "gid",
            "dt",
            "connections",
            "baseline",
            "baseline_days",
            "top.d AS top_driver",
            "top.c AS top_connections",
        )
    )
