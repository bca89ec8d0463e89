"""Adoption metrics for driver release lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_day, utc_week
from rollcall.functions.measures import total
from rollcall.functions.versions import (
    has_release_line,
    format_release_line,
    release_line,
)
from rollcall.operators.medians import exact_medians
from rollcall.operators.timeline import filter_recent_days
from rollcall.session import materialize


def filter_with_release_line(daily: DataFrame, version_col: str = "dv") -> DataFrame:
    """Keep rows with a group id and a release line in ``version_col``, adding it as ``line``."""
    valid_df = daily.filter("gid IS NOT NULL").filter(has_release_line(version_col))
    return valid_df.withColumn("line", release_line(version_col))


def get_highest_release_lines(daily: DataFrame, period: Column) -> DataFrame:
    """Return the highest release ``line`` per driver, group and period."""
    return (
        filter_with_release_line(daily)
        .groupBy("d", "gid", period)
        .agg(F.max("line").alias("line"))
    )


def weekly_adoption(daily: DataFrame) -> DataFrame:
    """Count groups by their highest release line, per week and driver.

    Also report the share of groups on each line and the cumulative share on that line or higher.
    """
    week_window = Window.partitionBy("week_start", "d")
    total_groups = F.sum("n_groups").over(week_window)
    cumulative_groups = F.sum("n_groups").over(week_window.orderBy(F.desc("line")))
    return (
        get_highest_release_lines(daily, utc_week("ts").alias("week_start"))
        .groupBy("week_start", "d", "line")
        .agg(F.count("*").alias("n_groups"))
        .select(
            "week_start",
            "d",
            format_release_line("line").alias("release_line"),
            "n_groups",
            (F.col("n_groups") / total_groups).alias("group_share"),
            (cumulative_groups / total_groups).alias("share_at_least"),
        )
    )


def outdated_groups(
    daily: DataFrame, lines_behind: int = 3, recent_days: int = 28
) -> DataFrame:
    """Find groups that recently ran a driver at least ``lines_behind`` lines behind its latest."""
    latest_first_window = Window.partitionBy("d").orderBy(F.desc("line"))
    outdated_lines = (
        daily.select("d", "dv")
        .distinct()
        .groupBy("d", release_line("dv").alias("line"))
        .agg(F.count("*").alias("n_versions"))
        .withColumn("newest", F.first("line").over(latest_first_window))
        .withColumn("lines_behind", F.row_number().over(latest_first_window) - 1)
        .filter(F.col("lines_behind") >= lines_behind)
    )
    oldest_used_lines = (
        filter_with_release_line(filter_recent_days(daily, recent_days))
        .groupBy("gid", "d", "line")
        .agg(F.sum("c").alias("connections"), F.max("ts").alias("last_seen"))
        .groupBy("gid", "d")
        .agg(F.min(F.struct("line", "connections", "last_seen")).alias("oldest"))
        .select("gid", "d", "oldest.*")
    )
    return oldest_used_lines.join(outdated_lines, ["d", "line"]).select(
        "gid",
        "d",
        format_release_line("line").alias("oldest_line"),
        format_release_line("newest").alias("newest_line"),
        "lines_behind",
        "connections",
        "last_seen",
    )


def adoption_lags(daily: DataFrame) -> DataFrame:
    """Summarize the lag from a line's first appearance to its adoption by groups on lower lines.

    Lags are whole days, so exact quantiles come from a histogram with at most one bin per day.
    """
    lower_lines_window = (
        Window.partitionBy("d", "gid")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_window = Window.partitionBy("d", "line")
    histogram = (
        filter_with_release_line(daily)
        .groupBy("d", "gid", "line")
        .agg(utc_day("min(ts)").alias("dt"))
        .withColumn("adopts", F.min("dt").over(lower_lines_window) < F.col("dt"))
        .groupBy("d", "line", "dt")
        .agg(F.count_if("adopts").alias("n"))
        .withColumn("first_day", F.min("dt").over(line_window))
        .withColumn("n_adopters", F.sum("n").over(line_window))
        .withColumn("n_so_far", F.sum("n").over(line_window.orderBy("dt")))
        .withColumn("lag", F.datediff("dt", "first_day"))
    )
    return (
        histogram.filter("n_adopters > 0")
        .groupBy("d", "line", "first_day", "n_adopters")
        .agg(
            total("n", where="lag <= 30").alias("within_30_days"),
            F.expr(
                "min(lag) FILTER (WHERE 100 * n_so_far >= 50 * n_adopters) AS median_lag"
            ),
            F.expr(
                "min(lag) FILTER (WHERE 100 * n_so_far >= 90 * n_adopters) AS p90_lag"
            ),
        )
        .withColumn("line", format_release_line("line"))
        .withColumnRenamed("line", "release_line")
    )


def connection_impact(
    daily: DataFrame, span_days: int = 14, min_days: int = 3
) -> DataFrame:
    """Compare groups' daily connections before and after their first use of each driver version."""
    ratios = materialize(
        _compute_version_switch_ratios(daily, span_days, min_days), "ratios"
    )
    ratio_stats = ratios.groupBy("d", "dv").agg(
        F.count("*").alias("n_groups"), F.max("ratio").alias("max_ratio")
    )
    return ratio_stats.join(
        exact_medians(ratios, ["d", "dv"], "ratio"), ["d", "dv"]
    ).selectExpr("d", "dv", "n_groups", "median AS median_ratio", "max_ratio")


def _compute_version_switch_ratios(
    daily: DataFrame, span_days: int, min_days: int
) -> DataFrame:
    """Compute the after/before ratio of mean daily connections per group and version switch."""
    day_window = Window.partitionBy("gid", "d").orderBy("day")

    def compute_daily_mean(start_offset: int, end_offset: int) -> Column:
        range_window = day_window.rangeBetween(start_offset, end_offset)
        n_days = F.count_if("opens_day").over(range_window)
        return F.when(n_days >= min_days, F.sum("c").over(range_window) / n_days)

    return (
        daily.filter("gid IS NOT NULL")
        .groupBy("gid", "d", "dv", F.unix_date(utc_day("ts")).alias("day"))
        .agg(F.sum("c").alias("c"))
        .withColumn(
            "opens_day", ~F.lag("day").over(day_window).eqNullSafe(F.col("day"))
        )
        .withColumns(
            {
                "before": compute_daily_mean(-span_days, -1),
                "after": compute_daily_mean(1, span_days),
            }
        )
        .withColumn(
            "switch_day", F.min("day").over(Window.partitionBy("gid", "d", "dv"))
        )
        .filter(
            "day = switch_day AND dv IS NOT NULL AND before > 0 AND after IS NOT NULL"
        )
        .selectExpr("d", "dv", "after / before AS ratio")
    )
