"""Server version usage, history and upgrade analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.analytics.releases import filter_with_release_line
from rollcall.functions.dates import time_slot, utc_day
from rollcall.functions.versions import format_release_line, release_line
from rollcall.operators.shares import group_shares, usage_by_group
from rollcall.sources.table import Table

VERSION_INTERVALS_SCHEMA = """
    gid STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, sv STRING, previous_sv STRING,
    is_current BOOLEAN, n_observations BIGINT
"""


def compatibility_matrix(daily: DataFrame) -> DataFrame:
    """Aggregate connections and groups for each pair of driver and server release lines."""
    usage = usage_by_group(daily, "d", "dv", "sv").withColumns(
        {"driver_line": release_line("dv"), "server_line": release_line("sv")}
    )
    shares = group_shares(usage, ["d", "driver_line"], ["server_line"]).drop(
        "first_seen"
    )
    return shares.withColumns(
        {
            column: format_release_line(column)
            for column in ("driver_line", "server_line")
        }
    )


def version_intervals_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of :func:`build_version_intervals`."""
    return Table(spark, path, VERSION_INTERVALS_SCHEMA)


def build_version_intervals(reports: DataFrame, slot_seconds: int = 600) -> DataFrame:
    """Build each group's server version history as contiguous ``[valid_from, valid_to)`` intervals.

    To avoid sorting a whole group in one task, runs of the same version are first found within
    short time slots. Only the first and last run of each slot are then merged across slots.
    """
    # Break timestamp ties by keeping the greatest version, reusing the sort each slot needs anyway.
    dedup_window = Window.partitionBy("gid", "slot").orderBy("rt", "sv")
    observations = (
        reports.selectExpr("gid", "rt", "mv AS sv")
        .dropna()
        .distinct()
        .withColumn("slot", time_slot("rt", slot_seconds))
        .withColumn("next_rt", F.lead("rt").over(dedup_window))
        .filter("next_rt IS DISTINCT FROM rt")
    )
    return _merge_runs_across_slots(_find_runs_within_slots(observations))


def _find_runs_within_slots(observations: DataFrame) -> DataFrame:
    """Collapse consecutive observations of the same version into runs, per group and slot.

    ``previous_sv`` is null for a slot's first run, and ``valid_to`` is null for its last.
    """
    slot_window = Window.partitionBy("gid", "slot")
    ordered_window = slot_window.orderBy("rt")
    return (
        observations.withColumns(
            {
                "previous_sv": F.lag("sv").over(ordered_window),
                "position": F.row_number().over(ordered_window),
                "past_last": F.count("*").over(slot_window) + 1,
            }
        )
        .filter("previous_sv IS DISTINCT FROM sv")
        .withColumn(
            "next_position",
            F.coalesce(F.lead("position").over(ordered_window), "past_last"),
        )
        .withColumn("valid_to", F.lead("rt").over(ordered_window))
        .selectExpr(
            "gid",
            "slot",
            "rt",
            "valid_to",
            "sv",
            "previous_sv",
            "next_position - position AS n",
        )
    )


def _merge_runs_across_slots(runs: DataFrame) -> DataFrame:
    # Interior runs are already complete and stay partitioned by slot. A group's boundary runs
    # share a null partition key so that they can be merged.
    partition_key = F.expr(
        "if(previous_sv IS NOT NULL AND valid_to IS NOT NULL, slot, NULL)"
    )
    merge_window = Window.partitionBy("gid", "lane").orderBy("rt")
    run_start = F.expr(
        "if(previous_sv IS DISTINCT FROM sv, struct(rt, previous_sv), NULL)"
    )
    return (
        runs.withColumn("lane", partition_key)
        .withColumn(
            "previous_sv", F.coalesce("previous_sv", F.lag("sv").over(merge_window))
        )
        .withColumn("valid_to", F.coalesce("valid_to", F.lead("rt").over(merge_window)))
        .withColumn("run", F.last(run_start, ignorenulls=True).over(merge_window))
        .groupBy(
            "gid", "lane", F.col("run.rt").alias("valid_from"), "run.previous_sv", "sv"
        )
        .agg(
            F.max_by("valid_to", "rt").alias("valid_to"),
            F.sum("n").alias("n_observations"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop("lane")
    )


def upgrade_survival(daily: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of days until groups upgrade from their initial server line.

    A group that never upgrades is right-censored on its last observed day.
    """
    day_window = Window.partitionBy("gid").orderBy("dt")
    duration = F.datediff(F.coalesce("upgraded_on", "last_day"), "first_day")
    duration_counts = (
        filter_with_release_line(daily, "sv")
        .groupBy("gid", utc_day("ts").alias("dt"))
        .agg(F.max("line").alias("line"))
        .withColumn("start", F.first("line").over(day_window))
        .groupBy("gid", "start")
        .agg(
            F.min("dt").alias("first_day"),
            F.max("dt").alias("last_day"),
            F.expr("min(dt) FILTER (WHERE line > start)").alias("upgraded_on"),
        )
        .groupBy("start", duration.alias("duration_days"))
        .agg(F.count("*").alias("n"), F.count("upgraded_on").alias("n_upgraded"))
    )
    line_window = Window.partitionBy("start")
    conditional_survival = 1 - F.col("n_upgraded") / F.col("at_risk")
    return duration_counts.withColumn(
        "at_risk", F.sum("n").over(line_window.orderBy(F.desc("duration_days")))
    ).select(
        format_release_line("start").alias("start_line"),
        "duration_days",
        "at_risk",
        "n_upgraded",
        (F.col("n") - F.col("n_upgraded")).alias("n_censored"),
        F.product(conditional_survival)
        .over(line_window.orderBy("duration_days"))
        .alias("survival"),
    )
