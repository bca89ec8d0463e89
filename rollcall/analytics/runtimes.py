"""Usage reports for language versions and frameworks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.functions.dates import utc_month
from rollcall.functions.versions import format_release_line, release_line
from rollcall.operators.enrichment import enrich
from rollcall.operators.handshakes import flatten_handshakes
from rollcall.operators.shares import group_shares, usage_by_group
from rollcall.operators.timeline import filter_recent_days

_FRAMEWORK_FAMILIES = ("python", "ruby", "dotnet")


def _with_language_version(df: DataFrame, catalog: DriverCatalog) -> DataFrame:
    return enrich(df, catalog).withColumn(
        "language_version", F.coalesce("lver_scala", "lver")
    )


def language_versions(daily: DataFrame, catalog: DriverCatalog) -> DataFrame:
    """Aggregate connections and groups by month, driver family and language version."""
    usage = usage_by_group(daily, utc_month("ts").alias("month_start"), "d", "p")
    versions = _with_language_version(usage, catalog).filter(
        "language_version IS NOT NULL"
    )
    shares = group_shares(versions, ["month_start", "family"], ["language_version"])
    return shares.drop("first_seen", "last_seen")


def summarize_framework_usage(reports: DataFrame, catalog: DriverCatalog) -> DataFrame:
    """Summarize group usage of each framework in the raw reports; null means no framework."""
    handshakes = flatten_handshakes(reports, catalog, "count", "p")
    family_handshakes = catalog.keep_known(handshakes, *_FRAMEWORK_FAMILIES)
    usage = (
        enrich(usage_by_group(family_handshakes, "d", "p", count="count"), catalog)
        .filter("parse_status = 'parsed'")
        .selectExpr(
            "*", "coalesce(fr_name, fr) AS framework", "fr_version AS framework_version"
        )
    )
    return group_shares(usage, ["family"], ["framework", "framework_version"])


def support_cut_impact(
    daily: DataFrame, catalog: DriverCatalog, recent_days: int = 28
) -> DataFrame:
    """Compute the impact of making each runtime line the minimum supported by its driver family.

    A group is affected if its lowest line is below the cutoff, and stranded if its highest is too.
    Flagging those two lines per group lets cumulative sums evaluate all cutoffs at once.
    """
    usage = usage_by_group(filter_recent_days(daily, recent_days), "d", "p").filter(
        "gid IS NOT NULL"
    )
    group_window = Window.partitionBy("family", "gid")
    line_stats = (
        _with_language_version(usage, catalog)
        .select(
            "family",
            "gid",
            "connections",
            release_line("language_version").alias("line"),
        )
        .repartition("family", "gid")
        .groupBy("family", "gid", "line")
        .agg(F.sum("connections").alias("connections"))
        .withColumn("is_lowest", F.col("line") == F.min("line").over(group_window))
        .withColumn("is_highest", F.col("line") == F.max("line").over(group_window))
        .filter("line IS NOT NULL")
        .groupBy("family", "line")
        .agg(
            F.count("*").alias("n_groups"),
            F.count_if("is_lowest").alias("n_lowest"),
            F.count_if("is_highest").alias("n_highest"),
            F.sum("connections").alias("connections"),
        )
    )
    family_window = Window.partitionBy("family")
    groups_affected, groups_stranded, connections_affected = (
        F.sum(column).over(family_window.orderBy("line")) - F.col(column)
        for column in ("n_lowest", "n_highest", "connections")
    )
    return line_stats.select(
        "family",
        format_release_line("line").alias("runtime_line"),
        "n_groups",
        groups_affected.alias("groups_affected"),
        groups_stranded.alias("groups_stranded"),
        connections_affected.alias("connections_affected"),
        (groups_affected / F.sum("n_lowest").over(family_window)).alias(
            "affected_share"
        ),
    )
