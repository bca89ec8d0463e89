"""Measure how well the parsing rules cover the platform strings that drivers send."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.functions.platform_rules import platform_template
from rollcall.operators.enrichment import enrich
from rollcall.operators.shares import usage_by_group


def parse_failures(daily: DataFrame, catalog: DriverCatalog) -> DataFrame:
    """Return row counts for each driver's unparseable or missing platform strings."""
    platform_counts = daily.groupBy("d", "p").agg(F.count("*").alias("n_rows"))
    failures = enrich(platform_counts, catalog).filter(
        "parse_status IN ('error', 'no_platform')"
    )
    return failures.select("d", "p", "parse_status", "n_rows")


def template_census(daily: DataFrame, catalog: DriverCatalog) -> DataFrame:
    """Return each driver's platform string templates with their frequency and parse status."""
    usage = usage_by_group(daily.filter("p IS NOT NULL"), "d", "p")
    return (
        enrich(usage, catalog)
        .groupBy("d", "parse_status", platform_template("p").alias("template"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("p").alias("n_platforms"),
            F.count_distinct("gid").alias("n_groups"),
            F.min("p").alias("example"),
        )
        .withColumn(
            "row_share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("d"))
        )
    )
