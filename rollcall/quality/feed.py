"""Metrics for raw feed records that the load drops or that arrive too late."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.functions.dates import utc_day
from rollcall.functions.measures import total
from rollcall.operators.handshakes import (
    days_late,
    explode_entries,
    explode_entries_outer,
)
from rollcall.operators.shares import usage_by_group

_FUNNEL_COUNTS = {
    "n_reports": "is_report",
    "no_gid_reports": "is_report AND gid IS NULL",
    "no_entry_reports": "NOT is_entry",
    "n_entries": "is_entry",
    "nameless_entries": "is_entry AND d IS NULL",
    "known_entries": "family IS NOT NULL",
    "unknown_entries": "family IS NULL AND d IS NOT NULL",
    "null_counts": "family IS NOT NULL AND count IS NULL",
    "negative_counts": "family IS NOT NULL AND count < 0",
}


def compute_load_funnel(reports: DataFrame, catalog: DriverCatalog) -> DataFrame:
    """Count the reports and entries dropped at each step of the load, per day of ``rt``."""
    entries = catalog.with_family(explode_entries_outer(reports, "d", "count"))
    return entries.groupBy(utc_day("rt").alias("dt")).agg(
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in _FUNNEL_COUNTS.items()
        ),
        total("count", where="family IS NOT NULL").alias("known_connections"),
        total("count", where="family IS NULL").alias("dropped_connections"),
    )


def loss_by_load_delay(
    reports: DataFrame, catalog: DriverCatalog, wait_days: Sequence[int] = (0, 1, 2, 7)
) -> DataFrame:
    """Count the reports and connections missed by loading ``wait_days`` after each day ends."""
    entries = explode_entries_outer(reports.filter("rt IS NOT NULL"), "d", "count")
    counts_by_delay = (
        catalog.with_family(entries)
        .groupBy(utc_day("rt").alias("dt"), days_late().alias("delay"))
        .agg(
            F.count_if("is_report").alias("n"),
            total("count", where="family IS NOT NULL").alias("c"),
        )
    )
    return (
        counts_by_delay.withColumn("wait_days", F.explode(F.lit(list(wait_days))))
        .groupBy("dt", "wait_days")
        .agg(
            total("n").alias("n_reports"),
            total("c").alias("connections"),
            total("n", where="delay > wait_days").alias("missed_reports"),
            total("c", where="delay > wait_days").alias("missed_connections"),
        )
        .withColumn("missed_share", F.try_divide("missed_connections", "connections"))
    )


def find_unknown_drivers(
    reports: DataFrame, catalog: DriverCatalog, max_edits: int = 2
) -> DataFrame:
    """Return driver names missing from the catalog, with usage and the closest fuzzy match."""
    entries = explode_entries(reports, "d", "count").withColumnRenamed("rt", "ts")
    unknown_entries = catalog.with_family(entries).filter(
        "d IS NOT NULL AND family IS NULL"
    )
    usage_stats = (
        usage_by_group(unknown_entries, "d", count="count")
        .groupBy("d")
        .agg(
            F.sum("n_rows").alias("n_entries"),
            F.sum("connections").alias("connections"),
            F.count("gid").alias("n_groups"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return _with_nearest_name(usage_stats, catalog, max_edits)


def _with_nearest_name(
    names: DataFrame, catalog: DriverCatalog, max_edits: int
) -> DataFrame:
    # Length is the join key: names whose lengths differ by more than ``max_edits`` cannot match.
    lengths = F.sequence(F.length("d") - max_edits, F.length("d") + max_edits)
    known_names = catalog.table.select(
        F.col("d").alias("nearest_name"), F.explode(lengths).alias("n")
    )
    lowercase_names = (
        F.translate(name, ascii_uppercase, ascii_lowercase)
        for name in ("d", "nearest_name")
    )
    candidate = F.when(
        F.col("distance") <= max_edits, F.struct("distance", "nearest_name")
    )
    return (
        names.join(known_names, F.length("d") == F.col("n"), "left")
        .withColumn("distance", F.levenshtein(*lowercase_names))
        .groupBy(*names.columns)
        .agg(F.min(candidate).alias("best"))
        .select(*names.columns, "best.nearest_name", "best.distance")
    )
