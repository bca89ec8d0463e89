"""Standalone queries that run each rollup and enrichment step on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_day
from rollcall.operators import handshakes, rollup
from rollcall.operators.enrichment import enrich, enrich_family
from rollcall.sources.dataset import FULL_DAYS, Dataset

_FLAT_COLUMNS = ("count", "ts", "d", "dv", "gid", "os", "osa", "osv", "p", "sv")
_CALENDAR_COLUMNS = ("day", "month", "year", "dt")


def _compute_totals(spark: SparkSession, folder: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    return rollup.window_totals(dataset.reports(), dataset.catalog(), FULL_DAYS)


def _enrich_family_history(spark: SparkSession, folder: str, family: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    return enrich_family(dataset.history(), dataset.catalog(), family)


def filter_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports in the load window with their entry counts."""
    reports = handshakes.filter_reports_by_window(
        Dataset(spark, folder).reports(), FULL_DAYS
    )
    return reports.withColumn("n_entries", F.array_size("entries.count")).drop(
        "entries"
    )


def explode_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per report entry, regardless of driver."""
    return handshakes.explode_entries(Dataset(spark, folder).reports())


def filter_known_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries whose driver name has an exact match in the catalog."""
    dataset = Dataset(spark, folder)
    return dataset.catalog().keep_known(handshakes.explode_entries(dataset.reports()))


def flatten_handshakes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one flat row per handshake of a catalog driver, with report and calendar columns."""
    dataset = Dataset(spark, folder)
    flat_df = handshakes.flatten_handshakes(dataset.reports(), dataset.catalog())
    dated_df = handshakes.with_calendar_parts(flat_df)
    return dated_df.select("report_id", *_FLAT_COLUMNS, *_CALENDAR_COLUMNS, "landed_at")


def rollup_input(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load window's handshakes with the ten columns used by the rollup."""
    dataset = Dataset(spark, folder)
    reports = handshakes.filter_reports_by_window(dataset.reports(), FULL_DAYS)
    return handshakes.flatten_handshakes(reports, dataset.catalog()).select(
        *_FLAT_COLUMNS
    )


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UTC day, month and year of every report."""
    reports = Dataset(spark, folder).reports().withColumn("dt", utc_day("rt"))
    return handshakes.with_calendar_parts(reports).select(
        "report_id", "rt", *_CALENDAR_COLUMNS
    )


def daily_connection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connection count for each rollup key."""
    return _compute_totals(spark, folder).drop("ts")


def daily_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest report timestamp for each rollup key."""
    return _compute_totals(spark, folder).drop("c")


def assign_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily totals with a row ID derived from the rollup keys."""
    return rollup.with_row_id(_compute_totals(spark, folder))


def publish_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the OS version from the daily totals without merging rows that differ only by it."""
    return handshakes.with_calendar_parts(_compute_totals(spark, folder)).drop(
        "osv", "dt"
    )


def enrich_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every history row with the language version and framework in its platform string."""
    dataset = Dataset(spark, folder)
    return enrich(dataset.history(), dataset.catalog()).drop("family")


def enrich_python(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the interpreter version and framework for Python driver rows."""
    return _enrich_family_history(spark, folder, "python")


def enrich_node(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the runtime version for Node driver rows."""
    return _enrich_family_history(spark, folder, "node")


def enrich_go(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the language version for Go driver rows."""
    return _enrich_family_history(spark, folder, "go")


def enrich_java(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the Java version for Java driver rows."""
    return _enrich_family_history(spark, folder, "java")


def enrich_scala(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the Java and Scala versions for Scala driver rows."""
    return _enrich_family_history(spark, folder, "scala")


def enrich_ruby(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the language version and mapper framework for Ruby driver rows."""
    return _enrich_family_history(spark, folder, "ruby")


def enrich_perl(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the language version for Perl driver rows."""
    return _enrich_family_history(spark, folder, "perl")


def enrich_dotnet(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the framework name and version for .NET driver rows."""
    return _enrich_family_history(spark, folder, "dotnet")
