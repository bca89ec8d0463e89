"""Data quality queries that run on a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcall.day_range import DayRange
from rollcall.quality import coverage, duplicates, feed, fields, parsing
from rollcall.session import work_folder
from rollcall.sources.dataset import Dataset

# The week covered by both the stored history and the raw reports.
_OVERLAP_WINDOW = DayRange(date(2023, 12, 18), date(2023, 12, 25))


def load_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily breakdown of the data that the load drops or cannot count."""
    dataset = Dataset(spark, folder)
    return feed.compute_load_funnel(dataset.reports(), dataset.catalog())


def late_report_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the late data a midnight load misses per day, and how much longer delays recover."""
    dataset = Dataset(spark, folder)
    return feed.loss_by_load_delay(dataset.reports(), dataset.catalog())


def unknown_driver_census(spark: SparkSession, folder: str) -> DataFrame:
    """Find driver names missing from the catalog, to guide catalog updates."""
    dataset = Dataset(spark, folder)
    return feed.find_unknown_drivers(dataset.reports(), dataset.catalog())


def deduplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated reports and return them with their duplicate and resend counts."""
    table = duplicates.distinct_reports_table(spark, work_folder(spark, "reports"))
    table.replace(duplicates.distinct_reports(Dataset(spark, folder).reports()))
    return table.read().selectExpr(
        "report_id",
        "rt",
        "gid",
        "mv",
        "landed_at AS first_landed_at",
        "array_size(entries.count) AS n_entries",
        "n_rows",
        "n_ids",
    )


def report_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the field paths and JSON types in the export files to detect schema drift."""
    return fields.profile_json_fields(Dataset(spark, folder).report_lines())


def parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find platform strings that fail to parse and drivers that send no platform string."""
    dataset = Dataset(spark, folder)
    return parsing.parse_failures(dataset.history(), dataset.catalog())


def platform_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Group each driver's platform strings by template."""
    dataset = Dataset(spark, folder)
    return parsing.template_census(dataset.history(), dataset.catalog())


def rollup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing days before the high-water mark, which default runs never backfill."""
    return coverage.missing_days(Dataset(spark, folder).history())


def reconcile_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored totals with the raw reports to find data that needs reloading."""
    dataset = Dataset(spark, folder)
    return coverage.reconcile(
        dataset.history(), dataset.reports(), dataset.catalog(), _OVERLAP_WINDOW
    )
