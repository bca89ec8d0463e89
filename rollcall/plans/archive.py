"""A date-partitioned archive of raw reports, so each load scans only its own window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.day_range import DayRange
from rollcall.functions.dates import utc_day
from rollcall.sources.table import BatchId, Table


def report_archive(spark: SparkSession, path: str) -> Table:
    """Return the raw report table, partitioned by ``dt``. Any load can use its path as input."""
    return Table(spark, path, f"{schemas.REPORTS_SCHEMA}, dt DATE", partition_by="dt")


def archive_reports(reports: DataFrame, archive: Table, batch: BatchId) -> list[str]:
    """Archive a batch idempotently by UTC report date. A null ``rt`` goes to the null partition."""
    return archive.accumulate(reports.withColumn("dt", utc_day("rt")), batch)


def expire_loaded_days(archive: Table, daily: DataFrame, cut_off: date) -> list[str]:
    """Expire archive partitions before ``cut_off`` that are in ``daily`` and return their dates.

    Partitions that were never loaded are retained regardless of age, and no other partition is
    rewritten. Like all replaced rows, expired rows stay in storage but are hidden from readers.
    """
    window = DayRange(None, cut_off)
    loaded = archive.partitions_of(
        daily.filter(window.covers("ts")).withColumn("dt", utc_day("ts"))
    )
    expired = sorted(set(loaded) & set(map(str, archive.days(window))))
    if expired:
        archive.replace(archive.read([]), expired)
    return expired
