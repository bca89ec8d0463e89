"""Flatten nested reports to one row per handshake, using shuffle-free, streaming-safe steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange
from rollcall.functions.dates import utc_day

# Maps each flattened column to the SQL for an array of its values across a report's entries.
ENTRY_FIELDS = {
    "count": "entries.count",
    "d": "entries.raw.driver.name",
    "dv": "entries.raw.driver.version",
    "os": "entries.raw.os.name",
    "osa": "entries.raw.os.architecture",
    "osv": "entries.raw.os.version",
    "p": "entries.raw.platform",
    "position": "sequence(1, nullif(size(entries.count), 0))",
}
ROLLUP_FIELDS = ("count", "d", "dv", "os", "osa", "osv", "p")


def filter_reports_by_window(reports: DataFrame, window: DayRange) -> DataFrame:
    """Return the reports whose timestamp ``rt`` falls within the window.

    If reports are partitioned by ``dt``, the UTC date of ``rt``, other partitions are pruned.
    """
    if "dt" in reports.columns:
        reports = reports.filter(window.covers_day("dt"))
    return reports.filter(window.covers("rt"))


def days_late() -> Column:
    """Return a report's arrival delay in calendar days, or 0 if it is unknown or negative."""
    return F.greatest(F.datediff(utc_day("landed_at"), utc_day("rt")), F.lit(0))


def _zip_entry_fields(fields: tuple[str, ...]) -> Column:
    # Zip leaf fields to allow nested column pruning. Exploding whole entries reads every field.
    leaf_exprs = (f"{ENTRY_FIELDS[name]} AS {name}" for name in fields or ROLLUP_FIELDS)
    return F.arrays_zip(*map(F.expr, leaf_exprs))


def explode_entries(reports: DataFrame, *fields: str) -> DataFrame:
    """Return one row per entry with the report columns and ``fields`` (default: rollup fields)."""
    return reports.select("*", F.inline(_zip_entry_fields(fields))).drop("entries")


def explode_entries_outer(reports: DataFrame, *fields: str) -> DataFrame:
    """Explode like :func:`explode_entries`, with flags to count reports and entries in one pass.

    ``is_report`` is true on exactly one row per report. A report without entries produces one row
    with ``is_entry`` set to false.
    """
    entries = F.posexplode_outer(_zip_entry_fields(fields)).alias("index", "entry")
    return (
        reports.select("*", entries)
        .selectExpr(
            "*",
            "entry.*",
            "index IS NOT NULL AS is_entry",
            "coalesce(index, 0) = 0 AS is_report",
        )
        .drop("entries", "entry", "index")
    )


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Add ``day``, ``month`` and ``year`` columns derived from the date ``dt``."""
    return df.withColumns(
        {"day": F.day("dt"), "month": F.month("dt"), "year": F.year("dt")}
    )


def flatten_handshakes(
    reports: DataFrame, catalog: DriverCatalog, *fields: str
) -> DataFrame:
    """Return one row per entry whose driver is in the catalog, skipping reports with null ``rt``.

    Each row has the report columns (``rt`` renamed to ``ts`` and ``mv`` to ``sv``), the UTC date
    ``dt`` and the entry fields. Pass ``fields`` to scan and return only those entry fields and ``d``.
    """
    selected_fields = ("d", *fields) if fields else ()
    entries = explode_entries(reports.filter("rt IS NOT NULL"), *selected_fields)
    return (
        catalog.keep_known(entries)
        .withColumnsRenamed({"rt": "ts", "mv": "sv"})
        .withColumn("dt", utc_day("ts"))
    )
