"""Split long loads into resumable date slices and report per-slice metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.day_range import SLICE_DAYS, DayRange
from rollcall.operators.rollup import window_totals
from rollcall.plans.loads import replace_window
from rollcall.session import literal_frame
from rollcall.sources.table import Table

JOURNAL_SCHEMA = "slice_start DATE, slice_end DATE, attempt INT"


def slice_journal(spark: SparkSession, path: str) -> Table:
    """Return the checkpoint table for a sliced load, with one row per completed slice."""
    return Table(spark, path, JOURNAL_SCHEMA)


def load_in_slices(
    reports: DataFrame,
    catalog: DriverCatalog,
    table: Table,
    window: DayRange,
    journal: Table,
    slice_days: int = SLICE_DAYS,
    after_write: Callable[[DayRange], None] | None = None,
) -> None:
    """Load a date range in slices, newest first, so a failure loses at most one slice of work.

    To resume, call again with the same journal: completed slices are skipped and an incomplete
    slice is overwritten. ``after_write`` is called with each slice before it is checkpointed, and
    can abort the attempt by raising.
    """
    checkpoints = journal.read().collect()
    completed_slices = {DayRange(row.slice_start, row.slice_end) for row in checkpoints}
    attempt = 1 + max((row.attempt for row in checkpoints), default=0)
    for day_slice in window.slices(slice_days):
        if day_slice in completed_slices:
            continue
        replace_window(reports, catalog, table, day_slice)
        if after_write is not None:
            after_write(day_slice)
        journal.append(
            literal_frame(
                table.spark, [(day_slice.start, day_slice.end, attempt)], JOURNAL_SCHEMA
            )
        )


def with_slice_metadata(daily: DataFrame, journal: Table) -> DataFrame:
    """Join daily rows to the journal to add their ``slice_start`` and ``attempt``."""
    slice_metadata = journal.read().selectExpr(
        "explode(sequence(slice_start, slice_end - 1)) AS dt", "slice_start", "attempt"
    )
    return daily.join(slice_metadata, "dt")


def slice_report(
    reports: DataFrame,
    catalog: DriverCatalog,
    window: DayRange,
    slice_days: int = SLICE_DAYS,
) -> DataFrame:
    """Count the rows and connections each slice would load, newest first, in a single pass."""
    slices = literal_frame(
        reports.sparkSession,
        [
            (i, day_slice.start, day_slice.end)
            for i, day_slice in enumerate(window.slices(slice_days), 1)
        ],
        "slice_no INT, slice_start DATE, slice_end DATE",
    )
    slice_no = F.ceil(F.datediff(F.lit(window.end), "dt") / slice_days).cast("int")
    slice_counts = (
        window_totals(reports, catalog, window)
        .groupBy(slice_no.alias("slice_no"))
        .agg(F.count("*").alias("rows_loaded"), F.sum("c").alias("connections"))
    )
    return (
        slices.join(slice_counts, "slice_no", "left")
        .fillna(0, ["rows_loaded", "connections"])
        .withColumn("is_empty", F.col("rows_loaded") == 0)
    )
