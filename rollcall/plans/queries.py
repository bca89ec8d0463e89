"""End-to-end load jobs that run on a dataset folder.

Each job writes to new tables in shared storage and returns the data read back from them. The
hard-coded dates fall in the period covered by the dataset, the winter of 2023 to 2024.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange
from rollcall.functions.dates import utc_day, utc_midnight
from rollcall.functions.platform_rules import PARSED_COLUMNS
from rollcall.operators.handshakes import flatten_handshakes
from rollcall.plans import (
    archive,
    audit,
    feed,
    late_reports,
    loads,
    repair,
    requests,
    slices,
    summaries,
    wrappers,
)
from rollcall.session import work_folder
from rollcall.sources.dataset import FULL_DAYS, TODAY, Dataset
from rollcall.sources.exports import with_entry_totals
from rollcall.sources.table import BatchId, Table

_TOTALS_OUTPUT_COLUMNS = ("d", "dv", "gid", "os", "osa", "p", "sv", "dt", "ts", "c")
_SECOND_DELIVERY_START = date(2024, 1, 8)


def _new_daily_table(spark: SparkSession) -> Table:
    return loads.daily_table(spark, work_folder(spark, "daily"))


def _table_with_history(dataset: Dataset, catalog: DriverCatalog) -> Table:
    table = _new_daily_table(dataset.spark)
    loads.import_history(dataset.history(), catalog, table)
    return table


def _split_deliveries(
    reports: DataFrame, split_date: date = _SECOND_DELIVERY_START
) -> tuple[DataFrame, DataFrame]:
    is_before_split = F.coalesce(
        F.col("landed_at") < utc_midnight(split_date), F.lit(False)
    )
    return reports.filter(is_before_split), reports.filter(~is_before_split)


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the raw reports into a new daily table of enriched connection counts."""
    dataset = Dataset(spark, folder)
    table = _new_daily_table(spark)
    loads.append_window(dataset.reports(), dataset.catalog(), table, FULL_DAYS)
    return table.read()


def write_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the stored history and write it as a daily table partitioned by day."""
    dataset = Dataset(spark, folder)
    return _table_with_history(dataset, dataset.catalog()).read()


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp of the latest report included in the stored history."""
    return loads.get_high_water_mark(Dataset(spark, folder).history())


def resume_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high-water mark and the window that the next default run would load."""
    return loads.describe_next_load(Dataset(spark, folder).history(), TODAY)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load incrementally from the end of the history up to today. The second run is a no-op."""
    dataset = Dataset(spark, folder)
    reports = dataset.reports()
    catalog = dataset.catalog()
    table = _table_with_history(dataset, catalog)
    for _ in range(2):
        loads.load_new_days(reports, catalog, table, TODAY)
    return table.read()


def scheduled_load_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table in four midnight runs, each reading only the reports landed by then."""
    dataset = Dataset(spark, folder)
    table = _new_daily_table(spark)
    reports = dataset.reports()
    catalog = dataset.catalog()
    run_outputs = []
    for run_day in (date(2023, 12, 25), date(2024, 1, 1), date(2024, 1, 2), TODAY):
        landed_reports = reports.filter(
            F.coalesce("landed_at", "rt") < utc_midnight(run_day)
        )
        days = loads.load_new_days(landed_reports, catalog, table, run_day).days
        run_outputs.append(
            table.read(days).select(
                *_TOTALS_OUTPUT_COLUMNS, F.lit(run_day).alias("loaded_on")
            )
        )
    return reduce(DataFrame.unionByName, run_outputs)


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a new table for a date range given as ``yyyyMMdd`` strings."""
    window = DayRange.parse("20240102", "20240129")
    dataset = Dataset(spark, folder)
    table = _new_daily_table(spark)
    loads.replace_window(dataset.reports(), dataset.catalog(), table, window)
    return table.read()


def backfill_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append a date range to the history; overlapping days keep both existing and new rows."""
    window = DayRange.parse("20231222", "20240105")
    dataset = Dataset(spark, folder)
    catalog = dataset.catalog()
    table = _table_with_history(dataset, catalog)
    loads.append_window(dataset.reports(), catalog, table, window)
    return table.read()


def backfill_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a week of history from the raw reports, running twice to show idempotency."""
    window = DayRange.parse("20231216", "20231223")
    dataset = Dataset(spark, folder)
    reports = dataset.reports()
    catalog = dataset.catalog()
    table = _table_with_history(dataset, catalog)
    for _ in range(2):
        loads.replace_window(reports, catalog, table, window)
    return table.read()


def sliced_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Load nine days in slices, fail between writing and journaling the third, then resume."""
    window = DayRange(date(2024, 1, 20), TODAY)
    dataset = Dataset(spark, folder)
    table = _new_daily_table(spark)
    reports = dataset.reports()
    catalog = dataset.catalog()
    journal = slices.slice_journal(spark, work_folder(spark, "journal"))

    def fail_on_third_slice(day_slice: DayRange) -> None:
        if day_slice == window.slices()[2]:
            raise InterruptedError(f"stopped in {day_slice}")

    with suppress(InterruptedError):
        slices.load_in_slices(
            reports, catalog, table, window, journal, after_write=fail_on_third_slice
        )
    slices.load_in_slices(reports, catalog, table, window, journal)
    loaded_rows = slices.with_slice_metadata(table.read(), journal)
    return loaded_rows.select(*_TOTALS_OUTPUT_COLUMNS, "slice_start", "attempt")


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return row and connection counts per two-day slice of a load, flagging empty slices."""
    dataset = Dataset(spark, folder)
    return slices.slice_report(
        dataset.reports(), dataset.catalog(), DayRange(date(2023, 12, 13), TODAY)
    )


def run_load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the queued load requests against the history and return the outcome log."""
    dataset = Dataset(spark, folder)
    catalog = dataset.catalog()
    table = _table_with_history(dataset, catalog)
    outcomes = requests.outcome_log(spark, work_folder(spark, "outcomes"))
    requests.run_queue(
        dataset.load_requests(), dataset.reports(), catalog, table, outcomes
    )
    return outcomes.read().drop("pass_no")


def late_report_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the on-time reports, then merge two late-arriving batches, retrying the first."""
    dataset = Dataset(spark, folder)
    reports = dataset.reports()
    catalog = dataset.catalog()
    table = late_reports.merged_totals_table(spark, work_folder(spark, "merged"))
    late_reports.load_on_time(reports, catalog, table)
    first_batch, second_batch = _split_deliveries(reports)
    for name, batch in (
        ("first", first_batch),
        ("second", second_batch),
        ("first", first_batch),
    ):
        late_reports.merge_late(batch, catalog, table, BatchId(name))
    return table.read()


def repair_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the history by keeping only the latest load of each day."""
    table = repair.run_history_table(spark, work_folder(spark, "history"))
    table.append(repair.with_run_id(Dataset(spark, folder).history()))
    repair.keep_latest_runs(
        table, repair.run_history_table(spark, work_folder(spark, "removed"))
    )
    return table.read().select("_id", "run_id", *_TOTALS_OUTPUT_COLUMNS)


def catalog_extension_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Add wrapper libraries to the catalog of a loaded table and return their backfilled rows."""
    dataset = Dataset(spark, folder)
    table = _new_daily_table(spark)
    reports = dataset.reports()
    catalog = dataset.catalog()
    loads.append_window(reports, catalog, table, FULL_DAYS)
    stored_catalog = wrappers.catalog_table(spark, work_folder(spark, "catalog"))
    wrappers.store_catalog(catalog, stored_catalog)
    wrappers.load_wrappers(reports, stored_catalog, table, FULL_DAYS)
    added_rows = table.read().join(
        stored_catalog.read().filter("base_name IS NOT NULL"), "d"
    )
    return added_rows.select(
        "base_name", *_TOTALS_OUTPUT_COLUMNS, *PARSED_COLUMNS, "parse_status"
    )


def monthly_rollup_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the history into monthly totals in three batches, retrying the last."""
    history = Dataset(spark, folder).history()
    ts = F.col("ts")
    table = summaries.monthly_table(spark, work_folder(spark, "monthly"))
    first_cutoff = utc_midnight(date(2023, 11, 15))
    second_cutoff = utc_midnight(date(2023, 12, 10))
    batches = (
        ts < first_cutoff,
        (ts >= first_cutoff) & (ts < second_cutoff),
        ts >= second_cutoff,
    )
    for batch_no in (0, 1, 2, 2):
        summaries.merge_monthly_totals(
            history.filter(batches[batch_no]), table, BatchId("daily", batch_no)
        )
    return table.read().drop("day_bits")


def group_inventory_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build each group's driver inventory from the history, then upsert two report batches."""
    dataset = Dataset(spark, folder)
    catalog = dataset.catalog()
    table = summaries.inventory_table(spark, work_folder(spark, "inventory"))
    summaries.upsert_inventory(dataset.history(), table, is_new=False)
    for batch in _split_deliveries(dataset.reports()):
        summaries.upsert_inventory(flatten_handshakes(batch, catalog), table)
    return table.read()


def audited_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append three windows to the history and return the audit log."""
    dataset = Dataset(spark, folder)
    log = audit.audit_log(spark, work_folder(spark, "audit"))
    reports = dataset.reports()
    catalog = dataset.catalog()
    table = _table_with_history(dataset, catalog)
    windows = (
        ("20231218", "20240128"),
        ("20240127", "20240129"),
        ("20231201", "20231208"),
    )
    for load_no, window in enumerate(windows, 1):
        audit.append_audited(
            reports, catalog, table, DayRange.parse(*window), log, load_no
        )
    return log.read()


def nightly_document_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run three nightly loads, repeating the second, and return the documents each delivered."""
    dataset = Dataset(spark, folder)
    document_feed = feed.DocumentFeed(spark, work_folder(spark, "feed"))
    reports = dataset.reports()
    catalog = dataset.catalog()
    table = _table_with_history(dataset, catalog)
    for day in (27, 28, 28, 29):
        document_feed.load_and_deliver(reports, catalog, table, date(2024, 1, day))
    documents = document_feed.read()
    return documents.select(
        "delivered_on", "_id", *documents.drop("delivered_on", "_id").columns
    )


def archive_raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Archive three report batches by day, expire old loaded partitions, and return the rest."""
    dataset = Dataset(spark, folder)
    archive_table = archive.report_archive(spark, work_folder(spark, "lake"))
    first_batch, later_reports = _split_deliveries(dataset.reports(), date(2024, 1, 1))
    for batch_no, batch in enumerate(
        (first_batch, *_split_deliveries(later_reports, date(2024, 1, 15)))
    ):
        archive.archive_reports(batch, archive_table, BatchId("landing", batch_no))
    archive.expire_loaded_days(
        archive_table, dataset.history(), cut_off=date(2023, 12, 21)
    )
    return with_entry_totals(archive_table.read()).selectExpr(
        *("report_id", "rt", "gid", "mv", "landed_at", "dt"),
        "array_size(entries.count) AS n_entries",
        "connections",
    )


def reparse_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the stored parsed columns, flagging updated rows and rewritten partitions."""
    dataset = Dataset(spark, folder)
    table = Table(
        spark,
        work_folder(spark, "parsed"),
        f"{schemas.PARSED_HISTORY_SCHEMA}, dt DATE",
        "dt",
    )
    table.append(dataset.parsed_history().withColumn("dt", utc_day("ts")))
    stale_table = Table(
        spark, work_folder(spark, "stale"), "row_id BIGINT, is_stale BOOLEAN"
    )
    days = [
        date.fromisoformat(day)
        for day in loads.reparse(table, dataset.catalog(), stale_table)
    ]
    flags = {
        "was_stale": F.col("is_stale").isNotNull(),
        "day_rewritten": F.col("dt").isin(days),
    }
    return (
        table.read()
        .join(stale_table.read(), "row_id", "left")
        .withColumns(flags)
        .drop("is_stale")
    )
