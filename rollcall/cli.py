"""Load, export and report on the daily table of database client connections."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange, parse_day
from rollcall.plans import archive, audit, feed, loads, slices
from rollcall.registry import STREAM_JOBS, TABLE_REPORTS, all_queries
from rollcall.session import build_session
from rollcall.sources.dataset import read_catalog, read_history, read_reports
from rollcall.sources.documents import write_documents
from rollcall.sources.exports import (
    IngestTables,
    quarantine_table,
    read_export_lines,
    parse_valid_reports,
)
from rollcall.sources.table import BatchId, Table


def _load_catalog(spark: SparkSession, options: Namespace) -> DriverCatalog:
    return (
        read_catalog(spark, options.catalog)
        if options.catalog
        else DriverCatalog.of(spark)
    )


def _read_raw_reports(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.format == "json":
        quarantine = (
            quarantine_table(spark, options.quarantine) if options.quarantine else None
        )
        return parse_valid_reports(
            read_export_lines(spark, options.reports), quarantine
        )
    if options.format == "ingested":
        return _require_existing_table(
            IngestTables.at(spark, options.reports).reports
        ).read()
    return read_reports(spark, options.reports)


def _read_daily_table(spark: SparkSession, options: Namespace) -> DataFrame:
    if not options.table:
        raise SystemExit(
            "this job compares the feed with the daily table: give --table"
        )
    return _require_existing_table(loads.daily_table(spark, options.table)).read()


def _require_existing_table(table: Table) -> Table:
    """Open a table for reading, or exit if it does not exist.

    A mistyped path must not be treated as empty input, especially in an overwriting backfill.
    """
    reader = table.for_reading()
    if not reader.exists():
        raise SystemExit(f"there is no table at {table.path}")
    return reader


def _resolve_job_inputs(
    job: Callable, spark: SparkSession, options: Namespace
) -> dict[str, object]:
    """Resolve the inputs of a report or streaming job from its parameter names."""
    readers = {
        "catalog": _load_catalog,
        "daily": _read_daily_table,
        "history": _read_daily_table,
    }
    job_params = inspect.signature(job).parameters
    return {
        name: read(spark, options)
        for name, read in readers.items()
        if name in job_params
    }


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Initialize the daily table from a legacy loader's Parquet data."""
    table = loads.daily_table(spark, options.table)
    loads.import_history(
        read_history(spark, options.history), _load_catalog(spark, options), table
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Append all complete days after the last loaded day."""
    table = loads.daily_table(spark, options.table)
    load_args = (
        _read_raw_reports(spark, options),
        _load_catalog(spark, options),
        table,
        options.today,
    )
    if options.feed:
        feed.DocumentFeed(spark, options.feed).load_and_deliver(*load_args)
    else:
        loads.load_new_days(*load_args)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a date range, overwriting its existing rows by default."""
    table = loads.daily_table(spark, options.table)
    window = DayRange(options.start, options.end)
    load_args = (
        _read_raw_reports(spark, options),
        _load_catalog(spark, options),
        table,
        window,
    )
    if options.append:
        loads.append_window(*load_args)
    elif options.audit_log:
        audit_log = audit.audit_log(spark, options.audit_log)
        audit.append_audited(*load_args, audit_log, audit.next_load_no(audit_log))
    elif options.journal:
        slices.load_in_slices(*load_args, slices.slice_journal(spark, options.journal))
    else:
        loads.replace_window(*load_args)


def _reparse(spark: SparkSession, options: Namespace) -> None:
    """Reparse the stored platform strings after a rule or catalog change."""
    days = loads.reparse(
        loads.daily_table(spark, options.table), _load_catalog(spark, options)
    )
    print(f"rewrote {len(days)} days")


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show the high-water mark and what the next load would do."""
    table = loads.daily_table(spark, options.table).for_reading()
    loads.describe_next_load(table.read(table.days()[-1:]), options.today).show(
        truncate=False
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the daily table, or a date range of it, to a new folder of JSON documents."""
    table = _require_existing_table(loads.daily_table(spark, options.table))
    write_documents(
        table.read(table.days(DayRange(options.start, options.end))), options.output
    )


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Archive a batch of raw reports, partitioned by day so that loads read only their window."""
    archive_table = archive.report_archive(spark, options.archive)
    archive.archive_reports(
        read_reports(spark, options.reports), archive_table, BatchId(options.reports)
    )


def _expire(spark: SparkSession, options: Namespace) -> None:
    """Remove old archive partitions that are already loaded into the daily table."""
    archive_table = archive.report_archive(spark, options.archive)
    days = archive.expire_loaded_days(
        archive_table, _read_daily_table(spark, options), options.before
    )
    print(f"expired {len(days)} days")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    job_factory = STREAM_JOBS[options.job]
    job = job_factory(
        spark, options.folder, **_resolve_job_inputs(job_factory, spark, options)
    )
    job.start(options.inbox, options.every, options.max_files).awaitTermination()


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run an audit or a usage report on the daily table."""
    report = TABLE_REPORTS[options.name]
    _write_or_show(report(**_resolve_job_inputs(report, spark, options)), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a dataset folder."""
    _write_or_show(all_queries()[options.name](spark, options.data), options)


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:28} {inspect.getdoc(query)}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rollcall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    date_kwargs = {"type": parse_day, "metavar": "YYYYMMDD"}
    table, catalog, reports, today, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    table.add_argument("--table", required=True, help="folder of the daily table")
    catalog.add_argument(
        "--catalog", help="Parquet table of d and family; default: built in"
    )
    reports.add_argument(
        "--reports", required=True, help="file or folder of raw reports"
    )
    reports.add_argument(
        "--format",
        choices=("parquet", "json", "ingested"),
        default="parquet",
        help="Parquet, JSON lines, or the folder of the ingest stream",
    )
    reports.add_argument(
        "--quarantine", help="table for bad JSON lines; without it they fail"
    )
    today.add_argument(
        "--today", **date_kwargs, help="the unfinished day; default: today in UTC"
    )
    output.add_argument(
        "--output", help="new Parquet folder; default: show the first rows"
    )

    adopt_cmd = add_command("adopt", _adopt, table, catalog)
    adopt_cmd.add_argument(
        "--history", required=True, help="Parquet rows of the earlier loader"
    )

    load_cmd = add_command("load", _load, reports, table, catalog, today)
    load_cmd.add_argument(
        "--feed", help="also deliver the new days as documents in this folder"
    )

    backfill_cmd = add_command("backfill", _backfill, reports, table, catalog)
    backfill_cmd.add_argument("--start", required=True, **date_kwargs)
    backfill_cmd.add_argument(
        "--end", required=True, **date_kwargs, help="the first day not to load"
    )
    mode_group = backfill_cmd.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--append", action="store_true", help="keep the stored rows as well"
    )
    mode_group.add_argument(
        "--audit-log", help="append, and log what was written in this table"
    )
    mode_group.add_argument(
        "--journal", help="load in restartable slices, recorded in this folder"
    )

    add_command("reparse", _reparse, table, catalog)
    add_command("status", _status, table, today)

    export_cmd = add_command("export", _export, table)
    export_cmd.add_argument("--output", required=True)
    export_cmd.add_argument(
        "--start", **date_kwargs, help="default: the first stored day"
    )
    export_cmd.add_argument(
        "--end", **date_kwargs, default=date.max, help="the first day not to export"
    )

    archive_cmd = add_command("archive", _archive)
    archive_cmd.add_argument(
        "--reports", required=True, help="Parquet reports, filed once per path"
    )
    archive_cmd.add_argument("--archive", required=True, help="folder of the archive")

    expire_cmd = add_command("expire", _expire, table)
    expire_cmd.add_argument("--archive", required=True, help="folder of the archive")
    expire_cmd.add_argument(
        "--before", required=True, **date_kwargs, help="the first day that always stays"
    )

    stream_cmd = add_command("stream", _stream, catalog)
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument("--inbox", required=True, help="folder in which files land")
    stream_cmd.add_argument(
        "--folder", required=True, help="folder of the job's tables and progress"
    )
    stream_cmd.add_argument(
        "--table", help="daily table, for the jobs that compare with the past"
    )
    stream_cmd.add_argument("--every", help="keep watching, such as every '5 minutes'")
    stream_cmd.add_argument("--max-files", type=int, help="most files in one batch")

    add_command("report", _report, table, catalog, output).add_argument(
        "name", choices=TABLE_REPORTS
    )

    query_cmd = add_command("query", _query, output)
    query_cmd.add_argument("name", choices=all_queries(), metavar="NAME")
    query_cmd.add_argument("--data", required=True, help="folder with the input tables")

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Exit on invalid arguments before starting Spark or writing any data."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    if options.command == "list":
        _list_queries()
    else:
        options.run(spark or build_session(), options)
