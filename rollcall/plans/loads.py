"""Daily table loads: window appends, incremental loads and idempotent reloads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.catalog import DriverCatalog
from rollcall.day_range import SLICE_DAYS, DayRange, utc_today
from rollcall.functions.dates import utc_day
from rollcall.functions.measures import total
from rollcall.functions.platform_rules import PARSED_COLUMNS
from rollcall.operators.enrichment import PARSE_STATUSES, enrich
from rollcall.operators.handshakes import flatten_handshakes
from rollcall.operators.rollup import ROLLUP_KEYS, daily_totals, roll_up
from rollcall.sources.exports import decoded_lines
from rollcall.sources.table import BatchId, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSummary:
    """Load metrics: days written as ISO dates, and row counts in total and by ``parse_status``."""

    window: DayRange
    days: list[str] = field(default_factory=list)
    rows: int = 0
    connections: int = 0
    by_status: Mapping[str, int] = field(
        default_factory=lambda: dict.fromkeys(PARSE_STATUSES, 0)
    )


def daily_table(spark: SparkSession, path: str) -> Table:
    """Return the enriched daily table at ``path``, partitioned by date."""
    return Table(spark, path, schemas.DAILY_SCHEMA, partition_by="dt")


def keyed_daily_table(spark: SparkSession, path: str) -> Table:
    """Return an enriched daily table that keeps the OS version, so rows can be merged by key."""
    return Table(spark, path, schemas.KEYED_DAILY_SCHEMA, partition_by="dt")


def import_history(
    history: DataFrame, catalog: DriverCatalog, table: Table
) -> list[str]:
    """Backfill the table's missing days from a legacy loader's rows, preserving their IDs."""
    missing = history.withColumn("dt", utc_day("ts")).filter(
        ~F.col("dt").isin(table.days())
    )
    return table.append(
        enrich(missing.hint("rebalance", "dt"), catalog), clustered=True
    )


def append_window(
    reports: DataFrame, catalog: DriverCatalog, table: Table, window: DayRange
) -> LoadSummary:
    """Append the window's rollup, even for days that are already loaded.

    The window is written in one job and one commit, so a failure before the commit leaves no gap
    below the high-water mark. If the job is killed mid-commit, recover with :func:`replace_window`.
    """
    daily = roll_up(reports, catalog, window, id_salt(table, window))
    return write_load(daily, partial(table.append, clustered=True), window)


def replace_window(
    reports: DataFrame, catalog: DriverCatalog, table: Table, window: DayRange
) -> LoadSummary:
    """Overwrite the window's partitions with a recomputed rollup.

    Late reports are included, days without reports are cleared, and reruns are idempotent.
    """
    write = partial(table.replace, partitions=table.days(window), clustered=True)
    return write_load(roll_up(reports, catalog, window), write, window)


def id_salt(table: Table, window: DayRange) -> str:
    """Build a SQL expression that maps each ``dt`` in the window to its current row count.

    The count grows with every append, so IDs salted with it never repeat.
    """
    days = table.days(window)
    if not days:
        return "0"
    row_counts = table.read(days).groupBy("dt").count().collect()
    branches = " ".join(f"WHEN DATE '{day}' THEN {count}" for day, count in row_counts)
    return f"CASE dt {branches} ELSE 0 END"


def write_load(
    df: DataFrame, write: Callable[[DataFrame], list[str]], window: DayRange
) -> LoadSummary:
    """Write a window's rows and log metrics observed during the write, avoiding a second pass."""
    if window.is_empty:
        log.info("nothing to load: %s holds no day", window)
        return LoadSummary(window)
    observation = Observation()
    by_status = (
        F.count_if(F.col("parse_status") == name).alias(name) for name in PARSE_STATUSES
    )
    days = write(df.observe(observation, total("c").alias("connections"), *by_status))
    if not days:
        log.warning("the reports give no rows for %s; check the feed", window)
        return LoadSummary(window)
    counts = observation.get
    connections = counts.pop("connections")
    summary = LoadSummary(window, days, sum(counts.values()), connections, counts)
    log.info(
        "loaded %d rows with %d connections for %s", summary.rows, connections, window
    )
    log.log(
        logging.WARNING if counts["error"] else logging.INFO,
        "platform texts: %s",
        counts,
    )
    return summary


def first_unloaded_day(table: Table) -> date | None:
    """Return the day after the high-water mark, using the latest partition to avoid a scan."""
    days = table.days()
    return days[-1] + timedelta(1) if days else None


def load_new_days(
    reports: DataFrame, catalog: DriverCatalog, table: Table, today: date | None = None
) -> LoadSummary:
    """Append every complete day after the high-water mark, or all of them if the table is empty.

    Use :func:`replace_window` to include reports that arrive after their day was loaded.
    """
    window = DayRange(first_unloaded_day(table), today or utc_today())
    return append_window(reports, catalog, table, window)


def reparse(
    table: Table, catalog: DriverCatalog, change_log: Table | None = None
) -> list[str]:
    """Apply updated rules or families to stored rows, rewriting only the affected partitions.

    Does not need the raw reports, which may have expired. If ``change_log`` is given, the changed
    rows are also appended to it, projected to its schema. Returns the days written.
    """
    parsed_struct = F.struct(*PARSED_COLUMNS, "parse_status")

    def reparse_and_flag_stale(days: list[str] | None) -> DataFrame:
        reparsed = enrich(table.read(days).withColumn("stored", parsed_struct), catalog)
        return reparsed.withColumn("is_stale", F.col("stored") != parsed_struct)

    days = table.partitions_of(reparse_and_flag_stale(None).filter("is_stale"))
    if not days:
        return []
    if change_log is not None:
        change_log.append(reparse_and_flag_stale(days).filter("is_stale"))
    return table.replace(reparse_and_flag_stale(days), days, clustered=True)


def load_exports(
    lines: DataFrame,
    catalog: DriverCatalog,
    table: Table,
    quarantine: Table,
    batch: BatchId,
) -> list[str]:
    """Idempotently upsert a batch of JSON export lines into a keyed daily table, coercing types.

    Lines that are not JSON objects with a valid timestamp are appended to ``quarantine``.
    Rewrites only the affected partitions and returns their dates.
    """
    with decoded_lines(lines, all_texts=False) as decoded:
        quarantine.append(decoded.filter("rt IS NULL"), batch)
        # A handshake is a partial total, so one aggregation both sums the batch and merges it in.
        changes = flatten_handshakes(decoded, catalog).selectExpr(
            *ROLLUP_KEYS, "ts", "count AS c"
        )
        merge_totals = partial(add_up_totals, catalog=catalog)
        return table.upsert(changes, merge_totals, batch, from_cache=True)


def add_up_totals(totals: DataFrame, catalog: DriverCatalog) -> DataFrame:
    """Aggregate partial daily totals into one enriched row per key for a keyed daily table."""
    return enrich(daily_totals(totals, "c"), catalog).drop("family")


def get_high_water_mark(daily: DataFrame) -> DataFrame:
    """Return one row with the latest ``ts`` as ``high_water_mark``, null if there are no rows."""
    return daily.agg(F.max("ts").alias("high_water_mark"))


def describe_next_load(
    daily: DataFrame, today: date | None = None, slice_days: int = SLICE_DAYS
) -> DataFrame:
    """Return one row with the high-water mark and the next load's window and size."""
    pending_days = F.datediff("window_end", "window_start")
    return (
        get_high_water_mark(daily)
        .withColumn("window_start", F.date_add(utc_day("high_water_mark"), 1))
        .withColumn("window_end", F.lit(today or utc_today()))
        .withColumn("n_days", F.when(pending_days < 0, 0).otherwise(pending_days))
        .withColumn("n_slices", F.ceil(F.col("n_days") / slice_days).cast("int"))
    )
