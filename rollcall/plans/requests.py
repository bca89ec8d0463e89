"""Load entry point: validate queued requests, resolve their dates, load, and log the outcomes."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange
from rollcall.functions.dates import utc_day
from rollcall.operators.enrichment import enrich
from rollcall.operators.rollup import ROLLUP_KEYS, to_daily_rows, window_totals
from rollcall.plans.loads import first_unloaded_day, id_salt
from rollcall.session import cached, literal_frame, task_count
from rollcall.sources.table import BatchId, Table

OUTCOMES_SCHEMA = """
    request_id BIGINT, status STRING, window_start DATE, window_end DATE,
    rows_loaded BIGINT, connections BIGINT
"""

REQUESTS_PER_PASS = 100

_WRITTEN_ROWS_PER_TASK = 500_000


class RequestOutcome(NamedTuple):
    """The result of a load request, with status ``rejected``, ``empty`` or ``loaded``."""

    request_id: int
    status: str
    window_start: date | None = None
    window_end: date | None = None
    rows_loaded: int = 0
    connections: int = 0

    @property
    def window(self) -> DayRange | None:
        """The loaded date range, or None for a rejected request."""
        return self.window_end and DayRange(self.window_start, self.window_end)


@dataclass(frozen=True)
class LoadRequest:
    """Raw arguments of a request. The load is incremental unless ``default_dates`` is false."""

    request_id: int
    today: date
    default_dates: bool | None = None
    start_date: str | None = None
    end_date: str | None = None

    def window(self, resume_from: date | None) -> DayRange | None:
        """Return the requested date range, or None if a bound is missing or malformed."""
        if self.default_dates is not False:
            return DayRange(resume_from, self.today) if resume_from else None
        try:
            return DayRange.parse(self.start_date, self.end_date)
        except ValueError:
            return None


def outcome_log(spark: SparkSession, path: str) -> Table:
    """Return the log table of one :class:`RequestOutcome` per request, with its pass number."""
    return Table(spark, path, f"{OUTCOMES_SCHEMA}, pass_no BIGINT")


def run_queue(
    queue: DataFrame,
    reports: DataFrame,
    catalog: DriverCatalog,
    table: Table,
    log: Table,
    batch_size: int = REQUESTS_PER_PASS,
) -> None:
    """Process pending requests in ``request_id`` order, up to ``batch_size`` per pass.

    Each pass logs its outcomes, then appends their rows with the pass number in the batch ID. If
    a run is interrupted between these steps, recovery only needs to replay that append.
    """
    last_pass = log.read().agg(F.max("pass_no")).first()[0] or 0
    if last_pass and not table.holds(BatchId(log.path, last_pass)):
        log_entries = (
            log.read()
            .filter(F.col("pass_no") == last_pass)
            .select(*RequestOutcome._fields)
        )
        outcomes = [RequestOutcome(*row) for row in log_entries.collect()]
        windows = {outcome.window for outcome in outcomes}
        with cached(_totals_for_windows(windows, reports, catalog)) as totals:
            _append_request_totals(
                outcomes,
                totals,
                _collect_daily_counts(totals),
                catalog,
                table,
                BatchId(log.path, last_pass),
            )

    pending_requests = (
        queue.join(log.read(), "request_id", "left_anti")
        .select(
            "request_id",
            utc_day("requested_at"),
            "default_dates",
            "start_date",
            "end_date",
        )
        .orderBy("request_id")
    )
    for pass_no, rows in enumerate(
        batched(pending_requests.toLocalIterator(), batch_size), last_pass + 1
    ):
        _run_pass(
            [LoadRequest(*row) for row in rows], reports, catalog, table, log, pass_no
        )


def _run_pass(
    requests: Sequence[LoadRequest],
    reports: DataFrame,
    catalog: DriverCatalog,
    table: Table,
    log: Table,
    pass_no: int,
) -> None:
    """Append the rows for a batch of requests as if the requests ran sequentially.

    A day's rollup is the same for every request, so the batch needs only one read of the reports
    and one write. Daily row counts determine where each request resumes.
    """
    resume_from = (
        first_unloaded_day(table) or reports.agg(utc_day("min(rt)")).first()[0]
    )
    # The resume point only moves forward, so these windows cover every day that can be loaded.
    windows = {request.window(resume_from) for request in requests}
    with cached(_totals_for_windows(windows, reports, catalog)) as totals:
        daily_counts = _collect_daily_counts(totals)
        outcomes = list(_resolve_outcomes(requests, resume_from, daily_counts))
        batch = BatchId(log.path, pass_no)
        log_entries = literal_frame(table.spark, outcomes, OUTCOMES_SCHEMA).coalesce(1)
        log.append(log_entries.withColumn("pass_no", F.lit(pass_no)), batch)
        _append_request_totals(outcomes, totals, daily_counts, catalog, table, batch)


def _collect_daily_counts(totals: DataFrame) -> list[Row]:
    """Collect the row count ``n`` and connection count ``c`` per day ``dt``, oldest first."""
    daily_counts = totals.groupBy("dt").agg(
        F.count("*").alias("n"), F.sum("c").alias("c")
    )
    return sorted(daily_counts.collect())


def _bounding_range(windows: Collection[DayRange]) -> DayRange:
    starts = (window.start for window in windows)
    ends = (window.end for window in windows)
    return DayRange(min(starts, default=date.max), max(ends, default=date.max))


def _totals_for_windows(
    windows: set[DayRange | None], reports: DataFrame, catalog: DriverCatalog
) -> DataFrame:
    windows = windows - {None}
    in_any_window = reduce(
        operator.or_, (window.covers("rt") for window in windows), F.lit(False)
    )
    return window_totals(
        reports.filter(in_any_window), catalog, _bounding_range(windows)
    )


def _append_request_totals(
    outcomes: Sequence[RequestOutcome],
    totals: DataFrame,
    days: list[Row],
    catalog: DriverCatalog,
    table: Table,
    batch: BatchId,
) -> None:
    """Append each row of ``totals`` once for every request whose window covers its day."""
    request_windows = {
        outcome.request_id: outcome.window
        for outcome in outcomes
        if outcome.rows_loaded
    }
    matching_ids = [
        F.when(window.covers_day("dt"), request_id)
        for request_id, window in request_windows.items()
    ]
    request_totals = enrich(
        _repartition_for_write(totals, days, request_windows.values()), catalog
    ).withColumn(
        "request_id",
        F.explode(F.array_compact(F.array(matching_ids).cast("array<bigint>"))),
    )
    rows = to_daily_rows(
        request_totals,
        id_salt(table, _bounding_range(request_windows.values())),
        "request_id",
    )
    table.append(rows, batch, clustered=True)


def _repartition_for_write(
    totals: DataFrame, days: list[Row], windows: Collection[DayRange]
) -> DataFrame:
    """Repartition the totals into contiguous date ranges with balanced, bounded output sizes.

    Each task sorts its entire output. Rows are exploded per request only after this shuffle, so
    Spark's partition sizing cannot account for the fan-out. Each day is therefore weighted by its
    row count times the number of windows that cover it.
    """
    when_clauses, n_rows = [], 0
    for day in days:
        if n_day_rows := day.n * sum(day.dt in window for window in windows):
            when_clauses.append(
                f"WHEN DATE '{day.dt}' THEN {n_rows} + pmod(key_hash, {n_day_rows})"
            )
            n_rows += n_day_rows
    if not when_clauses:
        return totals
    n_partitions = task_count(totals.sparkSession, n_rows, _WRITTEN_ROWS_PER_TASK)
    partition_id = F.expr(
        f"int(CASE dt {' '.join(when_clauses)} ELSE 0 END * {n_partitions} DIV {n_rows})"
    )
    hashed_totals = totals.withColumn("key_hash", F.xxhash64(*ROLLUP_KEYS))
    return hashed_totals.repartitionById(n_partitions, partition_id).drop("key_hash")


def _resolve_outcomes(
    requests: Sequence[LoadRequest], resume_from: date | None, days: list[Row]
) -> Iterator[RequestOutcome]:
    """Yield each request's outcome from the daily counts in ``days``."""
    for request in requests:
        window = request.window(resume_from)
        if window is None:
            yield RequestOutcome(request.request_id, "rejected")
            continue
        loaded_days = [day for day in days if day.dt in window]
        status = "empty" if window.is_empty else "loaded"
        counts = sum(day.n for day in loaded_days), sum(day.c for day in loaded_days)
        yield RequestOutcome(
            request.request_id, status, window.start, window.end, *counts
        )
        if loaded_days:
            resume_from = max(
                resume_from, max(day.dt for day in loaded_days) + timedelta(1)
            )
