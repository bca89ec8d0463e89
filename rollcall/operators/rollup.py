"""The daily rollup: connections per day, group, driver, platform, OS and server version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange
from rollcall.functions.measures import total
from rollcall.operators.enrichment import enrich
from rollcall.operators.handshakes import (
    flatten_handshakes,
    filter_reports_by_window,
    with_calendar_parts,
)

ROLLUP_KEYS = ("dt", "d", "dv", "gid", "os", "osa", "osv", "p", "sv")

_MAX_FILES_PER_TASK = 3


def daily_totals(handshakes: DataFrame, count: str = "count") -> DataFrame:
    """Aggregate by ``ROLLUP_KEYS`` to get the latest timestamp ``ts`` and the total count ``c``.

    Map-side partial aggregation keeps high-volume groups from skewing the shuffle.
    Pass ``count="c"`` to re-aggregate existing totals.
    """
    return handshakes.groupBy(*ROLLUP_KEYS).agg(
        F.max("ts").alias("ts"), total(count).alias("c")
    )


def window_totals(
    reports: DataFrame, catalog: DriverCatalog, window: DayRange
) -> DataFrame:
    """Compute daily totals for catalog drivers from the reports in the window."""
    return daily_totals(
        flatten_handshakes(filter_reports_by_window(reports, window), catalog)
    )


def with_row_id(totals: DataFrame, *salt: int | str) -> DataFrame:
    """Add ``_id``, a deterministic hash of the row's keys and ``salt``, as 24 hex digits.

    IDs are stable across task retries. Loads that may repeat existing keys pass numbers or column
    names as salt. Each field is length-prefixed, so distinct keys never share a hash input.
    """
    casts = (f"string({field})" for field in (*ROLLUP_KEYS, *salt))
    encoded = ", ".join(
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')" for expr in casts
    )
    return totals.withColumn("_id", F.expr(f"left(sha2(concat({encoded}), 256), 24)"))


def to_daily_rows(enriched_totals: DataFrame, *salt: int | str) -> DataFrame:
    """Convert enriched totals to the daily table schema, adding row IDs and calendar columns.

    The OS version is dropped, but rows that differ only by OS version are not merged.
    """
    df = with_calendar_parts(with_row_id(enriched_totals, *salt))
    return df.selectExpr(*StructType.fromDDL(schemas.DAILY_SCHEMA).names)


def roll_up(
    reports: DataFrame, catalog: DriverCatalog, window: DayRange, *salt: int | str
) -> DataFrame:
    """Roll up a window of raw reports into daily table rows, ready for a date-partitioned write.

    A window of a few days needs one shuffle. Longer windows are also rebalanced by date, or each
    task would write a small file for every day. Platforms are parsed last, once per output
    row rather than once per handshake.
    """
    totals = window_totals(reports, catalog, window)
    if window.start is None or (window.end - window.start).days > _MAX_FILES_PER_TASK:
        totals = totals.hint("rebalance", "dt")
    return to_daily_rows(enrich(totals, catalog), *salt)
