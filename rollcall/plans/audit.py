"""Audited loads that record row counts and parse failures in an audit table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange
from rollcall.functions.measures import sum_columns
from rollcall.operators.rollup import roll_up
from rollcall.plans.loads import LoadSummary, id_salt, write_load
from rollcall.session import cached, literal_frame
from rollcall.sources.table import BatchId, Table

_AUDIT_ENTRY_SCHEMA = (
    "kind STRING, d STRING, p STRING, n_rows BIGINT, connections BIGINT"
)
_ALWAYS_LOGGED_KINDS = ("written", "parsed", "no_rule")


def audit_log(spark: SparkSession, path: str) -> Table:
    """Return the table that stores :func:`build_audit_entries` output by load number."""
    return Table(spark, path, f"load_no INT, {_AUDIT_ENTRY_SCHEMA}")


def next_load_no(audit_table: Table) -> int:
    """Return the highest logged load number plus one, or 1 if the audit table is empty."""
    return (audit_table.read().agg(F.max("load_no")).first()[0] or 0) + 1


def append_audited(
    reports: DataFrame,
    catalog: DriverCatalog,
    table: Table,
    window: DayRange,
    audit_table: Table,
    load_no: int,
) -> LoadSummary:
    """Append a window's rollup and its audit entries, computing the rollup once for both.

    Rerunning with the same ``load_no`` is idempotent for both tables.
    """
    batch = BatchId(audit_table.path, load_no)
    with cached(roll_up(reports, catalog, window, id_salt(table, window))) as daily:
        summary = write_load(daily, partial(table.append, batch=batch), window)
        audit_table.append(
            build_audit_entries(daily).withColumn("load_no", F.lit(load_no)), batch
        )
    return summary


def build_audit_entries(daily: DataFrame) -> DataFrame:
    """Count rows and connections in total (``kind = 'written'``) and by parse status.

    Rows without a platform are grouped by driver, and parse errors by driver and platform string.
    """
    detail_sql = """
        parse_status, if(parse_status IN ('error', 'no_platform'), d, NULL),
        if(parse_status = 'error', p, NULL)
    """
    entries = daily.selectExpr(
        f"stack(2, 'written', NULL, NULL, {detail_sql}) AS (kind, d, p)",
        "1 n_rows",
        "c connections",
    )
    zero_counts = [(kind, None, None, 0, 0) for kind in _ALWAYS_LOGGED_KINDS]
    return (
        entries.unionByName(
            literal_frame(daily.sparkSession, zero_counts, _AUDIT_ENTRY_SCHEMA)
        )
        .groupBy("kind", "d", "p")
        .agg(*sum_columns("n_rows", "connections"))
    )
