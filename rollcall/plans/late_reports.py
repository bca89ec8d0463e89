"""Merge late-arriving reports into daily totals without reprocessing on-time reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.catalog import DriverCatalog
from rollcall.operators.handshakes import days_late, flatten_handshakes
from rollcall.operators.rollup import ROLLUP_KEYS, daily_totals
from rollcall.sources.table import BatchId, Table

MERGED_TOTALS_SCHEMA = f"{schemas.TOTALS_SCHEMA}, late_c BIGINT, change_kind STRING"


def merged_totals_table(spark: SparkSession, path: str) -> Table:
    """Return the date-partitioned totals table that tracks each row's late-arriving count."""
    return Table(spark, path, MERGED_TOTALS_SCHEMA, partition_by="dt")


def load_on_time(reports: DataFrame, catalog: DriverCatalog, table: Table) -> list[str]:
    """Initialize the table from reports that arrived on their event date."""
    totals = daily_totals(flatten_handshakes(reports.filter(days_late() == 0), catalog))
    rows = totals.withColumns({"late_c": F.lit(0), "change_kind": F.lit("unchanged")})
    return table.append(rows, BatchId("on time"))


def merge_late(
    reports: DataFrame, catalog: DriverCatalog, table: Table, batch: BatchId
) -> list[str]:
    """Upsert a batch's late reports into the daily totals. Duplicate batches are skipped."""
    totals = daily_totals(flatten_handshakes(reports.filter(days_late() > 0), catalog))
    changes = totals.withColumns(
        {"late_c": F.col("c"), "change_kind": F.lit("inserted")}
    )
    return table.upsert(changes, _merge_totals, batch)


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ROLLUP_KEYS).agg(
        F.max("ts").alias("ts"),
        F.sum("c").alias("c"),
        F.sum("late_c").alias("late_c"),
        F.when(F.every(F.col("change_kind") == "unchanged"), "unchanged")
        .when(F.every(F.col("change_kind") == "inserted"), "inserted")
        .otherwise("updated")
        .alias("change_kind"),
    )
