"""Incrementally maintained summary tables: monthly totals and a driver inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_day, utc_month
from rollcall.sources.table import BatchId, Table

# ``day_bits`` is a bitmask of the month's active days, so distinct day counts can be merged.
MONTHLY_SCHEMA = """
    month_start DATE, gid STRING, d STRING, dv STRING, sv STRING,
    c BIGINT, active_days INT, first_ts TIMESTAMP, last_ts TIMESTAMP, day_bits BIGINT
"""

INVENTORY_SCHEMA = """
    gid STRING, d STRING, first_seen TIMESTAMP, last_seen TIMESTAMP,
    dv STRING, p STRING, os STRING, sv STRING, is_new BOOLEAN
"""

_ENVIRONMENT_COLUMNS = ("dv", "p", "os", "sv")


def monthly_table(spark: SparkSession, path: str) -> Table:
    """Return the month-partitioned table of totals per group, driver version and server version."""
    return Table(spark, path, MONTHLY_SCHEMA, partition_by="month_start")


def merge_monthly_totals(daily: DataFrame, table: Table, batch: BatchId) -> list[str]:
    """Merge a batch of daily rows into the monthly totals. Idempotent per batch ID."""
    rows = daily.withColumns(
        {"month_start": utc_month("ts"), "dt": utc_day("ts")}
    ).selectExpr(
        "*", "ts AS first_ts", "ts AS last_ts", "shiftleft(1L, day(dt)) AS day_bits"
    )
    return table.upsert(_aggregate_monthly(rows), _aggregate_monthly, batch)


def _aggregate_monthly(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("month_start", "gid", "d", "dv", "sv")
        .agg(
            F.sum("c").alias("c"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.bit_or("day_bits").alias("day_bits"),
        )
        .withColumn("active_days", F.bit_count("day_bits"))
    )


def inventory_table(spark: SparkSession, path: str) -> Table:
    """Return the table of the latest version, platform, OS and server per group and driver."""
    return Table(spark, path, INVENTORY_SCHEMA)


def upsert_inventory(usage: DataFrame, table: Table, is_new: bool = True) -> None:
    """Upsert daily rows or flattened handshakes into the inventory.

    The record with the latest timestamp is kept, so upserts are idempotent and independent of
    batch order. A (group, driver) pair stays flagged as new until it is upserted with ``is_new``
    set to false, as is done for the stored history.
    """
    environments = (
        usage.filter("gid IS NOT NULL")
        .groupBy("gid", "d", *_ENVIRONMENT_COLUMNS)
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )
    table.upsert(environments.withColumn("is_new", F.lit(is_new)), _aggregate_inventory)


def _aggregate_inventory(setups: DataFrame) -> DataFrame:
    return (
        setups.groupBy("gid", "d")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct("last_seen", *_ENVIRONMENT_COLUMNS)).alias("latest"),
            F.every("is_new").alias("is_new"),
        )
        .select("gid", "d", "first_seen", "latest.*", "is_new")
    )
