"""Streaming connection rollups: running daily, finalized daily and hourly totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.catalog import DriverCatalog
from rollcall.functions.dates import day_literal, utc_day, utc_hour
from rollcall.functions.measures import sum_columns, total
from rollcall.operators.enrichment import enrich
from rollcall.operators.handshakes import (
    days_late,
    explode_entries_outer,
    flatten_handshakes,
)
from rollcall.operators.rollup import daily_totals
from rollcall.plans.loads import add_up_totals, first_unloaded_day, keyed_daily_table
from rollcall.session import cached
from rollcall.sources.table import BatchId
from rollcall.streaming.job import StreamJob

_DRIVER_TOTALS_SCHEMA = "d STRING, connections BIGINT, n_entries BIGINT"
_OPEN_DAYS_SCHEMA = f"dt DATE, gid STRING, {_DRIVER_TOTALS_SCHEMA}"
_CLOSED_DAYS_SCHEMA = f"dt DATE, {_DRIVER_TOTALS_SCHEMA}, n_groups BIGINT"
_HOURLY_SCHEMA = f"hour_start TIMESTAMP, {_DRIVER_TOTALS_SCHEMA}, n_reports BIGINT"


class DailyRollup(StreamJob):
    """Maintains an enriched daily rollup, including late reports and the current partial day.

    Each batch writes only its own partial aggregates, so a late report does not force a partition
    rewrite. Sums over the table are always correct. Rows with the same key are merged on read, and
    compacted once a day has accumulated many batches.
    """

    reads = schemas.EXPORTED_REPORTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, catalog: DriverCatalog):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.daily = keyed_daily_table(spark, f"{folder}/daily")

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        totals_df = daily_totals(flatten_handshakes(rows, self.catalog))
        self.daily.accumulate(enrich(totals_df, self.catalog), batch, self._add_up)

    def _add_up(self, totals_df: DataFrame) -> DataFrame:
        return add_up_totals(totals_df, self.catalog)

    def result(self) -> DataFrame:
        return self._add_up(self.daily.read())


class ClosedDays(StreamJob):
    """Publishes each day's driver totals once, ``grace_days`` after the day ends.

    The watermark follows the latest ``landed_at``, so an incorrect ``rt`` cannot close a day early.
    Reports that arrive after their day has closed are written to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DriverCatalog,
        grace_days: int = 2,
    ):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.grace_days = grace_days
        self.published = self.table("published", _CLOSED_DAYS_SCHEMA, "dt")
        self.open_days = self.table("open_days", _OPEN_DAYS_SCHEMA)
        self.late = self.table("late", schemas.REPORTS_SCHEMA)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        # Published days must not change, even if reports are processed out of arrival order.
        first_unpublished = first_unloaded_day(self.published) or date.min
        is_late = (days_late() > self.grace_days) | (
            utc_day("rt") < day_literal(first_unpublished)
        )
        self.late.accumulate(rows.filter(is_late), batch)

        with cached(self._tally(rows, is_late)) as totals_df:
            max_arrival_day = utc_day("max(landed_at)")
            watermark = (
                totals_df.agg(F.date_sub(max_arrival_day, self.grace_days)).first()[0]
                or date.min
            )
            is_open = F.col("dt") >= day_literal(max(watermark, first_unpublished))
            closed_grouped = totals_df.filter(~is_open).groupBy("dt", "d")
            agg_exprs = *sum_columns("connections", "n_entries"), F.count("gid").alias(
                "n_groups"
            )
            self.published.append(closed_grouped.agg(*agg_exprs), batch)
            self.open_days.replace(totals_df.filter(is_open), batch=batch)

    def _tally(self, rows: DataFrame, is_late: Column) -> DataFrame:
        """Merge the batch with the open days' totals by day, group and driver.

        Excluded entries still advance the watermark, so they are kept as one row with null keys.
        """
        is_included = F.col("family").isNotNull() & F.col("rt").isNotNull() & ~is_late
        key = F.when(is_included, F.struct(utc_day("rt").alias("dt"), "gid", "d"))
        entries_df = (
            self.catalog.with_family(explode_entries_outer(rows, "d", "count"))
            .select(key.alias("key"), "count", "landed_at")
            .selectExpr("key.*", "count AS connections", "1 AS n_entries", "landed_at")
        )
        return (
            self.open_days.read()
            .unionByName(entries_df, allowMissingColumns=True)
            .groupBy("dt", "gid", "d")
            .agg(
                *sum_columns("connections", "n_entries"),
                F.max("landed_at").alias("landed_at"),
            )
        )

    def result(self) -> DataFrame:
        return self.published.read()


class HourlyConnections(StreamJob):
    """Maintains hourly connection totals per driver, deduplicated by ``report_id``.

    Duplicates of a report share its event time, so processed IDs are partitioned by day and each
    batch is checked against only its own days, however far apart the duplicates arrive.
    """

    reads = """
        report_id BIGINT, rt TIMESTAMP,
        entries ARRAY<STRUCT<count: BIGINT, raw: STRUCT<driver: STRUCT<name: STRING>>>>
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: DriverCatalog):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.hours = self.table("hours", _HOURLY_SCHEMA)
        self.counted = self.table("counted", "report_id BIGINT, dt DATE", "dt")

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        per_report_df = (
            flatten_handshakes(rows, self.catalog, "count", "position")
            .select("report_id", "position", "dt", "ts", "d", "count")
            .distinct()
            .groupBy("report_id", "dt", utc_hour("ts").alias("hour_start"), "d")
            .agg(total("count").alias("connections"), F.count("*").alias("n_entries"))
            .withColumn("n_reports", F.lit(1))
        )
        with cached(per_report_df):
            new_df = per_report_df.join(
                self._copies_among(per_report_df), "report_id", "left_anti"
            )
            # Commit the IDs last, or a failure between the two writes would lose the counts.
            self.hours.upsert(_aggregate_hourly(new_df), _aggregate_hourly, batch)
            self.counted.accumulate(new_df.select("report_id", "dt").distinct(), batch)

    def _copies_among(self, reports_df: DataFrame) -> DataFrame:
        """Return the batch's report IDs that have already been processed.

        The batch is the build side of the join, which Spark broadcasts if it is small enough. The
        stored IDs for its days are then scanned but not shuffled.
        """
        processed_ids_df = self.counted.read(self.counted.partitions_of(reports_df))
        return processed_ids_df.join(
            reports_df.select("report_id"), "report_id", "left_semi"
        )

    def result(self) -> DataFrame:
        return self.hours.read()


def _aggregate_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "d").agg(
        *sum_columns("connections", "n_entries", "n_reports")
    )
