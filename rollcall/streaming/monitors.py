"""Streaming monitors for new driver versions, connection spikes and platform format drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rollcall.catalog import DriverCatalog
from rollcall.functions.dates import utc_day
from rollcall.functions.measures import sum_columns, total
from rollcall.operators.enrichment import enrich
from rollcall.operators.handshakes import flatten_handshakes
from rollcall.operators.timeline import last_day
from rollcall.session import cached
from rollcall.sources.table import BatchId
from rollcall.streaming.job import StreamJob

# The history is aggregated during a job's first batch and never read again.
_HISTORY_BATCH = BatchId("history")

_VERSION_REGISTRY_SCHEMA = """
    d STRING, dv STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, first_gid STRING,
    n_entries BIGINT
"""

_GROUP_DAYS_SCHEMA = "gid STRING, dt DATE, connections BIGINT, stored_peak BIGINT"

_ERROR_COUNTS_SCHEMA = """
    window_start TIMESTAMP, family STRING, n_entries BIGINT, n_errors BIGINT, n_no_platform BIGINT
"""


class NewVersions(StreamJob):
    """Tracks driver versions absent from the history and the group that first reported each."""

    reads = """
        rt TIMESTAMP, gid STRING,
        entries ARRAY<STRUCT<raw: STRUCT<driver: STRUCT<name: STRING, version: STRING>>>>
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DriverCatalog,
        history: DataFrame,
    ):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.history = history
        self.known = self.table("known", "d STRING, dv STRING")
        self.register = self.table("register", _VERSION_REGISTRY_SCHEMA)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        if not self.known.holds(_HISTORY_BATCH):
            self.known.append(self.history.select("d", "dv").distinct(), _HISTORY_BATCH)
        versions_df = (
            flatten_handshakes(rows, self.catalog, "dv")
            .filter("dv IS NOT NULL")
            .groupBy("d", "dv", F.col("gid").alias("first_gid"))
            .agg(
                F.min("ts").alias("first_seen"),
                F.max("ts").alias("last_seen"),
                F.count("*").alias("n_entries"),
            )
        )
        new_df = _aggregate_driver_versions(versions_df).join(
            self.known.read(), ["d", "dv"], "left_anti"
        )
        self.register.upsert(new_df, _aggregate_driver_versions, batch)

    def result(self) -> DataFrame:
        return self.register.read()


def _aggregate_driver_versions(sightings: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("first_seen", F.col("first_gid").isNull(), "first_gid"))
    return sightings.groupBy("d", "dv").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        earliest["first_gid"].alias("first_gid"),
        *sum_columns("n_entries"),
    )


class ConnectionAlerts(StreamJob):
    """Alerts when a group's daily connections exceed ``factor`` times its historical peak.

    Groups with fewer than ``min_days`` days of history are not monitored. An alert is written by
    the batch that crosses the threshold, and retracted if negative counts reverse the crossing.
    Each batch appends its own totals and re-evaluates only the groups and days it has reports for.
    """

    reads = """
        rt TIMESTAMP, gid STRING,
        entries ARRAY<STRUCT<count: BIGINT, raw: STRUCT<driver: STRUCT<name: STRING>>>>
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DriverCatalog,
        history: DataFrame,
        factor: int = 2,
        min_days: int = 7,
    ):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.history = history
        self.factor = factor
        self.min_days = min_days
        self.peaks = self.table(
            "peaks", "gid STRING, stored_peak BIGINT, stored_until DATE"
        )
        self.totals = self.table("totals", _GROUP_DAYS_SCHEMA, "dt")
        self.alerts = self.table("alerts", f"{_GROUP_DAYS_SCHEMA}, ratio DOUBLE", "dt")

    def _stored_peaks(self) -> DataFrame:
        return (
            self.history.filter("gid IS NOT NULL")
            .groupBy("gid", utc_day("ts"))
            .agg(F.sum("c").alias("c"))
            .groupBy("gid")
            .agg(F.max("c").alias("stored_peak"), F.count("*").alias("n_days"))
            .filter((F.col("n_days") >= self.min_days) & (F.col("stored_peak") > 0))
            .withColumn("stored_until", last_day(self.history))
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        if not self.peaks.holds(_HISTORY_BATCH):
            self.peaks.append(self._stored_peaks(), _HISTORY_BATCH)
        updates_df = (
            flatten_handshakes(rows, self.catalog, "count")
            .groupBy("gid", "dt")
            .agg(total("count").alias("connections"))
            .join(self.peaks.read(), "gid")
            .filter("dt > stored_until")
            .drop("stored_until")
        )
        with cached(updates_df):
            partitions = self.totals.partitions_of(updates_df)
            self.totals.accumulate(updates_df, batch, _aggregate_group_days)
            affected_totals_df = self.totals.read(partitions).join(
                updates_df, ["gid", "dt"], "left_semi"
            )
            alerts_df = (
                _aggregate_group_days(affected_totals_df)
                .filter(F.col("connections") > self.factor * F.col("stored_peak"))
                .withColumn("ratio", F.col("connections") / F.col("stored_peak"))
            )
            unchanged_df = self.alerts.read(partitions).join(
                updates_df, ["gid", "dt"], "left_anti"
            )
            self.alerts.replace(unchanged_df.unionByName(alerts_df), partitions, batch)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _aggregate_group_days(totals: DataFrame) -> DataFrame:
    return totals.groupBy("gid", "dt", "stored_peak").agg(*sum_columns("connections"))


class ParseErrorRate(StreamJob):
    """Tracks the platform string parse error rate per driver family over 24-hour sliding windows.

    The state is only a few rows per day, so it stays in Spark's state store without a watermark.
    """

    reads = """
        rt TIMESTAMP,
        entries ARRAY<STRUCT<raw: STRUCT<driver: STRUCT<name: STRING>, platform: STRING>>>
    """
    # Use few partitions: each writes a state file per batch, and only partial counts are shuffled.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, spark: SparkSession, folder: str, catalog: DriverCatalog):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.windows = self.table("windows", _ERROR_COUNTS_SCHEMA)

    def stream(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        handshakes_df = flatten_handshakes(
            super().stream(reader, input_path), self.catalog, "p"
        )
        return (
            enrich(handshakes_df, self.catalog)
            .filter("family != 'none'")
            .groupBy(F.window("ts", "24 hours", "6 hours"), "family")
            .agg(
                F.count("*").alias("n_entries"),
                F.count_if(F.col("parse_status") == "error").alias("n_errors"),
                F.count_if(F.col("parse_status") == "no_platform").alias(
                    "n_no_platform"
                ),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        # The rows are running totals, so the upsert is idempotent. Retried batches are not
        # skipped, because the state store only advances when the batch is consumed.
        self.windows.upsert(rows, _max_counts_per_window)

    def result(self) -> DataFrame:
        return self.windows.read().withColumn(
            "error_rate", F.col("n_errors") / F.col("n_entries")
        )


def _max_counts_per_window(windows: DataFrame) -> DataFrame:
    max_counts = (
        F.max(name).alias(name) for name in ("n_entries", "n_errors", "n_no_platform")
    )
    return windows.groupBy("window_start", "family").agg(*max_counts)
