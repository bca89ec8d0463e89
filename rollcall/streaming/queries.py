"""Queries that replay a dataset's reports through streaming jobs, restarting between chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.dataset import Dataset
from rollcall.streaming.groups import GroupSessions, ServerVersions
from rollcall.streaming.job import StreamJob
from rollcall.streaming.monitors import ConnectionAlerts, NewVersions, ParseErrorRate
from rollcall.streaming.replay import replay
from rollcall.streaming.rollups import ClosedDays, DailyRollup, HourlyConnections


def _replay_job(dataset: Dataset, job_cls: type[StreamJob], *args: object) -> DataFrame:
    reports_path = dataset.path("handshake_reports")
    return replay(
        dataset.spark,
        reports_path,
        lambda folder: job_cls(dataset.spark, folder, *args),
    )


def stream_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enriched daily rollup, updated incrementally as reports arrive."""
    dataset = Dataset(spark, folder)
    return _replay_job(dataset, DailyRollup, dataset.catalog())


def stream_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily driver totals, published once after a two-day grace period."""
    dataset = Dataset(spark, folder)
    return _replay_job(dataset, ClosedDays, dataset.catalog())


def stream_hourly_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly connections per driver, deduplicating redelivered reports."""
    dataset = Dataset(spark, folder)
    return _replay_job(dataset, HourlyConnections, dataset.catalog())


def stream_group_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group's sessions (periods of continuous reporting)."""
    return _replay_job(Dataset(spark, folder), GroupSessions)


def stream_server_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current and previous server version of each group."""
    return _replay_job(Dataset(spark, folder), ServerVersions)


def stream_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return driver versions absent from the history and the group that first reported each."""
    dataset = Dataset(spark, folder)
    return _replay_job(dataset, NewVersions, dataset.catalog(), dataset.history())


def stream_connection_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a group's connections exceeded twice its historical daily peak."""
    dataset = Dataset(spark, folder)
    return _replay_job(dataset, ConnectionAlerts, dataset.catalog(), dataset.history())


def stream_parse_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the platform string parse error rate over 24-hour sliding windows."""
    dataset = Dataset(spark, folder)
    return _replay_job(dataset, ParseErrorRate, dataset.catalog())
