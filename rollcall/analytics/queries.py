"""Entry points for running usage reports on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import (
    activity,
    affinity,
    releases,
    runtimes,
    servers,
    sketches,
    systems,
    traffic,
    upgrades,
)
from rollcall.operators.handshakes import flatten_handshakes
from rollcall.session import work_folder
from rollcall.sources.dataset import TODAY, Dataset


def usage_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily time series per driver from stored history and reports not yet loaded."""
    dataset = Dataset(spark, folder)
    return traffic.build_daily_usage_series(
        dataset.history(), dataset.reports(), dataset.catalog(), TODAY
    )


def driver_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each driver's monthly share of connections and groups, with its rank and change."""
    return traffic.monthly_driver_shares(Dataset(spark, folder).history())


def top_groups_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten groups by connection count per driver and month."""
    return traffic.top_groups(Dataset(spark, folder).history())


def os_architecture_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a usage cube by driver, OS and architecture to help choose supported build targets."""
    dataset = Dataset(spark, folder)
    return traffic.aggregate_build_targets(dataset.reports(), dataset.catalog())


def normalize_os_names(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each driver's usage by normalized OS and architecture names."""
    dataset = Dataset(spark, folder)
    handshakes = flatten_handshakes(
        dataset.reports(), dataset.catalog(), "count", "os", "osa"
    )
    return systems.aggregate_usage_by_system(handshakes, dataset.os_aliases())


def connection_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in each group's daily connections and identify the driver involved."""
    return traffic.spikes(Dataset(spark, folder).history())


def language_version_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly language version usage by driver family."""
    dataset = Dataset(spark, folder)
    return runtimes.language_versions(dataset.history(), dataset.catalog())


def framework_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize framework usage for the Python, Ruby and .NET drivers."""
    dataset = Dataset(spark, folder)
    return runtimes.summarize_framework_usage(dataset.reports(), dataset.catalog())


def runtime_support_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count recently active groups affected by each candidate minimum language version."""
    dataset = Dataset(spark, folder)
    return runtimes.support_cut_impact(dataset.history(), dataset.catalog())


def driver_version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly distribution of groups across each driver's release lines."""
    return releases.weekly_adoption(Dataset(spark, folder).history())


def outdated_driver_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups three or more release lines behind, for targeting upgrade notices."""
    return releases.outdated_groups(Dataset(spark, folder).history())


def version_adoption_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the adoption lag in days for each new release line."""
    return releases.adoption_lags(Dataset(spark, folder).history())


def release_connection_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure connection changes after version adoption; a spike may indicate a pooling bug."""
    return releases.connection_impact(Dataset(spark, folder).history())


def driver_upgrade_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Count upgrades and rollbacks between release lines."""
    return upgrades.move_counts(Dataset(spark, folder).history())


def proven_upgrade_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest upgrade path from each release line using only observed upgrades."""
    return upgrades.proven_routes(Dataset(spark, folder).history())


def version_share_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the share of groups on each release line 26 weeks ahead."""
    return upgrades.projected_shares(Dataset(spark, folder).history())


def server_driver_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate usage by driver and server release line to guide compatibility decisions."""
    return servers.compatibility_matrix(Dataset(spark, folder).history())


def server_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store each group's server versions as validity intervals for point-in-time lookups."""
    table = servers.version_intervals_table(
        spark, work_folder(spark, "server-versions")
    )
    table.replace(servers.build_version_intervals(Dataset(spark, folder).reports()))
    return table.read()


def server_upgrade_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how long groups stay on their initial server release line before upgrading."""
    return servers.upgrade_survival(Dataset(spark, folder).history())


def rolling_active_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active groups per driver and day."""
    return activity.rolling_groups(Dataset(spark, folder).history())


def group_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention for each driver."""
    return activity.cohort_retention(Dataset(spark, folder).history())


def driver_growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, reactivated and churned groups per driver and week."""
    return activity.growth_accounting(Dataset(spark, folder).history())


def driver_co_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence counts and lift for driver pairs used by the same groups."""
    return affinity.co_usage(Dataset(spark, folder).history())


def driver_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Count groups that migrated from one driver to another."""
    return affinity.migrations(Dataset(spark, folder).history())


def frequent_driver_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent driver combinations to help plan joint tests and releases."""
    return affinity.frequent_sets(Dataset(spark, folder).history())


def related_group_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster groups by shared application names so that each customer is counted once."""
    return affinity.cluster_customer_groups(Dataset(spark, folder).reports())


def approx_active_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily group sketches per driver and estimate active groups over longer periods."""
    table = sketches.daily_sketch_table(spark, work_folder(spark, "daily-sketches"))
    table.append(sketches.build_daily_group_sketches(Dataset(spark, folder).history()))
    return sketches.estimate_active_groups(table.read())


def approx_group_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly group sketches per driver and use them to estimate turnover."""
    table = sketches.monthly_sketch_table(spark, work_folder(spark, "monthly-sketches"))
    table.replace(
        sketches.build_monthly_group_sketches(Dataset(spark, folder).history())
    )
    return sketches.estimate_turnover(table.read())


def approx_connection_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of connections per handshake to guide pool sizes and limits."""
    dataset = Dataset(spark, folder)
    return sketches.estimate_connection_quantiles(dataset.reports(), dataset.catalog())


def approx_heavy_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter (driver, platform) pairs in the raw reports using bounded memory."""
    return sketches.find_heavy_hitter_platforms(Dataset(spark, folder).reports())
