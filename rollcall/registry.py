"""Registry of the dataset queries, table reports and streaming jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import (
    activity,
    affinity,
    releases,
    runtimes,
    servers,
    traffic,
    upgrades,
)
from rollcall.models import rule_induction, segments
from rollcall.quality import coverage, parsing
from rollcall.streaming import groups, ingest, monitors, rollups

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "operators",
    "sources",
    "quality",
    "analytics",
    "streaming",
    "models",
)

# Reports that need only the daily table and, in some cases, the catalog.
TABLE_REPORTS = {
    "missing-days": coverage.missing_days,
    "parse-failures": parsing.parse_failures,
    "platform-templates": parsing.template_census,
    "learned-rules": rule_induction.induce_rules,
    "driver-shares": traffic.monthly_driver_shares,
    "top-groups": traffic.top_groups,
    "spikes": traffic.spikes,
    "language-versions": runtimes.language_versions,
    "support-cut-impact": runtimes.support_cut_impact,
    "weekly-adoption": releases.weekly_adoption,
    "outdated-groups": releases.outdated_groups,
    "adoption-lags": releases.adoption_lags,
    "connection-impact": releases.connection_impact,
    "upgrade-moves": upgrades.move_counts,
    "upgrade-routes": upgrades.proven_routes,
    "projected-shares": upgrades.projected_shares,
    "compatibility-matrix": servers.compatibility_matrix,
    "upgrade-survival": servers.upgrade_survival,
    "rolling-groups": activity.rolling_groups,
    "cohort-retention": activity.cohort_retention,
    "growth-accounting": activity.growth_accounting,
    "co-usage": affinity.co_usage,
    "migrations": affinity.migrations,
    "frequent-sets": affinity.frequent_sets,
    "segments": segments.segment_groups,
}

STREAM_JOBS = {
    "daily-rollup": rollups.DailyRollup,
    "closed-days": rollups.ClosedDays,
    "hourly-connections": rollups.HourlyConnections,
    "parse-error-rate": monitors.ParseErrorRate,
    "new-versions": monitors.NewVersions,
    "connection-alerts": monitors.ConnectionAlerts,
    "group-sessions": groups.GroupSessions,
    "server-versions": groups.ServerVersions,
    "ingest": ingest.ExportIngest,
}


def all_queries() -> dict[str, Query]:
    """Return all public ``queries`` functions by name. Each takes a session and dataset folder."""
    modules = (import_module(f"rollcall.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
