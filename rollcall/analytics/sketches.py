"""Approximate metrics from sketches whose size is bounded regardless of row or group count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.functions.dates import utc_day, utc_month
from rollcall.operators.handshakes import explode_entries
from rollcall.sources.table import Table

# Sketches keep 2**14 registers or hashes, for a standard error of under 1%.
SKETCH_LOG_SIZE = 14


def daily_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of :func:`build_daily_group_sketches`."""
    return Table(spark, path, "dt DATE, d STRING, sketch BINARY")


def monthly_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of :func:`build_monthly_group_sketches`."""
    return Table(spark, path, "month_start DATE, d STRING, sketch BINARY")


def _hash_group_ids(daily: DataFrame) -> DataFrame:
    # Hash the ids because sketches ignore the empty string, which is a valid group id.
    return daily.filter("gid IS NOT NULL").withColumn("gid", F.xxhash64("gid"))


def build_daily_group_sketches(daily: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of group ids per day and driver. Duplicates have no effect."""
    return (
        _hash_group_ids(daily)
        .groupBy(utc_day("ts").alias("dt"), "d")
        .agg(F.hll_sketch_agg("gid", SKETCH_LOG_SIZE).alias("sketch"))
    )


def estimate_active_groups(sketches: DataFrame) -> DataFrame:
    """Estimate distinct groups per week, per month and overall; a null ``d`` means all drivers."""
    periods_expr = """stack(3, 'week', trunc(dt, 'week'), 'month', trunc(dt, 'month'), 'all', date(NULL))
        AS (period, period_start)"""
    period_cols = ["period", "period_start"]
    return (
        sketches.selectExpr(periods_expr, "d", "sketch")
        .groupingSets([[*period_cols, "d"], period_cols], *period_cols, "d")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_groups"))
    )


def build_monthly_group_sketches(daily: DataFrame) -> DataFrame:
    """Build a theta sketch of group ids per month and driver, which supports set intersection."""
    return (
        _hash_group_ids(daily)
        .groupBy(utc_month("ts").alias("month_start"), "d")
        .agg(F.theta_sketch_agg("gid", SKETCH_LOG_SIZE).alias("sketch"))
    )


def estimate_turnover(sketches: DataFrame) -> DataFrame:
    """Estimate each driver's retained, gained and lost groups for every pair of its months."""
    from_sketches = sketches.selectExpr(
        "d", "month_start AS from_month", "sketch AS before"
    )
    to_sketches = sketches.selectExpr("d", "month_start AS to_month", "sketch AS after")
    return (
        from_sketches.join(to_sketches, "d")
        .filter("from_month < to_month")
        .selectExpr(
            "d",
            "from_month",
            "to_month",
            "theta_sketch_estimate(theta_intersection(before, after)) AS approx_kept",
            "theta_sketch_estimate(theta_difference(after, before)) AS approx_gained",
            "theta_sketch_estimate(theta_difference(before, after)) AS approx_lost",
        )
    )


def estimate_connection_quantiles(
    reports: DataFrame, catalog: DriverCatalog, accuracy: int = 5000
) -> DataFrame:
    """Estimate quantiles of connections per handshake, with rank error at most ``1 / accuracy``.

    Return one row per driver, plus a rollup row with a null ``d`` for all drivers.
    """
    entries = catalog.keep_known(explode_entries(reports, "d", "count")).filter(
        "count IS NOT NULL"
    )
    return (
        entries.rollup("d")
        .agg(
            F.count("*").alias("n_entries"),
            F.min("count").alias("min_count"),
            F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy).alias("q"),
            F.max("count").alias("max_count"),
        )
        .selectExpr(
            "d",
            "n_entries",
            "min_count",
            "q[0] p50",
            "q[1] p90",
            "q[2] p99",
            "max_count",
        )
    )


def find_heavy_hitter_platforms(
    reports: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find (driver, platform) pairs that account for more than ``min_share`` of all entries.

    The first pass finds candidates using a fixed number of counters, with no false negatives.
    The second counts the candidates exactly and aggregates all other entries into one bucket.
    """
    pairs = explode_entries(reports, "d", "p").select("d", "p").dropna()
    hashed_pairs = pairs.withColumn("pair", F.xxhash64("d", "p"))
    candidates = hashed_pairs.freqItems(["pair"], support=min_share).first()[0]
    is_candidate = F.col("pair").isin(candidates)
    counts = hashed_pairs.groupBy(
        F.when(is_candidate, F.col("d")).alias("d"),
        F.when(is_candidate, F.col("p")).alias("p"),
    ).agg(F.count("*").alias("approx_entries"))
    return (
        counts.withColumn(
            "total_entries", F.sum("approx_entries").over(Window.partitionBy())
        )
        .filter("d IS NOT NULL")
        .filter(F.col("approx_entries") > min_share * F.col("total_entries"))
    )
