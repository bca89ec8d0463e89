"""Detect days on which a group's drivers, platforms or active hours deviate from its baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange, utc_today
from rollcall.functions.dates import HOUR_SECONDS, time_slot, utc_day
from rollcall.functions.measures import total
from rollcall.functions.platform_rules import platform_template
from rollcall.operators.handshakes import explode_entries, filter_reports_by_window
from rollcall.operators.timeline import last_day
from rollcall.session import materialize, small_splits, task_count

_BLOCK_HOURS = 4

# SQL expression for each facet's value, null if not applicable. Stored rows have no hours and only
# contain drivers listed by the loads, so hours and unlisted clients come from the reports alone.
_FACETS = {
    "driver": "if(continues_history, d, NULL)",
    "platform": "if(continues_history, template, NULL)",
    "unlisted": "CASE WHEN hour IS NULL THEN NULL WHEN is_listed THEN '(none)' ELSE d END",
    "hours": f"concat(hour, '-', hour + {_BLOCK_HOURS}, ' UTC')",
}

# Weight of the population prior in each group's baseline, in days.
_PRIOR_DAYS = 1.0

# A facet's priors sum to 1, so at most 10,000 of its values can reach this threshold.
_COMMON_PRIOR = 1e-4

_MIX_ROWS_PER_TASK = 250_000


def score_daily_anomalies(
    reports: DataFrame,
    daily: DataFrame,
    today: date | None = None,
    min_history_days: int = 7,
) -> DataFrame:
    """Score each complete day after the stored history against the same group's earlier days.

    A facet's surprise is the Kullback-Leibler divergence of the day's distribution from the group's
    baseline. ``score`` is the day's excess over the group's median surprise, divided by the group's
    median absolute deviation plus a small-sample noise term, so that volatile groups and isolated
    handshakes do not dominate the ranking. ``reason`` is the top contributing facet and value. Days
    with fewer than ``min_history_days`` earlier days get no score or rank, as noted in ``reason``.
    """
    # A partial day contains only its early hours, which would look like a distribution shift.
    complete_day_reports = filter_reports_by_window(
        reports, DayRange(None, today or utc_today())
    )
    with small_splits(complete_day_reports, daily):
        facet_counts = materialize(
            _daily_facet_counts(complete_day_reports, daily), "mixes"
        )
    group_window = Window.partitionBy("gid")
    eligible_divergence = F.when(
        F.col("known_days") >= min_history_days, F.col("surprise")
    )
    rank = F.row_number().over(group_window.orderBy(F.desc("score"), "dt"))
    top_reason = F.concat_ws(": ", "top.facet", "top.value")
    unscored_reason = f"unscored: fewer than {min_history_days} earlier days"
    scale = F.median(F.abs("excess")).over(group_window) + 1 / F.sqrt("n_entries")
    facet_divergences = {
        f"{name}_surprise": total("surprise", f"facet = '{name}'") for name in _FACETS
    }
    return (
        _compute_kl_terms(facet_counts)
        .filter("is_new")
        .groupBy("gid", "dt")
        .agg(
            total("count", "facet = 'hours'").alias("n_entries"),
            F.max("known_days").alias("known_days"),
            *(
                F.round(divergence, 6).alias(name)
                for name, divergence in facet_divergences.items()
            ),
            F.round(F.sum("surprise"), 6).alias("surprise"),
            F.max(F.struct(F.round("surprise", 6), "facet", "value")).alias("top"),
        )
        .withColumn(
            "excess",
            eligible_divergence - F.median(eligible_divergence).over(group_window),
        )
        .withColumn("score", F.round(F.col("excess") / scale, 4))
        .withColumn("group_rank", F.when(F.isnotnull("score"), rank))
        .withColumn(
            "reason",
            F.when(F.isnotnull("score"), top_reason).otherwise(unscored_reason),
        )
        .select(
            "gid",
            "dt",
            "score",
            "group_rank",
            "reason",
            "n_entries",
            "known_days",
            *facet_divergences,
        )
    )


def _daily_facet_counts(reports: DataFrame, daily: DataFrame) -> DataFrame:
    """Count the occurrences of each facet value per group and day."""
    block_start_hour = F.pmod(
        time_slot("rt", _BLOCK_HOURS * HOUR_SECONDS) * _BLOCK_HOURS, 24
    )
    listed_drivers = DriverCatalog(
        daily.selectExpr("d", "'listed' AS family").distinct()
    )
    reported = (
        listed_drivers.with_family(explode_entries(reports, "d", "p"))
        .select(
            "gid",
            utc_day("rt").alias("dt"),
            "d",
            "p",
            "family",
            block_start_hour.alias("hour"),
        )
        .withColumn("is_new", F.coalesce(F.col("dt") > last_day(daily), F.lit(True)))
        .withColumn("is_listed", F.isnotnull("family"))
        .withColumn("continues_history", F.col("is_new") & F.col("is_listed"))
    )
    stored = daily.withColumn("dt", utc_day("ts")).selectExpr(
        "gid", "dt", "d", "p", "false AS is_new", "true AS continues_history"
    )
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in _FACETS.items())
    return (
        reported.unionByName(stored, allowMissingColumns=True)
        .filter("gid IS NOT NULL")
        .withColumn("template", platform_template("p"))
        .selectExpr(
            "gid",
            "dt",
            "is_new",
            f"stack({len(_FACETS)}, {stack_args}) AS (facet, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("gid", "dt", "is_new", "facet", "value")
        .count()
    )


def _with_priors(facet_counts: DataFrame) -> DataFrame:
    """Add ``prior``, the value's share of its facet's rows in the whole population.

    Some values occur on nearly every day of every group, so a shuffle by value would be heavily
    skewed. Priors of common values are therefore broadcast, and only rare ones may be shuffled.
    """
    priors = (
        facet_counts.groupBy("facet", "value")
        .agg(F.count("*").alias("group_days"))
        .join(
            facet_counts.groupBy("facet").agg(F.count("*").alias("all_days")), "facet"
        )
        .selectExpr("facet", "value", "group_days / all_days AS prior")
    )
    priors = materialize(priors, "priors")
    join_keys = ["facet", "value"]
    is_common = F.col("prior") >= _COMMON_PRIOR
    common = F.broadcast(priors.filter(is_common))
    rare = priors.filter(~is_common)
    return facet_counts.join(common, join_keys).unionByName(
        facet_counts.join(common, join_keys, "anti").join(rare, join_keys)
    )


def _compute_kl_terms(facet_counts: DataFrame) -> DataFrame:
    """Compute each value's term in the KL divergence of its day from the group's earlier days.

    The input has one row per group, day and value, so one shuffle by group serves all later steps.
    Partitions are sized by row count, as rows compress to a few bytes but are sorted several times.
    """
    n_partitions = task_count(
        facet_counts.sparkSession, facet_counts.count(), _MIX_ROWS_PER_TASK
    )
    facet_window = Window.partitionBy("gid", "facet").orderBy("dt")
    value_window = Window.partitionBy("gid", "facet", "value").orderBy("dt")
    baseline_share = (F.col("earlier") + _PRIOR_DAYS * F.col("prior")) / (
        F.col("known_days") + _PRIOR_DAYS
    )
    return (
        _with_priors(facet_counts)
        .repartition(n_partitions, "gid")
        .withColumn(
            "share",
            F.col("count") / F.sum("count").over(facet_window.rangeBetween(0, 0)),
        )
        .withColumn("known_days", F.dense_rank().over(facet_window) - 1)
        .withColumn("earlier", F.sum("share").over(value_window) - F.col("share"))
        .withColumn("surprise", F.col("share") * F.log(F.col("share") / baseline_share))
    )
