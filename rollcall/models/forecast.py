"""Forecast each driver's daily active groups as a smoothed level times a weekday factor."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.day_range import DayRange
from rollcall.functions.dates import utc_day
from rollcall.session import materialize

_HALF_LIVES = [3.5, 7.0, 14.0, 28.0]
_BACKTESTS = 4


def forecast_active_groups(daily: DataFrame, horizon: DayRange) -> DataFrame:
    """Forecast active groups for each driver and day of ``horizon`` from the preceding history.

    Also returns the actual value and a seasonal naive baseline, the last observed same weekday. The
    smoothing half-life is selected by backtesting on the periods before the horizon.
    """
    series = materialize(
        daily.filter(DayRange(None, horizon.end).covers("ts"))
        .groupBy("d", utc_day("ts").alias("dt"))
        .agg(F.count_distinct("gid").alias("n"))
        .groupBy("d")
        .agg(F.map_from_entries(F.collect_list(F.struct("dt", "n"))).alias("groups_on"))
        .filter(F.array_min(F.map_keys("groups_on")) < horizon.start),
        "series",
    )
    forecasts = materialize(_candidate_forecasts(series, horizon), "forecasts")
    best_half_life = (
        forecasts.filter((F.col("origin") < horizon.start) & F.col("is_loaded"))
        .groupBy("half_life")
        .agg(
            F.round(F.sum(F.abs(F.expr("forecast_groups - actual_groups"))), 4).alias(
                "error"
            )
        )
        .agg(F.min_by("half_life", F.struct("error", "half_life")))
        .scalar()
    )
    return (
        forecasts.filter(F.col("origin") == horizon.start)
        .filter(
            F.col("half_life") == F.coalesce(best_half_life, F.lit(max(_HALF_LIVES)))
        )
        .select("d", "dt", "actual_groups", "naive_groups", "forecast_groups")
    )


def _candidate_forecasts(series: DataFrame, horizon: DayRange) -> DataFrame:
    """Forecast with every half-life, from the horizon's start and from each backtest origin."""
    n_days = (horizon.end - horizon.start).days
    origins = [horizon.start - timedelta(n_days * lag) for lag in range(_BACKTESTS + 1)]
    # A day with no rows for any driver is a missing load. Otherwise a missing row means zero usage.
    all_days = series.select(F.explode(F.map_keys("groups_on")).alias("dt"))
    with_origins = series.withColumn(
        "loaded", all_days.agg(F.collect_set("dt")).scalar()
    ).withColumn("origin", F.explode(F.lit(origins)))
    history_days = with_origins.selectExpr(
        "*", "explode(filter(loaded, day -> day < origin)) AS dt"
    )
    forecast_days = with_origins.selectExpr(
        "*", f"explode(sequence(origin, origin + {n_days - 1})) AS dt"
    )
    days = history_days.union(forecast_days).selectExpr(
        "d",
        "origin",
        "dt",
        "array_contains(loaded, dt) AS is_loaded",
        "coalesce(groups_on[dt], 0) AS actual_groups",
        "coalesce(groups_on[origin - 7 + pmod(datediff(dt, origin), 7)], 0) AS naive_groups",
    )

    observed = F.when(F.col("dt") < F.col("origin"), F.col("actual_groups"))
    weekday_factor = F.coalesce(
        F.avg(observed).over(Window.partitionBy("origin", F.weekday("dt"))),
        F.avg(observed).over(Window.partitionBy("origin")),
    )
    weight = F.expr("if(dt < origin, pow(0.5, datediff(origin, dt) / half_life), 0)")
    fit_window = Window.partitionBy("origin", "half_life", "d")
    level = F.try_divide(
        F.sum(weight * observed).over(fit_window),
        F.sum(weight * F.col("factor")).over(fit_window),
    )
    return (
        days.withColumn("factor", weekday_factor)
        .withColumn("half_life", F.explode(F.lit(_HALF_LIVES)))
        .withColumn(
            "forecast_groups",
            F.round(F.coalesce(level * F.col("factor"), F.lit(0.0)), 4),
        )
        .filter("dt >= origin")
    )
