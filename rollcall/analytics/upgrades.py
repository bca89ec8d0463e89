"""Release line transitions, upgrade paths and projected adoption.

Only the reduction of rows to transitions scales with data volume. It yields one graph of release
lines per driver, whose size depends on the number of releases rather than users. Upgrade paths
and projections are computed as folds over that graph, with one row per driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.analytics.releases import get_highest_release_lines
from rollcall.functions.dates import utc_day, utc_week
from rollcall.functions.versions import format_release_line


def _find_line_transitions(daily: DataFrame) -> DataFrame:
    """Find days when a group's highest release line for a driver differs from its previous one."""
    return (
        get_highest_release_lines(daily, utc_day("ts").alias("dt"))
        .withColumn(
            "source", F.lag("line").over(Window.partitionBy("d", "gid").orderBy("dt"))
        )
        .filter("source != line")
    )


def move_counts(daily: DataFrame) -> DataFrame:
    """Count upgrades and rollbacks between each pair of a driver's release lines."""
    return (
        _find_line_transitions(daily)
        .groupBy(
            "d",
            format_release_line("source").alias("from_line"),
            format_release_line("line").alias("to_line"),
            F.expr("if(line > source, 'upgrade', 'rollback')").alias("direction"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("gid").alias("n_groups"),
            F.min("dt").alias("first_day"),
            F.max("dt").alias("last_day"),
        )
    )


# Upgrades form a DAG, so visiting lines in descending order resolves each line's successors first.
# A line's best route is the best successor route plus one step. Step counts are negated so that
# the maximum struct is the highest target reached by the shortest path.
_ROUTES_BY_LINE_SQL = """aggregate(
    lines_downwards,
    CAST(map() AS MAP<INT, STRUCT<
        best: STRUCT<target: INT, minus_steps: INT, next: INT>, reachable: ARRAY<INT>>>),
    (routes, line) -> map_concat(routes, map(line.source, struct(
        array_max(transform(line.successors, next -> struct(
            coalesce(routes[next].best.target, next) AS target,
            coalesce(routes[next].best.minus_steps, 0) - 1 AS minus_steps,
            next AS next))) AS best,
        array_union(line.successors, flatten(transform(
            line.successors, next -> coalesce(routes[next].reachable, array())))) AS reachable))))
"""


def proven_routes(daily: DataFrame) -> DataFrame:
    """Find the shortest path from each line to the highest one reachable by observed upgrades."""
    return (
        _find_line_transitions(daily)
        .filter("line > source")
        .groupBy("d", "source")
        .agg(F.collect_set("line").alias("successors"))
        .groupBy("d")
        .agg(F.collect_list(F.struct("source", "successors")).alias("lines"))
        .withColumn("lines_downwards", F.sort_array("lines", asc=False))
        .selectExpr("d", f"explode({_ROUTES_BY_LINE_SQL}) AS (source, route)")
        .select(
            "d",
            format_release_line("source").alias("from_line"),
            format_release_line("route.best.target").alias("target_line"),
            format_release_line("route.best.next").alias("next_line"),
            (-F.col("route.best.minus_steps")).alias("n_steps"),
            F.size("route.reachable").alias("n_reachable"),
        )
    )


# Compute every line's share for weeks 0, 1, 2 and so on. A line's next share is the sum, over all
# source lines, of the source's latest share times the transition probability.
_SHARES_BY_WEEK_SQL = """aggregate(
    array_repeat(0, weeks),
    array(map_from_arrays(lines.line, lines.share)),
    (history, _) -> array_append(history, map_from_arrays(lines.line, transform(
        lines.inflows, inflows -> aggregate(inflows, 0D,
            (share, inflow) -> share + element_at(history, -1)[inflow.source] * inflow.chance)))))
"""


def projected_shares(daily: DataFrame, weeks: int = 26) -> DataFrame:
    """Project each line's group share for ``weeks`` weeks, with fixed transition probabilities."""
    inflow = F.when(F.col("chance") > 0, F.struct("source", "chance"))
    return (
        _compute_transition_probabilities(daily)
        .groupBy("d", "line")
        .agg(
            F.max(
                F.when(F.col("source") == F.col("line"), F.col("source_share"))
            ).alias("share"),
            F.sort_array(F.collect_list(inflow)).alias("inflows"),
        )
        .groupBy("d")
        .agg(F.collect_list(F.struct("line", "share", "inflows")).alias("lines"))
        .withColumn("weeks", F.lit(weeks))
        .selectExpr("d", f"posexplode({_SHARES_BY_WEEK_SQL}) AS (weeks_ahead, shares)")
        .selectExpr("d", "weeks_ahead", "explode(shares) AS (line, projected_share)")
        .select(
            "d",
            format_release_line("line").alias("release_line"),
            "weeks_ahead",
            "projected_share",
        )
    )


def _compute_transition_probabilities(daily: DataFrame) -> DataFrame:
    """Compute weekly ``source`` to ``line`` probabilities and each source's latest share.

    Every line has a self-transition row. A line with no observed transitions is an absorbing state.
    """
    next_week_window = (
        Window.partitionBy("d", "gid").orderBy(F.unix_date("week")).rangeBetween(7, 7)
    )
    driver_window = Window.partitionBy("d")
    source_window = Window.partitionBy("d", "source")
    transition_counts = (
        get_highest_release_lines(daily, utc_week("ts").alias("week"))
        .withColumn("next", F.max("line").over(next_week_window))
        .groupBy("d", "week", F.col("line").alias("source"), "next")
        .agg(F.count("*").alias("n"))
        .withColumn("is_last", F.col("week") == F.max("week").over(driver_window))
    )
    transition_sql = "next, n, 0L"
    self_transition_sql = "source, 0L, if(is_last, n, 0L)"
    observed_probability = F.try_divide("n_moved", F.sum("n_moved").over(source_window))
    return (
        transition_counts.selectExpr(
            "d",
            "source",
            f"stack(2, {transition_sql}, {self_transition_sql}) AS (line, n_moved, n_last)",
        )
        .filter("line IS NOT NULL")
        .groupBy("d", "source", "line")
        .agg(F.sum("n_moved").alias("n_moved"), F.sum("n_last").alias("n_last"))
        .withColumn("chance", F.coalesce(observed_probability, F.lit(1.0)))
        .withColumn(
            "source_share", F.col("n_last") / F.sum("n_last").over(driver_window)
        )
    )
