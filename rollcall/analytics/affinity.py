"""Driver co-usage, migrations between drivers, and clustering of groups by customer."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_day
from rollcall.functions.measures import total
from rollcall.operators.components import connected_components
from rollcall.session import materialize


def co_usage(daily: DataFrame) -> DataFrame:
    """Compute shared and same-day group counts, Jaccard and lift for co-occurring driver pairs.

    Groups are first aggregated by usage pattern: their distinct sets of drivers used on the same
    day. Driver pairs are then generated once per pattern rather than per group or input row.
    """
    patterns = materialize(
        daily.filter("gid IS NOT NULL")
        .groupBy("gid", utc_day("ts"))
        .agg(F.sort_array(F.collect_set("d")).alias("day_set"))
        .groupBy("gid")
        .agg(F.sort_array(F.collect_set("day_set")).alias("day_sets"))
        .groupBy("day_sets")
        .agg(F.count("*").alias("n"))
        .withColumn("drivers", F.sort_array(F.array_distinct(F.flatten("day_sets")))),
        "patterns",
    )
    pattern_drivers = patterns.selectExpr("*", "posexplode(drivers) AS (position, d_a)")
    group_counts = pattern_drivers.groupBy("d_a").agg(F.sum("n").alias("groups_a"))
    same_day_expr = "exists(day_sets, used -> array_contains(used, d_a) AND array_contains(used, d_b))"
    return (
        pattern_drivers.selectExpr(
            "*", "explode(slice(drivers, position + 2, size(drivers))) AS d_b"
        )
        .withColumn("on_one_day", F.expr(same_day_expr))
        .groupBy("d_a", "d_b")
        .agg(
            total("n").alias("groups_both"),
            total("n", "on_one_day").alias("same_day_groups"),
        )
        .join(group_counts, "d_a")
        .join(group_counts.toDF("d_b", "groups_b"), "d_b")
        .withColumn("all_groups", patterns.agg(F.sum("n")).scalar())
        .selectExpr(
            "d_a",
            "d_b",
            "groups_a",
            "groups_b",
            "groups_both",
            "same_day_groups",
            "groups_both / (groups_a + groups_b - groups_both) AS jaccard",
            "double(groups_both) * all_groups / (double(groups_a) * groups_b) AS lift",
        )
    )


def migrations(
    daily: DataFrame, max_gap_days: int = 14, min_stay_days: int = 28
) -> DataFrame:
    """Count groups that migrated between each pair of drivers.

    A group must adopt the new driver within ``max_gap_days`` of its last day on the old one, and
    still use it at least ``min_stay_days`` after that day. The range join is bucketed by day, so
    each end date is only compared with the group's start dates in the same or an adjacent bucket.
    """
    usage_spans = materialize(
        daily.filter("gid IS NOT NULL")
        .groupBy("gid", "d")
        .agg(
            F.unix_date(utc_day("min(ts)")).alias("first"),
            F.unix_date(utc_day("max(ts)")).alias("last"),
        ),
        "spans",
    )
    bucket_days = 2 * max_gap_days + 1
    earliest_start = F.col("from_last") - max_gap_days
    latest_start = F.col("from_last") + max_gap_days
    candidate_buckets = F.sequence(
        F.floor(earliest_start / bucket_days), F.floor(latest_start / bucket_days)
    )
    source_spans = usage_spans.toDF("gid", "from_d", "from_first", "from_last")
    target_spans = usage_spans.toDF("gid", "to_d", "to_first", "to_last").withColumn(
        "band", F.floor(F.col("to_first") / bucket_days)
    )
    migration_stats = (
        source_spans.withColumn("band", F.explode(candidate_buckets))
        .join(target_spans, ["gid", "band"])
        .withColumn("gap", F.col("to_first") - F.col("from_last"))
        .filter("to_first > from_first")
        .filter(F.abs("gap") <= max_gap_days)
        .filter(F.col("to_last") - F.col("from_last") >= min_stay_days)
        .groupBy("from_d", "to_d")
        .agg(F.count("*").alias("n_groups"), F.avg("gap").alias("mean_gap_days"))
    )
    return migration_stats.join(
        source_spans.groupBy("from_d").count(), "from_d"
    ).selectExpr(
        "from_d",
        "to_d",
        "n_groups",
        "n_groups / count AS share_of_source",
        "mean_gap_days",
    )


def frequent_sets(
    daily: DataFrame, min_days: int = 5, min_groups: int = 3, min_support: float = 0.005
) -> DataFrame:
    """Mine frequent driver itemsets of any size with FP-growth.

    Each group's basket contains the drivers it used on at least ``min_days`` days.
    """
    baskets = materialize(
        daily.filter("gid IS NOT NULL")
        .groupBy("gid", "d")
        .agg(F.count_distinct(utc_day("ts")).alias("n_days"))
        .filter(F.col("n_days") >= min_days)
        .groupBy("gid")
        .agg(F.collect_list("d").alias("items"))
        .select("items"),
        "baskets",
    )
    n_baskets = baskets.count()
    min_count = max(min_groups, math.ceil(Fraction(str(min_support)) * n_baskets))
    # FP-growth uses ceil(minSupport * n); subtract 0.5 so that it rounds to exactly min_count.
    adjusted_support = (min_count - 0.5) / max(n_baskets, min_count)
    itemsets = FPGrowth(minSupport=adjusted_support).fit(baskets).freqItemsets
    return itemsets.filter(F.col("freq") >= min_count).select(
        F.sort_array("items").alias("drivers"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("n_groups"),
        F.try_divide("freq", F.lit(n_baskets)).alias("support"),
    )


def cluster_customer_groups(
    reports: DataFrame, max_groups_per_name: int = 5
) -> DataFrame:
    """Cluster groups into connected components linked by shared, rare application names.

    Names used by more than ``max_groups_per_name`` groups are considered generic and ignored.
    """
    reports_with_gid = reports.filter("gid IS NOT NULL")
    app_name = F.explode(F.array_distinct("entries.raw.application.name")).alias("name")
    name_window = Window.partitionBy("name")
    edges = (
        reports_with_gid.select("gid", app_name)
        .filter("name != ''")
        .distinct()
        # Limit + 1 groups identify a generic name, so tasks can drop the rest before the shuffle.
        .withColumn("place", F.row_number().over(name_window.orderBy("gid")))
        .filter(F.col("place") <= max_groups_per_name + 1)
        .withColumns(
            {"n": F.count("*").over(name_window), "hub": F.min("gid").over(name_window)}
        )
        .filter(F.col("n") <= max_groups_per_name)
        .selectExpr("gid AS a", "hub AS b")
    )
    components = connected_components(edges).toDF("gid", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    return (
        reports_with_gid.select("gid")
        .distinct()
        .join(components, "gid", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "gid"))
        .join(cluster_sizes, "cluster_id", "left")
        .selectExpr("gid", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size")
    )
