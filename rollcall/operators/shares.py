"""Distinct group counts and shares, weighting each group equally regardless of its volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.measures import total


def usage_by_group(df: DataFrame, *keys: str | Column, count: str = "c") -> DataFrame:
    """Compute row count, connections, and first and last timestamps per ``keys`` and ``gid``."""
    return df.groupBy(*keys, "gid").agg(
        F.count("*").alias("n_rows"),
        total(count).alias("connections"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def group_shares(
    usage: DataFrame, scope: Sequence[str], breakdown: Sequence[str]
) -> DataFrame:
    """Aggregate :func:`usage_by_group` output to one row per ``scope`` and ``breakdown``.

    ``group_share`` is the row's distinct group count divided by that of its scope. Two grouping
    sets compute both counts in one pass. A group is counted under each of its breakdown values.
    """
    keys = [*scope, *breakdown]
    aggregated = usage.groupingSets([keys, scope], *keys).agg(
        F.grouping_id().alias("level"),
        F.sum("connections").alias("connections"),
        F.count_distinct("gid").alias("n_groups"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    n_scope_groups = F.max("n_groups").over(Window.partitionBy(*scope))
    shares = aggregated.withColumn(
        "group_share", F.try_divide("n_groups", n_scope_groups)
    )
    return shares.filter("level = 0").drop("level")
