"""Normalize client-reported operating systems and architectures to canonical names."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.measures import sum_columns, total

_BUILD_TARGET_COLUMNS = ("d", "os_name", "architecture")


def normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    normalized = F.translate(
        F.trim(column), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(normalized, F.lit(""))


def with_system_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add canonical ``os_name`` and ``architecture`` columns derived from ``os`` and ``osa``.

    Use the latest alias that matches after normalization, falling back to the normalized value.
    """
    for input_col, output_col in ("os", "os_name"), ("osa", "architecture"):
        alias_lookup = (
            aliases.filter((F.col("field") == input_col) & F.col("name").isNotNull())
            .groupBy(normalize_text("spelling").alias(output_col))
            .agg(F.max_by("name", "alias_id").alias("alias_name"))
        )
        df = (
            df.withColumn(output_col, normalize_text(input_col))
            .join(alias_lookup, output_col, "left")
            .withColumn(output_col, F.coalesce("alias_name", output_col))
            .drop("alias_name")
        )
    return df


def aggregate_usage_by_system(handshakes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count entries, connections, groups and raw spellings per driver, OS name and architecture.

    Handshakes are pre-aggregated by group and raw spelling to reduce the input to the alias joins.
    """
    usage = handshakes.groupBy("d", "os", "osa", "gid").agg(
        F.count("*").alias("n_entries"), total("count").alias("connections")
    )
    return (
        with_system_names(usage, aliases)
        .groupBy(*_BUILD_TARGET_COLUMNS)
        .agg(
            *sum_columns("n_entries", "connections"),
            F.count_distinct("gid").alias("n_groups"),
            F.count_distinct(F.struct("os", "osa")).alias("n_spellings"),
        )
    )
