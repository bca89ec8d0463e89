"""Aggregate expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: str, where: str | None = None) -> Column:
    """Sum a column, optionally filtered by a SQL predicate, returning 0 instead of null."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"coalesce(sum({column}){filter_clause}, 0)")


def sum_columns(*columns: str) -> list[Column]:
    """Apply :func:`total` to each column, keeping its name, to merge partial aggregates."""
    return [total(column).alias(column) for column in columns]
