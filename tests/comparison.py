"""Compare Spark results with each other and with DuckDB query results, ignoring row order."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC."""
    return [
        {key: _normalize_value(cell) for key, cell in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [
        tuple(row.values()) for row in records(df.select(*columns).orderBy(*columns))
    ]


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the dataset in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        columns, rows = result.columns, result.fetchall()
    return [dict(zip(columns, map(_normalize_value, row), strict=True)) for row in rows]


def _sort_key(row: dict) -> tuple:
    cells = [cell for _, cell in sorted(row.items())]
    non_floats = [repr(cell) for cell in cells if not isinstance(cell, float)]
    return non_floats, [cell for cell in cells if isinstance(cell, float)]


def _cells_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, allowing only for floating-point rounding."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert (
            row.keys() == expected_row.keys()
        ), f"{list(row)} instead of {list(expected_row)}"
        assert all(
            _cells_equal(row[key], expected_row[key]) for key in row
        ), f"{row} instead of {expected_row}"
