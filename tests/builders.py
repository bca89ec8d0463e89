"""Test data builders with sensible defaults, so tests specify only the relevant fields."""

from __future__ import annotations

from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall import schemas

SCHEMAS = {
    "handshake_reports": schemas.REPORTS_SCHEMA,
    "report_lines": schemas.REPORT_LINES_SCHEMA,
    "stored_rollup": schemas.HISTORY_SCHEMA,
    "driver_catalog": schemas.CATALOG_SCHEMA,
    "load_requests": schemas.LOAD_REQUESTS_SCHEMA,
    "parsed_rollup": schemas.PARSED_HISTORY_SCHEMA,
    "os_aliases": schemas.OS_ALIASES_SCHEMA,
}

_id_counter = count(1)


def jan(day: int) -> date:
    """Return the given day of January 2024."""
    return date(2024, 1, day)


def at(timestamp: str | datetime | None) -> datetime | None:
    """Interpret an ISO 8601 string or a naive datetime as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return timestamp and timestamp.replace(tzinfo=UTC)


def entry(
    d="nodejs", count=1, dv="4.1.0", p="Node.js v20.1.0, LE", osv="6.1", app=None
) -> dict:
    """Build a handshake entry."""
    raw = {
        "driver": {"name": d, "version": dv},
        "os": {"type": "Linux", "name": "linux", "architecture": "x64", "version": osv},
        "platform": p,
        "application": {"name": app},
    }
    return {"count": count, "raw": raw}


def report(rt, *entries, landed_at=None, **fields) -> dict:
    """Build a raw report, with one entry by default. Pass ``entries=`` to set the list directly."""
    defaults = {"report_id": next(_id_counter), "gid": "g1", "mv": "7.0.2"}
    timestamps = {"rt": at(rt), "landed_at": at(landed_at)}
    return defaults | timestamps | {"entries": list(entries) or [entry()]} | fields


def stored(ts, **fields) -> dict:
    """Build a row of the history table."""
    ts = at(ts)
    defaults = {
        "_id": f"{next(_id_counter):024x}",
        "d": "nodejs",
        "dv": "4.1.0",
        "gid": "g1",
        "c": 1,
    }
    return (
        defaults
        | {"ts": ts, "day": ts.day, "month": ts.month, "year": ts.year}
        | fields
    )


def arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table from dicts and a DDL schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_reports_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of raw reports."""
    return spark.createDataFrame(arrow_table(list(rows), schemas.REPORTS_SCHEMA))


def make_history_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of daily history rows."""
    return spark.createDataFrame(arrow_table(list(rows), schemas.HISTORY_SCHEMA))


def make_lines_df(spark: SparkSession, *lines: str | None) -> DataFrame:
    """Create a DataFrame of raw export lines, with ``line_id`` starting at 0."""
    rows = [
        {"line_id": i, "file_name": "f", "json_text": line}
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(arrow_table(rows, schemas.REPORT_LINES_SCHEMA))


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
