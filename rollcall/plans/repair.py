"""Remove duplicates left in the legacy loader's history by append-mode reruns.

Legacy IDs consist of a write timestamp, a run ID and a counter. This library's IDs are hashes
that do not identify a run, so the repair must happen before the history is imported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.dates import utc_day
from rollcall.session import literal_frame
from rollcall.sources.table import BatchId, Table

RUN_HISTORY_SCHEMA = f"{schemas.HISTORY_SCHEMA}, run_id STRING, dt DATE"

_TIME_DIGITS, _RUN_DIGITS = 8, 10


def run_history_table(spark: SparkSession, path: str) -> Table:
    """Return the table of history rows and their run IDs, partitioned by day."""
    return Table(spark, path, RUN_HISTORY_SCHEMA, partition_by="dt")


def with_run_id(history: DataFrame) -> DataFrame:
    """Add ``run_id``, extracted from ``_id``, and the date column ``dt``."""
    run_id = F.substring("_id", _TIME_DIGITS + 1, _RUN_DIGITS)
    return history.withColumns({"run_id": run_id, "dt": utc_day("ts")})


def keep_latest_runs(table: Table, removed_table: Table) -> list[str]:
    """Keep the latest run for each day and move rows from earlier runs to ``removed_table``.

    Returns the rewritten days. Partitions written by a single run are left untouched.
    """
    written_at = F.substring("_id", 1, _TIME_DIGITS + _RUN_DIGITS).alias("written_at")
    multi_run_days = (
        table.read()
        .select("dt", "run_id", written_at)
        .distinct()
        .groupBy("dt")
        .agg(
            F.max_by("run_id", "written_at").alias("latest_run"),
            (F.min("run_id") != F.max("run_id")).alias("is_contested"),
        )
        .filter("is_contested")
        .select("dt", "latest_run")
        .collect()
    )
    if not multi_run_days:
        return []
    days = [day for day, _ in multi_run_days]
    latest_runs = literal_frame(
        table.spark, multi_run_days, "dt DATE, latest_run STRING"
    )
    rows = table.read(days).join(latest_runs, "dt")
    batch_id = BatchId(" ".join(sorted(rows.inputFiles())))
    removed_table.append(rows.filter("run_id != latest_run"), batch_id)
    return table.replace(rows.filter("run_id = latest_run"), days)
