"""Validate JSON export files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rollcall.functions.measures import sum_columns
from rollcall.sources.exports import (
    SOURCE_FILE_NAME_SQL,
    IngestTables,
    as_report_lines,
    decoded_lines,
    with_entry_totals,
)
from rollcall.sources.table import BatchId
from rollcall.streaming.job import StreamJob

_STATUSES = ("ok", "not_json", "bad_time", "bad_type")

_FILE_STATS_SCHEMA = """
    file_name STRING, n_lines BIGINT, ok_lines BIGINT, not_json_lines BIGINT,
    bad_time_lines BIGINT, bad_type_lines BIGINT, connections BIGINT,
    min_rt TIMESTAMP, max_rt TIMESTAMP
"""


class ExportIngest(StreamJob):
    """Stores or quarantines each line exactly once and records per-file statistics in a ledger.

    ``file_name`` is a SQL expression that identifies a line's source export. For a large export
    delivered as a directory of part files, it can return the directory name so that the ledger
    aggregates the parts into one row.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_name: str = SOURCE_FILE_NAME_SQL
    ):
        super().__init__(spark, folder)
        self.file_name = file_name
        self.tables = IngestTables.at(spark, folder)
        self.ledger = self.table("ledger", _FILE_STATS_SCHEMA)

    def stream(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        return as_report_lines(reader.text(input_path), self.file_name)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        with decoded_lines(rows, all_texts=False) as decoded_df:
            self.tables.store(decoded_df, batch)
            self.ledger.upsert(_to_file_stats(decoded_df), _aggregate_file_stats, batch)

    def result(self) -> DataFrame:
        return self.ledger.read()


def _to_file_stats(decoded_df: DataFrame) -> DataFrame:
    """Map each line to the ledger schema, so one aggregation can both sum and merge a batch."""
    return with_entry_totals(decoded_df).selectExpr(
        "file_name",
        "1 AS n_lines",
        *(f"int(status = '{status}') AS {status}_lines" for status in _STATUSES),
        "if(status = 'ok', connections, NULL) AS connections",
        "if(status = 'ok', rt, NULL) AS min_rt",
        "if(status = 'ok', rt, NULL) AS max_rt",
    )


def _aggregate_file_stats(contents: DataFrame) -> DataFrame:
    return contents.groupBy("file_name").agg(
        *sum_columns(
            "n_lines", *(f"{status}_lines" for status in _STATUSES), "connections"
        ),
        F.min("min_rt").alias("min_rt"),
        F.max("max_rt").alias("max_rt"),
    )
