"""Queries that run the readers and writers on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.enrichment import enrich
from rollcall.session import work_folder
from rollcall.sources.dataset import Dataset
from rollcall.sources.documents import describe_documents, write_documents
from rollcall.sources.exports import IngestTables, ingest_lines, with_entry_totals


def scan_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw nested reports with their declared schema."""
    return Dataset(spark, folder).reports()


def scan_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the historical daily rows with their declared schema."""
    return Dataset(spark, folder).history()


def ingest_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store or quarantine every raw JSON line, and return each line's ingestion result."""
    tables = IngestTables.at(spark, work_folder(spark, "ingest"))
    ingest_lines(Dataset(spark, folder).report_lines(), tables)
    valid_df = with_entry_totals(tables.reports.read()).select(
        "line_id",
        F.lit("ok").alias("status"),
        "rt",
        "gid",
        "mv",
        "n_entries",
        "connections",
    )
    quarantined_df = tables.quarantine.read().select("line_id", "status")
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def export_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched history as JSON documents, and describe each written line."""
    dataset = Dataset(spark, folder)
    output_path = work_folder(spark, "documents")
    write_documents(enrich(dataset.history(), dataset.catalog()), output_path)
    return describe_documents(spark, output_path)
