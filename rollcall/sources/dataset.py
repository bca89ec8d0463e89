"""Readers for the input tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange
from rollcall.session import literal_frame

log = logging.getLogger(__name__)

# The as-of date for the built-in queries, and the range of complete days they load.
TODAY = date(2024, 1, 29)
FULL_DAYS = DayRange(date(2023, 12, 19), TODAY)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read raw reports from Parquet. Missing fields are null and extra fields are ignored."""
    return spark.read.schema(schemas.REPORTS_SCHEMA).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read daily rows that a legacy loader wrote as plain Parquet."""
    return spark.read.schema(schemas.HISTORY_SCHEMA).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DriverCatalog:
    """Read a driver catalog from Parquet."""
    return DriverCatalog(spark.read.schema(schemas.CATALOG_SCHEMA).parquet(path))


@dataclass(frozen=True)
class Dataset:
    """A folder that contains each input table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def reports(self) -> DataFrame:
        """Read the raw nested reports."""
        return read_reports(self.spark, self.path("handshake_reports"))

    def report_lines(self) -> DataFrame:
        """Read the additional reports stored as raw JSON export lines."""
        return self.spark.read.schema(schemas.REPORT_LINES_SCHEMA).parquet(
            self.path("report_lines")
        )

    def history(self) -> DataFrame:
        """Read historical daily rows, or return an empty DataFrame if the table is missing."""
        try:
            return read_history(self.spark, self.path("stored_rollup"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("%s holds no stored history", self.folder)
            return literal_frame(self.spark, [], schemas.HISTORY_SCHEMA)

    def parsed_history(self) -> DataFrame:
        """Read daily rows with the columns parsed by the rules in effect at load time."""
        return self.spark.read.schema(schemas.PARSED_HISTORY_SCHEMA).parquet(
            self.path("parsed_rollup")
        )

    def os_aliases(self) -> DataFrame:
        """Read the lookup table of operating system and architecture aliases."""
        return self.spark.read.schema(schemas.OS_ALIASES_SCHEMA).parquet(
            self.path("os_aliases")
        )

    def catalog(self) -> DriverCatalog:
        """Read the catalog of drivers that loads accept."""
        return read_catalog(self.spark, self.path("driver_catalog"))

    def load_requests(self) -> DataFrame:
        """Read the parameters of queued load requests."""
        return self.spark.read.schema(schemas.LOAD_REQUESTS_SCHEMA).parquet(
            self.path("load_requests")
        )
