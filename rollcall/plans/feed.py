"""Export feed for a document store. Each delivery contains the documents for one date range."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange, utc_today
from rollcall.plans.loads import LoadSummary, first_unloaded_day, load_new_days
from rollcall.session import literal_frame
from rollcall.sources.documents import parse_documents, write_documents
from rollcall.sources.folder import Folder, literal_path
from rollcall.sources.table import Table

_LINES_SCHEMA = "value STRING, delivered_on DATE"


class DocumentFeed:
    """A folder of JSON Lines deliveries, partitioned by delivery date."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._origin = Table(spark, f"{path}/_origin/day", "first_day DATE")

    def deliver(self, table: Table, window: DayRange, on: date) -> None:
        """Export the window's rows, scanning only its partitions. Do nothing if there are none.

        Deliveries are published atomically and never overwritten.
        """
        if days := table.days(window):
            staging_dir = f"_drafts/{uuid.uuid4().hex}"
            write_documents(table.read(days), f"{self._folder.path}/{staging_dir}")
            self._folder.write_text(f"{staging_dir}/_last_day", days[-1].isoformat())
            self._folder.move(staging_dir, f"delivered_on={on}")

    def load_and_deliver(
        self,
        reports: DataFrame,
        catalog: DriverCatalog,
        table: Table,
        today: date | None = None,
    ) -> LoadSummary:
        """Run the nightly load and deliver new days, excluding any loaded before the feed began.

        Days loaded by a failed run or a same-day rerun are included in the next delivery.
        """
        today = today or utc_today()
        if self._origin.read().isEmpty():
            origin_rows = [(first_unloaded_day(table),)]
            self._origin.append(
                literal_frame(self._spark, origin_rows, "first_day DATE")
            )
        summary = load_new_days(reports, catalog, table, today)
        if not self._folder.exists(f"delivered_on={today}"):
            self.deliver(
                table, DayRange(self._first_undelivered_day(), today), on=today
            )
        return summary

    def read(self) -> DataFrame:
        """Read each delivered ``document`` with its ``delivered_on`` date and typed columns."""
        if self._folder.names():
            lines = self._spark.read.schema(_LINES_SCHEMA).text(
                literal_path(self._folder.path)
            )
        else:
            lines = literal_frame(self._spark, [], _LINES_SCHEMA)
        return parse_documents(lines.selectExpr("delivered_on", "value AS document"))

    def _first_undelivered_day(self) -> date | None:
        if not (deliveries := self._folder.names()):
            return self._origin.read().first().first_day
        last_day = date.fromisoformat(
            self._folder.read_text(f"{deliveries[-1]}/_last_day")
        )
        return last_day + timedelta(1)
