"""Base class for streaming jobs: file source, checkpointing and exactly-once micro-batches.

Reports can arrive weeks late and none may be dropped, so a watermark cannot bound the state store.
Jobs whose state grows with the input keep it in their own tables instead, where a batch touches
only the days it has reports for. Each table records its committed batch IDs, so a batch that Spark
retries after a failure is applied only once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from rollcall import schemas
from rollcall.session import overriding
from rollcall.sources.table import BatchId, Table

# By default Spark ignores files over a week older than the newest, which could skip restored files.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in ``folder``."""

    # Column pruning cannot be pushed down from foreachBatch, so each job declares its read schema.
    reads = schemas.REPORTS_SCHEMA
    # Spark SQL config overrides that apply only to this job's query.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, schema: str, partition_by: str | None = None) -> Table:
        """Return the table ``name`` in the job's directory."""
        return Table(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def stream(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        """Return the stream that feeds :meth:`apply`. Reads Parquet reports by default."""
        return reader.schema(self.reads).parquet(input_path)

    @abstractmethod
    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as batches can be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self, input_path: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start processing new files in ``input_path`` and its subdirectories.

        ``every`` is the trigger interval, such as ``"5 minutes"``. If it is omitted, the query
        stops after processing the available files. ``max_files`` limits the files per batch. New
        files are detected by name regardless of age, so the query retains every name it has seen.
        """
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = (
            self.stream(reader, input_path)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(
                lambda df, batch_id: self.apply(df, BatchId("stream", batch_id))
            )
        )
        with overriding(self.spark, self.settings):
            return writer.start()

    def catch_up(self, input_path: str) -> None:
        """Process all available files, blocking until the query terminates."""
        self.start(input_path).awaitTermination()
