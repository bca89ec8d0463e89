"""Output tables stored as plain Parquet folders, compatible with any Parquet reader::

    <table>/dt=2024-01-05/part-*.parquet

Plain appends use Spark's append mode. Spark's overwrite mode cannot clear a partition that gets no
new rows or apply a batch exactly once, so those writes go to a hidden staging folder and are then
committed by swapping files. If a job fails mid-commit, the next job completes the commit. Nothing
is deleted: replaced rows are retained under ``_changes``. Concurrent writers are not supported.
"""

from __future__ import annotations

import copy
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.day_range import DayRange
from rollcall.session import cached, literal_frame, overriding
from rollcall.sources.folder import Folder, literal_path

Partitions = Iterable[date | str]
MergeFunction = Callable[[DataFrame], DataFrame]

_WHOLE_TABLE = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING_PATH = "_changes/pending"
# Spark includes the write job's ID in each file name.
_WRITE_ID = re.compile(r"(?<=part-\d{5}-)[0-9a-f]{8}")

# Let adaptive execution split a large day across tasks, but keep it from coalescing many small
# days into one task, because each output file takes time to open.
_BY_DAY_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# On a mounted disk, listing a year of partitions on the driver is faster than launching a job.
_MOUNTED_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "400"}


class BatchId(NamedTuple):
    """Idempotency key for a write. Batches may arrive in any order."""

    source: str
    number: int = 0

    @property
    def record(self) -> str:
        """Relative path of the folder that marks this batch as committed."""
        return f"_changes/{hashlib.sha256(self.source.encode()).hexdigest()[:24]}-{self.number}"


class Table:
    """A Parquet table with a declared schema, optionally partitioned by one date column.

    Each write returns the partitions it added rows to, as ISO dates, and is a no-op if its
    ``batch`` is already committed. Rows are shuffled by day to avoid small files, unless the caller
    marks them as already ``clustered``. Reads also complete pending commits, so every job other
    than the writer must use :meth:`for_reading`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._owns_swaps = True

    def for_reading(self) -> Table:
        """Return a handle for readers, which raises on a pending commit instead of finishing it."""
        reader = copy.copy(self)
        reader._owns_swaps = False
        return reader

    def exists(self) -> bool:
        """Return whether the table has ever been written to, even with an empty batch."""
        return any(map(self._folder.exists, ("_SUCCESS", "_changes"))) or bool(
            self._entries()
        )

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether the batch has been committed."""
        self._finish_swap()
        return batch is not None and self._folder.exists(batch.record)

    def days(self, window: DayRange | None = None) -> list[date]:
        """Return non-empty partition dates, oldest first, optionally limited to ``window``."""
        values = set(self._partitions(self._entries())) - {_NULL_PARTITION}
        return sorted(
            day
            for day in map(date.fromisoformat, values)
            if not window or day in window
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``: at most one per calendar day."""
        days_df = df.select(self.partition_by).distinct().select(self._partition_name())
        return sorted(day for (day,) in days_df.collect())

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table or the given partitions. A table that does not exist reads as empty."""
        entries = self._entries(partitions)
        if not entries:
            return literal_frame(self.spark, [], self.schema.toDDL())
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{name}" for name in entries]
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with overriding(
            self.spark, _MOUNTED_SETTINGS if self.path.startswith("file:") else {}
        ):
            return reader.parquet(*map(literal_path, paths)).selectExpr(
                *self.schema.names
            )

    def append(
        self, df: DataFrame, batch: BatchId | None = None, *, clustered: bool = False
    ) -> list[str]:
        """Append ``df`` without modifying existing rows."""
        # A plain append would also commit any files that a killed job left in _temporary.
        if batch is not None or self._folder.exists("_temporary"):
            return self.replace(df, (), batch, clustered=clustered)
        self._entries()
        observation = Observation()
        partitions = F.collect_set(self._partition_name()).alias("partitions")
        self._write(
            df,
            self.path,
            clustered,
            lambda out_df: out_df.observe(observation, partitions),
        )
        return sorted(observation.get["partitions"])

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        batch: BatchId | None = None,
        *,
        clustered: bool = False,
    ) -> list[str]:
        """Overwrite the whole table or the given partitions with ``df``.

        A listed partition that receives no new rows is cleared.
        """
        if self.holds(batch):
            return []
        old_entries = self._entries(partitions)
        staging_path = f"_changes/{uuid.uuid4().hex}"
        self._write(df, f"{self.path}/{staging_path}/new", clustered)
        new_entries = self._folder.names(f"{staging_path}/new")
        manifest = [batch.record if batch else staging_path, *old_entries]
        self._folder.write_text(f"{staging_path}/plan", "\n".join(manifest))
        self._folder.move(staging_path, _PENDING_PATH)
        self._finish_swap()
        return self._partitions(new_entries)

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        batch: BatchId | None = None,
        *,
        from_cache: bool = False,
    ) -> list[str]:
        """Merge ``updates_df`` into the table, rewriting only the affected partitions.

        ``merge_fn`` receives the updates unioned with the same columns of the existing rows, and
        reduces them to one table row per key. Finding the affected partitions takes an extra pass,
        so the updates are cached unless ``from_cache`` indicates that they already are.
        """
        if self.holds(batch):
            return []

        def rewrite_partitions(partitions: list[str] | None) -> list[str]:
            existing_df = self.read(partitions).selectExpr(*updates_df.columns)
            return self.replace(
                merge_fn(existing_df.unionByName(updates_df)), partitions, batch
            )

        if self.partition_by is None:
            return rewrite_partitions(None)
        if from_cache:
            return rewrite_partitions(
                self.partitions_of(updates_df) if self._entries() else []
            )
        with cached(updates_df):
            return rewrite_partitions(self.partitions_of(updates_df))

    def accumulate(
        self,
        df: DataFrame,
        batch: BatchId | None,
        merge_fn: MergeFunction = lambda df: df,
        max_appends: int = 32,
    ) -> list[str]:
        """Append a small batch, then compact affected partitions with over ``max_appends`` writes.

        Compaction merges small files and applies ``merge_fn``. Until then, readers merge on read.
        """
        affected = self.append(df, batch)
        to_compact = [
            partition
            for partition in affected
            if self._writes_in(partition) > max_appends
        ]
        if to_compact:
            self.replace(merge_fn(self.read(to_compact)), to_compact)
        return affected

    def _writes_in(self, partition: str) -> int:
        files = self._folder.names(partition and f"{self.partition_by}={partition}")
        return len(set(_WRITE_ID.findall(" ".join(files))))

    def _partition_name(self) -> Column:
        if self.partition_by is None:
            return F.lit(_WHOLE_TABLE)
        return F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
        )

    def _partitions(self, entries: list[str]) -> list[str]:
        return sorted({name.partition("=")[2] for name in entries})

    def _entries(self, partitions: Partitions | None = None) -> list[str]:
        """List the table's partition folders, or its data files if it is unpartitioned."""
        self._finish_swap()
        names = self._folder.names()
        prefix = f"{self.partition_by}=" if self.partition_by else "part-"
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self.path} holds files that belong to no table of this kind"
            )
        if partitions is None:
            return names
        requested = set(map(str, partitions))
        return [name for name in names if name.partition("=")[2] in requested]

    def _write(
        self,
        df: DataFrame,
        path: str,
        clustered: bool,
        observe_fn: MergeFunction = lambda df: df,
    ) -> None:
        df = df.selectExpr(
            *(
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.schema
            )
        )
        if self.partition_by is None:
            observe_fn(df).write.mode("append").parquet(path)
            return
        with overriding(df.sparkSession, _BY_DAY_SETTINGS):
            output_df = df if clustered else df.hint("rebalance", self.partition_by)
            observe_fn(output_df).write.mode("append").partitionBy(
                self.partition_by
            ).parquet(path)

    def _finish_swap(self) -> None:
        """Complete the pending commit of a fully staged write, if any. Every step is idempotent."""
        folder = self._folder
        if not folder.exists(_PENDING_PATH):
            return
        if not self._owns_swaps:
            raise RuntimeError(
                f"{self.path} is being changed; retry, or rerun the job that died"
            )
        commit_path, *old_entries = folder.read_text(f"{_PENDING_PATH}/plan").split(
            "\n"
        )
        for name in sorted(
            set(old_entries) - set(folder.names(f"{_PENDING_PATH}/old"))
        ):
            folder.move(name, f"{_PENDING_PATH}/old/{name}")
        for name in folder.names(f"{_PENDING_PATH}/new"):
            files = (
                f"{name}/{file}" for file in folder.names(f"{_PENDING_PATH}/new/{name}")
            )
            for relative_path in files if folder.exists(name) else [name]:
                folder.move(f"{_PENDING_PATH}/new/{relative_path}", relative_path)
        folder.move(_PENDING_PATH, commit_path)
