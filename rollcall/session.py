"""Spark session setup and helpers for writing intermediate results to shared storage."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("rollcall").config(map=conf).getOrCreate()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared storage and reading them back.

    Unlike cached blocks, the files survive executor loss and give the optimizer accurate size
    statistics. They are deleted when the Spark application ends.
    """
    spark = rows.sparkSession
    path = work_folder(spark, prefix)
    rows.write.parquet(path)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).deleteOnExit(jpath)
    return spark.read.schema(rows.schema).parquet(path)


def on_all_cores(rows: DataFrame) -> DataFrame:
    """Repartition a scan of few or unsplittable files. Use before work that justifies a shuffle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() * 2 > parallelism:
        return rows
    return rows.repartition(parallelism)


def task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a task count that uses every core and averages at most ``rows_per_task`` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost blocks are recomputed from lineage."""
    with overriding(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    _configure(spark, settings)
    try:
        yield
    finally:
        _configure(spark, previous_settings)


@contextmanager
def small_splits(*inputs: DataFrame, max_bytes: int = 16 << 20) -> Iterator[None]:
    """Temporarily cap the input split size and use at least one shuffle partition per split.

    Intended for high-cardinality aggregations, whose tasks need many times their input in memory.
    """
    spark = inputs[0].sparkSession
    split_bytes = min(max_bytes, spark._jconf.filesMaxPartitionBytes())
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        # A DataFrame keeps the splits of its first plan, so select("*") forces a new plan.
        n_splits = sum(df.select("*").rdd.getNumPartitions() for df in inputs)
        n_partitions = max(
            n_splits, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        with overriding(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            yield


def _configure(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or metadata that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
