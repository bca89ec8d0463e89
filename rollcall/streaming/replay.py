"""Replay stored reports through a streaming job in arrival order, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from rollcall.session import work_folder
from rollcall.sources.folder import Folder
from rollcall.streaming.job import StreamJob


def replay(
    spark: SparkSession,
    path: str,
    job_factory: Callable[[str], StreamJob],
    num_chunks: int = 3,
) -> DataFrame:
    """Replay Parquet reports in equal intervals of arrival time and return the job's final result.

    ``job_factory`` creates the job for a given directory. The job is stopped and recreated after
    each chunk, so only its persisted state carries over.
    """
    work_dir = Folder(spark, work_folder(spark, "replay"))
    job_path = f"{work_dir.path}/job"
    job = job_factory(job_path)

    schema = StructType.fromDDL(job.reads)
    if "landed_at" not in schema.names:
        schema.add("landed_at", TimestampType())
    reports_df = spark.read.schema(schema).parquet(path)
    staged_df = reports_df.withColumn("delivery", _delivery_key(reports_df, num_chunks))
    staged_df.write.partitionBy("delivery").parquet(f"{work_dir.path}/staged")

    for partition_dir in work_dir.names("staged"):
        work_dir.move(
            f"staged/{partition_dir}", f"inbox/{partition_dir.partition('=')[2]}"
        )
        job.catch_up(f"{work_dir.path}/inbox")
        job = job_factory(job_path)
    return job.result()


def _delivery_key(reports_df: DataFrame, num_chunks: int) -> Column:
    """Return a sortable, zero-padded chunk index based on ``landed_at``, falling back to ``rt``."""
    min_ts, max_ts = reports_df.selectExpr(
        "coalesce(unix_seconds(coalesce(min(landed_at), min(rt))), 0)",
        "coalesce(unix_seconds(coalesce(max(landed_at), max(rt))), 0)",
    ).first()
    elapsed = F.unix_seconds(F.coalesce("landed_at", "rt")) - min_ts
    bucket = F.floor(elapsed * num_chunks / (max_ts - min_ts + 1))
    chunk_index = F.least(F.greatest(bucket, F.lit(0)), F.lit(num_chunks - 1))
    return F.lpad(chunk_index.cast("string"), len(str(num_chunks)), "0")
