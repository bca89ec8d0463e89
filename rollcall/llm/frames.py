"""DataFrame helpers for corpus operators: row keys, size-checked broadcasts and row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rollcall.session import overriding

ROW_KEY = ("doc_id", "text_key")
MAX_BROADCAST_BYTES = 32 << 20


def text_key() -> Column:
    """Return the text hash that distinguishes rows with the same ``doc_id``."""
    return F.xxhash64(text_bytes())


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and UTF-8 ``text`` of each document."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        text_bytes().alias("text"),
    )


def limit_arrow_batch_size(
    spark: SparkSession, size: int = 4 << 20
) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batch bytes, since the JVM and Python each buffer several copies."""
    return overriding(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(size)})


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the row key and nest all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(
        "doc_id", text_key().alias("text_key"), F.struct("*").alias("row")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal."""
    aliases = {key: f"other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def exclude_by_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join on the row key against ``excluded_keys``, which should be cheap to read twice."""
    keys = broadcast_if_small(excluded_keys.select(*ROW_KEY))
    return null_safe_join(select_keyed_rows(docs), keys, ROW_KEY, "left_anti").select(
        "row.*"
    )


def fits_in_broadcast(df: DataFrame) -> bool:
    """Return whether the summed in-memory row size estimates fit in ``MAX_BROADCAST_BYTES``."""
    total_bytes = df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()[0]
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Otherwise Spark uses a shuffle join.

    Pass a materialized DataFrame: it is read twice, and Spark applies skew join optimization only
    when neither side comes directly from an aggregate.
    """
    return F.broadcast(df) if fits_in_broadcast(df) else df


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType(elementType=item_type):
            payload_bytes = F.aggregate(
                value,
                F.lit(8).cast("long"),
                lambda acc, x: acc + _estimate_bytes(x, item_type),
            )
        case StructType(fields=fields):
            payload_bytes = sum(
                _estimate_bytes(value[field.name], field.dataType) for field in fields
            )
        case _:
            payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + 8


def build_top_count_filter(counts_df: DataFrame, limit: int) -> Column:
    """Build a predicate on ``count`` that keeps at most ``limit`` of the most frequent rows."""
    # The histogram is safe to collect: N occurrences have fewer than sqrt(2N) distinct counts.
    histogram = counts_df.groupBy("count").agg(F.count("*").alias("rows")).toArrow()
    counts, n_rows = (
        column.to_numpy() for column in histogram.sort_by("count").columns
    )
    return F.col("count") > int(
        counts[n_rows[::-1].cumsum()[::-1] > limit].max(initial=0)
    )


def with_position(
    df: DataFrame,
    group: Sequence[str],
    draw: Column,
    ties: Sequence[Column],
    bucket_bits: int,
) -> DataFrame:
    """Add a consecutive zero-based ``position`` within each group, ordered by a 64-bit hash.

    To avoid processing a whole group in one task, rows are bucketed by the top bits of ``draw``.
    Buckets are numbered independently and offset by the cumulative bucket sizes. ``df`` is read
    twice and must be deterministic.
    """
    bucketed = df.withColumns(
        {"draw": draw, "bucket": F.shiftright(draw, 64 - bucket_bits)}
    )
    bucket_keys = [*group, "bucket"]
    running_total = F.sum("count").over(Window.partitionBy(*group).orderBy("bucket"))
    bucket_sizes = bucketed.groupBy(*bucket_keys).count()
    offsets = bucket_sizes.select(
        *bucket_keys, (running_total - F.col("count")).alias("offset")
    )
    local_position = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("draw", *ties)) - 1
    )
    return (
        bucketed.withColumn("position", local_position)
        .join(offsets, bucket_keys)
        .withColumn("position", F.col("offset") + F.col("position"))
        .drop("draw", "bucket", "offset")
    )
