"""Compute exact medians without shuffling all of a key's values to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_LOG_UNIT = 4096


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per non-null key with the ``median`` of its finite, non-null values.

    Values are first counted in narrow logarithmic buckets, whose number does not grow with the row
    count. Only the one or two buckets containing the median are then sorted. ``df`` is read twice.
    """
    bucket = F.expr(
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BUCKETS_PER_LOG_UNIT})"
    )
    counts = df.groupBy(*keys, bucket.alias("band"), value_col).agg(
        F.count("*").alias("n")
    )

    key_window = Window.partitionBy(*keys)
    median_buckets = (
        df.groupBy(*keys, bucket.alias("band"))
        .agg(F.count("*").alias("n"))
        .withColumn("n_all", F.sum("n").over(key_window))
        .withColumn("n_below", F.sum("n").over(key_window.orderBy("band")) - F.col("n"))
        .transform(_filter_median_buckets)
        .drop("n")
    )

    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    return (
        counts.join(median_buckets, [*keys, "band"])
        .withColumn(
            "n_below", F.col("n_below") + F.sum("n").over(bucket_window) - F.col("n")
        )
        .transform(_filter_median_buckets)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def _filter_median_buckets(counts: DataFrame) -> DataFrame:
    return counts.filter("2 * n_below <= n_all AND 2 * (n_below + n) >= n_all")
