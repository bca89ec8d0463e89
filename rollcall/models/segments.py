"""Cluster groups into segments by connection volume, activity pattern and number of drivers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_day
from rollcall.session import cached, materialize

_FEATURES = (
    "log1p(greatest(connections, 0))",
    "active_days",
    "weekend_share",
    "log(n_drivers)",
)


def build_usage_profiles(daily: DataFrame) -> DataFrame:
    """Compute each group's connections, active days, share of weekend days and driver count."""
    return (
        daily.filter("gid IS NOT NULL")
        .groupBy("gid")
        .agg(
            F.sum("c").alias("connections"),
            F.collect_set(utc_day("ts")).alias("days"),
            F.collect_set("d").alias("drivers"),
        )
        .selectExpr(
            "gid",
            "connections",
            "size(days) AS active_days",
            "size(filter(days, day -> weekday(day) >= 5)) / size(days) AS weekend_share",
            "size(drivers) AS n_drivers",
        )
    )


def segment_groups(
    daily: DataFrame, n_segments: int = 5, starts: int = 4, partitions: int = 8
) -> DataFrame:
    """Return usage profiles with a ``segment`` assigned by k-means on standardized features.

    Segments are numbered in ascending order of connections. Each iteration runs in ``partitions``
    tasks regardless of the number of groups; increase it for many millions of groups.
    """
    profiles = materialize(build_usage_profiles(daily), "profiles")
    stat_exprs = (
        f"array(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
        for expr in _FEATURES
    )
    n_groups, *feature_stats = profiles.selectExpr("count(*)", *stat_exprs).first()
    if n_groups == 0:
        return profiles.withColumn("segment", F.lit(0))

    z_scores = (
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    )
    features_df = profiles.withColumn("features", array_to_vector(F.array(*z_scores)))
    # Initialization samples by row position, so fix the partitioning and order for reproducibility.
    train_df = features_df.repartition(partitions, "gid")
    model = _fit_best_kmeans(
        train_df.sortWithinPartitions("gid").select("features"), n_segments, starts
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return model.transform(features_df).select(*profiles.columns, segment)


def _fit_best_kmeans(train_df: DataFrame, k: int, starts: int) -> KMeansModel:
    """Return the best model across several seeds, as one run can reach a poor local optimum."""
    # The default solver fails when there are fewer than k distinct points.
    estimators = [
        KMeans(k=k, initSteps=k, maxIter=100, solver="row", seed=n)
        for n in range(starts)
    ]
    fit = inheritable_thread_target(train_df.sparkSession)(
        lambda kmeans: kmeans.fit(train_df)
    )

    def ranking_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), round(model.summary.trainingCost, 6)

    with cached(train_df), ThreadPoolExecutor(starts) as pool:
        return min(pool.map(fit, estimators), key=ranking_key)
