"""Queries that fit and apply the models on a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.day_range import DayRange
from rollcall.models.anomalies import score_daily_anomalies
from rollcall.models.churn import predict_churn
from rollcall.models.families import classify_platforms
from rollcall.models.forecast import forecast_active_groups
from rollcall.models.rule_induction import induce_rules
from rollcall.models.segments import segment_groups
from rollcall.session import materialize
from rollcall.sources.dataset import TODAY, Dataset


def group_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each active group does not connect in the next four weeks."""
    return predict_churn(Dataset(spark, folder).history(), cut_off=date(2023, 11, 27))


def driver_usage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each driver's daily active groups two weeks ahead, alongside the actual values."""
    horizon = DayRange(date(2023, 12, 11), date(2023, 12, 25))
    return forecast_active_groups(Dataset(spark, folder).history(), horizon)


def group_usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the groups into five segments of similar usage."""
    return segment_groups(Dataset(spark, folder).history())


def platform_family_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each platform string's family, to suggest a parsing rule for unknown drivers."""
    dataset = Dataset(spark, folder)
    return classify_platforms(
        dataset.reports(), dataset.catalog(), test_from=date(2024, 1, 1)
    )


def platform_rule_induction(spark: SparkSession, folder: str) -> DataFrame:
    """Learn extraction rules for platform strings that have no rule or fail to parse."""
    dataset = Dataset(spark, folder)
    return induce_rules(dataset.history(), dataset.catalog())


def unusual_group_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Return every group's reported days, sorted by descending anomaly score."""
    dataset = Dataset(spark, folder)
    # Materialize first: a global sort samples its input, which would compute the scores twice.
    scores = materialize(
        score_daily_anomalies(dataset.reports(), dataset.history(), TODAY), "scores"
    )
    return scores.orderBy(F.desc("score"), "gid", "dt")
