"""Predict which active groups will stop connecting, using a model trained on historical churn."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.day_range import DayRange
from rollcall.functions.dates import utc_day
from rollcall.session import materialize

# The last feature estimates how many active days a group has missed, given its usual frequency.
_FEATURES = (
    "log(silence)",
    "log(active_days)",
    "log(known_days)",
    "log(tenure)",
    "(silence - 1) * known_days / (tenure - silence + 7)",
)


def predict_churn(
    daily: DataFrame,
    cut_off: date,
    horizon_days: int = 28,
    training_weeks: int | None = None,
) -> DataFrame:
    """Predict each recently active group's probability of churning at ``cut_off``.

    A group churns if it has no rows in the ``horizon_days`` starting at the cut-off. A logistic
    regression is trained on earlier weekly cut-offs whose label windows end before this one: all of
    them, or the last ``training_weeks``. Features use a group's full history. ``churned`` is the
    actual outcome, for model evaluation.
    """
    input_range = DayRange(None, cut_off + timedelta(horizon_days))
    activity = materialize(
        daily.filter(input_range.covers("ts") & F.col("gid").isNotNull())
        .select("gid", F.datediff(utc_day("ts"), F.lit(cut_off)).alias("day"))
        .distinct()
        .groupBy("gid")
        .agg(F.collect_list("day").alias("days")),
        "calendars",
    )
    first_day = activity.agg(F.min(F.array_min("days"))).first()[0] or 0
    training_origins = range(-horizon_days, first_day, -7)[:training_weeks]
    probability = _fit_logistic_regression(
        _build_examples(activity, training_origins, horizon_days)
    )
    return _build_examples(activity, [0], horizon_days).select(
        "gid", "active_days", "churned", probability.alias("churn_probability")
    )


def _build_examples(
    activity: DataFrame, origins: Sequence[int], horizon_days: int
) -> DataFrame:
    """Build features and a churn label for each origin day and group active shortly before it."""
    return (
        activity.withColumn(
            "origin", F.explode(F.lit(list(origins)).cast("array<int>"))
        )
        .selectExpr("gid", "transform(days, day -> origin - day) AS ages")
        .selectExpr("*", "filter(ages, age -> age > 0) AS past")
        .selectExpr(
            "gid",
            f"size(filter(past, age -> age <= {horizon_days})) AS active_days",
            "size(past) AS known_days",
            "array_min(past) AS silence",
            "array_max(past) AS tenure",
            f"NOT exists(ages, age -> age <= 0 AND age > -{horizon_days}) AS churned",
        )
        .filter("active_days > 0")
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over the example columns."""
    weighted = materialize(
        examples.groupBy(*examples.drop("gid").columns).count(), "examples"
    )
    label_counts = dict(weighted.groupBy("churned").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2))

    features = [F.expr(feature) for feature in _FEATURES]
    training = weighted.withColumns(
        {
            "features": array_to_vector(F.array(*features)),
            "label": F.col("churned").cast("double"),
        }
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(training)
    # Round to six decimals to hide floating-point noise from the summation order across tasks.
    weights = (round(float(weight), 6) for weight in model.coefficients)
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 6)))))
