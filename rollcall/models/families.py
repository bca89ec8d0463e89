"""Predict from a platform string alone which driver family's rule should parse it."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.functions.dates import utc_midnight
from rollcall.functions.platform_rules import platform_template
from rollcall.operators.handshakes import explode_entries
from rollcall.session import materialize


def classify_platforms(
    reports: DataFrame, catalog: DriverCatalog, test_from: date
) -> DataFrame:
    """Return a naive Bayes ``predicted_family`` for each distinct driver name and platform string.

    The model is trained on the catalog drivers' strings first seen before ``test_from``. Their later
    strings form the test set. For drivers outside the catalog, the prediction suggests a rule.
    """
    data_role = (
        F.when(F.col("family").isNull(), "unknown")
        .when(F.col("first_seen") >= utc_midnight(test_from), "test")
        .otherwise("train")
    )
    platforms = (
        explode_entries(reports, "d", "p")
        .dropna(subset=["d", "p"])
        .groupBy("d", "p")
        .agg(F.min("rt").alias("first_seen"))
    )
    examples = materialize(
        catalog.with_family(platforms).select(
            "d", "p", "family", data_role.alias("data_role")
        ),
        "pairs",
    )
    is_training = F.col("data_role") == "train"
    families = (
        examples.filter(is_training)
        .agg(F.sort_array(F.collect_set("family")))
        .first()[0]
    )
    if len(families) < 2:
        only_family = families[0] if families else None
        return examples.withColumn(
            "predicted_family", F.lit(only_family).cast("string")
        )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True
    )
    featurized = hashing_tf.transform(_with_ngrams(examples))
    label = F.array_position(F.lit(families), F.col("family")) - 1
    model = NaiveBayes(smoothing=0.001).fit(
        featurized.filter(is_training).withColumn("label", label)
    )
    predicted = F.lit(families)[F.col("prediction").cast("int")]
    return model.transform(featurized).select(
        *examples.columns, predicted.alias("predicted_family")
    )


def _with_ngrams(examples: DataFrame) -> DataFrame:
    """Tokenize each platform template into words and symbols, and add the unigrams and bigrams."""
    tokens = F.regexp_extract_all(
        F.lower(platform_template("p")), F.lit(r"\p{L}+|\S"), 0
    )
    bigrams = F.expr(
        "transform(tokens, (t, i) -> concat(nvl(get(tokens, i - 1), ''), ' ', t))"
    )
    return examples.withColumn("tokens", tokens).withColumn(
        "terms", F.concat("tokens", bigrams)
    )
