"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This reduces training
to a fixed-size linear system whose terms are aggregated per partition, so every labelled row is
used without being collected to the driver.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import Batches, split_batches_by_cost, flatten_lists
from rollcall.llm.frames import fits_in_broadcast, text_bytes
from rollcall.session import materialize, on_all_cores

# Character classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".,",
    string.punctuation.encode().translate(None, b".,"),
)
_CLASS_MEMBERS = np.array(
    [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES]
)
_SHORT_WORD_BYTES = 3
_ROWS_PER_STEP = 2048
_CALIBRATION_BINS_PER_UNIT = 512
_DEFAULT_SCORE = 0.5


def compute_text_statistics(text: bytes) -> np.ndarray:
    """Compute length, word shape, repetition and character class statistics for a UTF-8 text."""
    words = text.split()
    counts = Counter(words)
    bigrams = set(zip(words, words[1:], strict=False))
    n_words = max(len(words), 1)
    word_stats = [
        sum(count for word, count in counts.items() if len(word) <= _SHORT_WORD_BYTES),
        len(words) - len(counts),
        max(counts.values(), default=1) - 1,
        n_words - 1 - len(bigrams),
    ]
    byte_class_counts = _CLASS_MEMBERS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = np.append(
        np.divide(word_stats, n_words), byte_class_counts / max(len(text), 1)
    )
    return np.append(np.log1p([len(words), len(text) / n_words]), np.sqrt(ratios))


N_STATISTICS = len(compute_text_statistics(b""))


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample ``n_features`` features for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(centre), n_features)) / bandwidths[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies + self.phases
        return np.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with a calibration curve from score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1], replacing any existing column of that name.

        The score depends only on the full, untruncated text, so duplicates get the same score. Null
        text is scored as empty. Other columns are preserved, and empty input returns no rows.
        """
        return on_all_cores(docs).withColumn("score", self._probability())

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return on_all_cores(docs).filter(self._probability() >= threshold)

    def _probability(self) -> Column:
        features = self.features
        weights = self.weights
        curve = (self.knots, self.probabilities)

        def predict_proba(texts: pa.Array) -> pa.Array:
            chunks = np.array_split(
                _build_statistics_matrix(texts), len(texts) // _ROWS_PER_STEP + 1
            )
            ridge_scores = np.concatenate(
                [features(chunk) @ weights for chunk in chunks]
            )
            return pa.array(np.interp(ridge_scores, *curve))

        return F.arrow_udf(predict_proba, "double")(text_bytes())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    kernel_width: float = 4.0,
    penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Null ids and other label values are ignored. Multiple labels for one id are averaged, and each
    duplicate document is a separate example. With no examples every text scores 0.5; with a single
    class every text scores that class's label. ``kernel_width`` is measured in standard deviations
    of the statistics.
    """
    examples = materialize(_build_training_examples(docs, labels), "quality-examples")
    columns = [F.col("statistics")[index] for index in range(N_STATISTICS)]
    prior, means, stddevs = examples.agg(
        F.avg("label"),
        F.array(*map(F.avg, columns)),
        F.array(*map(F.stddev_pop, columns)),
    ).first()
    if prior is None:
        dummy_features = FourierFeatures.draw(
            np.zeros(N_STATISTICS), np.ones(N_STATISTICS), 1, seed
        )
        return QualityModel(
            dummy_features, np.zeros(1), np.zeros(1), np.full(1, _DEFAULT_SCORE)
        )

    bandwidths = kernel_width * np.where(np.isclose(stddevs, 0), 1, stddevs)
    features = FourierFeatures.draw(np.array(means), bandwidths, n_features, seed)
    gram, moments = _compute_normal_equations(examples, features, prior)
    inverse = np.linalg.inv(gram + penalty * np.eye(n_features))
    weights = inverse @ moments
    score_fn = partial(
        _compute_leave_one_out_scores,
        features=features,
        weights=weights,
        inverse=inverse,
    )
    scores = examples.mapInArrow(
        partial(score_fn, prior=prior), "ridge double, label double"
    )
    return QualityModel(features, weights, *_calibrate(scores))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``statistics`` and ``label`` of each labelled row, without shuffling any text."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * N_STATISTICS
        return pa.ListArray.from_arrays(
            offsets, _build_statistics_matrix(texts).ravel()
        )

    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label")), "labels"
    )
    texts = on_all_cores(docs.select("doc_id", "text"))
    statistics_col = F.arrow_udf(compute_statistics, "array<double>")(
        text_bytes()
    ).alias("statistics")
    if fits_in_broadcast(doc_labels):
        return texts.join(F.broadcast(doc_labels), "doc_id").select(
            statistics_col, "label"
        )
    return (
        texts.select("doc_id", statistics_col).join(doc_labels, "doc_id").drop("doc_id")
    )


def _build_statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.reshape(
        [compute_text_statistics(text.as_py()) for text in texts], (-1, N_STATISTICS)
    )


def _featurize_examples(
    batches: Batches, features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in split_batches_by_cost(
        batches, lambda rows: np.ones(len(rows), np.int64), _ROWS_PER_STEP
    ):
        statistics = flatten_lists(batch["statistics"])[0].reshape(-1, N_STATISTICS)
        yield features(statistics), batch["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for centred labels by adding per-partition sums element-wise."""
    n_features = len(features.phases)

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros((n_features, n_features + 1))
        for feature_matrix, labels in _featurize_examples(batches, features):
            total += feature_matrix.T @ np.column_stack(
                [feature_matrix, labels - prior]
            )
        if total.any():
            yield pa.record_batch(
                {"equation": np.arange(n_features), "terms": list(total)}
            )

    entries = (
        examples.mapInArrow(sum_partition, "equation long, terms array<double>")
        .select("equation", F.posexplode("terms").alias("term", "value"))
        .groupBy("equation", "term")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    system = np.zeros((n_features, n_features + 1))
    system[entries["equation"].to_numpy(), entries["term"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return system[:, :n_features], system[:, n_features]


def _compute_leave_one_out_scores(
    batches: Batches,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
    prior: float,
) -> Batches:
    """Compute each example's leave-one-out score in closed form.

    Calibrating on these avoids leakage as a holdout fold would, without reserving any labels.
    """
    for feature_matrix, labels in _featurize_examples(batches, features):
        leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
        ridge_scores = (feature_matrix @ weights - leverage * (labels - prior)) / (
            1 - leverage
        )
        yield pa.record_batch({"ridge": ridge_scores, "label": labels})


def _calibrate(scores: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the mean labels of about 1,000 narrow score bins."""
    clipped_score = F.least(F.greatest("ridge", F.lit(-1.0)), F.lit(1.0))
    bins = scores.groupBy(F.floor(clipped_score * _CALIBRATION_BINS_PER_UNIT)).agg(
        F.avg(clipped_score), F.avg("label"), F.count("*")
    )
    _, knots, positive_rates, counts = np.array(sorted(bins.collect())).T
    return knots, fit_isotonic(positive_rates, counts)


def fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence to ``values`` by pooling adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights, strict=True):
        length = 1
        while pools and pools[-1][0] > mean:
            last_mean, last_weight, last_length = pools.pop()
            mean = (mean * weight + last_mean * last_weight) / (weight + last_weight)
            weight, length = weight + last_weight, length + last_length
        pools.append((mean, weight, length))
    return np.concatenate([np.full(length, mean) for mean, _, length in pools])
