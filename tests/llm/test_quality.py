"""Tests for the quality classifier on held-out labels, and its components against dense NumPy."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic,
    compute_text_statistics,
)
from rollcall.session import literal_frame
from tests.llm.samples import (
    LONG_ROWS,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Every third document is deliberately corrupted to serve as a low-quality example.
ROWS = [
    (n, generate_text(n, 40 + n).replace(" ", " " if n % 3 else "$$$ "), "a")
    for n in range(60)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(45)]


def make_labels_df(spark, rows):
    return literal_frame(spark, rows, "doc_id long, quality int")


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_data):
    folder = sample_data("0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = queries.quality_scores(spark, folder)
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == (held_out.score >= 0.7)).all()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.97
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.01


@pytest.mark.usefixtures("either_join")
def test_aggregated_normal_equations_match_dense_ridge_solution(spark):
    model = fit_quality_model(
        make_documents_df(spark, ROWS, 7), make_labels_df(spark, LABELS), penalty=0.5
    )
    features = model.features(
        np.array([compute_text_statistics(text.encode()) for _, text, _ in ROWS[:45]])
    )
    labels = np.array([label for _, label in LABELS])
    gram = features.T @ features + 0.5 * np.eye(features.shape[1])
    solution = np.linalg.solve(gram, features.T @ (labels - labels.mean()))
    assert model.weights == pytest.approx(solution)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=1)(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=8))
def test_isotonic_regression_matches_min_max_formula(points):
    values, weights = np.array(points).T

    def min_weighted_mean(start, index):
        stops = range(index + 1, len(points) + 1)
        return min(
            np.average(values[start:stop], weights=weights[start:stop])
            for stop in stops
        )

    expected = [
        max(min_weighted_mean(n, i) for n in range(i + 1)) for i in range(len(points))
    ]
    assert fit_isotonic(values, weights) == pytest.approx(expected)


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ROWS + EDGE_CASE_ROWS + LONG_ROWS)
    )
    edge_case_labels = [(None, 1), (50, None), (51, 7), (-4, 1), (-4, 1), (999, 0)]
    model = fit_quality_model(
        docs, with_conflicting_columns(make_labels_df(spark, LABELS + edge_case_labels))
    )
    scores = collect_multiset(
        model.score(docs.withColumnRenamed("source", "score")), "text", "score"
    )
    assert scores.total() == docs.count()
    score_by_text = dict(list(scores))
    assert all(
        0 <= score == pytest.approx(score_by_text[text]) and score <= 1
        for text, score in scores
    )
    assert score_by_text[None] == pytest.approx(score_by_text[""])

    accepted_df = model.accepted(docs.where("doc_id BETWEEN 45 AND 59"), threshold=0.7)
    assert accepted_df.columns == docs.columns
    assert sorted(collect_multiset(accepted_df, "doc_id")) == [
        (n,) for n in range(45, 60) if n % 3
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_score_is_constant_with_empty_or_single_class_labels(spark, labels, score):
    docs = make_documents_df(spark, ROWS[:4])
    scored_df = fit_quality_model(docs, make_labels_df(spark, labels)).score(docs)
    assert set(collect_multiset(scored_df, "score")) == {(score,)}


def test_empty_input_returns_no_scores(spark):
    docs = make_documents_df(spark, [])
    assert fit_quality_model(docs, make_labels_df(spark, LABELS)).score(docs).isEmpty()
