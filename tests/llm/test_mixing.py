"""Tests for source mix targets against hand-computed values, and budgets against brute force."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.corpus import assign_cyclic_weights
from rollcall.llm.mixing import SourceMix, solve_bounded_knapsack, fit_budget
from rollcall.session import literal_frame
from tests.llm.samples import (
    LONG_ROWS,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)


def totals(plan):
    totals_df = plan.groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies"))
    )
    return {
        source: (target, sampled_size)
        for source, target, sampled_size in totals_df.collect()
    }


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 200),
)
def test_bounded_knapsack_matches_brute_force(counts, budget):
    lengths = np.array(list(counts), np.int64)
    limits = np.array(list(counts.values()), np.int64)
    quotas = solve_bounded_knapsack(lengths, limits, budget)
    subsets = product(*(range(limit + 1) for limit in limits))
    assert ((quotas >= 0) & (quotas <= limits)).all()
    assert abs(lengths @ quotas - budget) == min(
        abs(lengths @ subset - budget) for subset in subsets
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 3000)
    counts, budget = 10**9 // lengths, 10**12 + 7
    quotas = fit_budget(lengths, counts, budget)
    assert lengths @ quotas == budget
    assert quotas / counts == pytest.approx(budget / (lengths @ counts), rel=1e-3)


@pytest.mark.usefixtures("either_join")
def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {
        "tiny": [2],
        "small": [4, 6],
        "large": [1, 2, 4, 8, 16, 32],
        None: [5] * 4,
        "off": [5],
    }
    rows = [
        (n, "w " * size, source)
        for source in sizes
        for n, size in enumerate(sizes[source])
    ]
    weight_rows = [
        ("tiny", 4),
        ("small", 2),
        ("large", 1),
        (None, 1),
        ("absent", 9),
        ("off", -1),
    ]
    weights = literal_frame(spark, weight_rows, "source string, weight int")
    assert totals(SourceMix().plan(make_documents_df(spark, rows), weights)) == {
        "tiny": (6, 6),
        "small": (30, 30),
        "large": (32, 32),
        None: (32, 30),
        "off": (0, 0),
    }


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = EDGE_CASE_ROWS + LONG_ROWS + [(1, None, "no words")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    weights = assign_cyclic_weights(docs)
    assert dict(weights.collect()) == {"a": 1, "b": 2, "no words": 3, "é": 1, None: 2}
    plan = SourceMix().plan(docs, weights).collect()
    mixed_df = SourceMix().apply(docs, weights)
    sizes = Counter((doc_id, len(split_words(text))) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    assert mixed_df.columns == docs.columns
    planned_copies = Counter(
        (row.doc_id, "mine") for row in plan for _ in range(row.copies)
    )
    assert collect_multiset(mixed_df, "doc_id", "copies") == planned_copies
    assert planned_copies[-4, "mine"] == 6


def test_equal_length_sampling_depends_on_seed_not_row_order(spark):
    rows = [(n, "same length", "a") for n in range(300)]
    weights = literal_frame(spark, [("a", 1)], "source string, weight int")
    baseline, reordered, reseeded = (
        collect_multiset(
            SourceMix(share=0.5, seed=seed).apply(
                make_documents_df(spark, input_rows), weights
            ),
            "doc_id",
        )
        for input_rows, seed in ((rows, 0), (rows[::-1], 0), (rows, 1))
    )
    assert len(baseline) == 150
    assert baseline == reordered != reseeded


def test_sample_corpus_sources_meet_targets(spark, corpus):
    mix = queries.source_mix(spark, corpus.folder)
    targets, sampled_sizes = zip(*totals(mix).values(), strict=True)
    assert sampled_sizes == pytest.approx(targets, rel=1e-3)
    assert sum(targets) == pytest.approx(mix.agg(F.sum("size")).first()[0])
    assert mix.filter("taken > 3 * size").isEmpty()


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents_df(spark, [])
    assert SourceMix().apply(docs, assign_cyclic_weights(docs)).isEmpty()
