"""Tests for top-k threshold search against brute-force pairwise scoring."""

import math
import random
from collections import Counter
from operator import mul

import pytest

from rollcall.definitions import definition
from rollcall.llm import queries
from rollcall.llm.top_k import ThresholdSearch, quantize
from rollcall.session import literal_frame
from tests.comparison import assert_same_rows, records, run_sql
from tests.llm.samples import collect_multiset, with_conflicting_columns


def make_vectors_df(spark, rows):
    return literal_frame(spark, rows, "vec_id long, vector array<long>").selectExpr(
        "*", "0 rank"
    )


def expected_neighbours(rows, k):
    valid_rows = {
        (n, tuple(v))
        for n, v in rows
        if n is not None and v is not None and None not in v
    }
    for query_id, query in valid_rows:
        scores = sorted(
            (-sum(map(mul, query, other)), n)
            for n, other in valid_rows
            if n != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_vectors_match_reference_sql(spark, corpus):
    actual = records(queries.nearest_vectors(spark, corpus.folder))
    assert_same_rows(actual, run_sql(corpus.folder, definition("nearest_vectors")))


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(("slices", "block_rows"), [(2, 30), (7, 100)])
def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(
    spark, slices, block_rows
):
    rng = random.Random(slices)
    rows = [(n, [rng.randrange(-3, 3) for _ in range(5)]) for n in range(120)]
    rows += [(200 + n, [2, 2, 2, 2, 2]) for n in range(60)] + rows[:3]
    rows += [
        (300, [0] * 5),
        (301, [-9]),
        (302, []),
        (303, None),
        (304, [1, None]),
        (None, [9] * 5),
    ]
    rows += [(0, [-9] * 5)]
    search = ThresholdSearch(5, slices, block_rows)
    vectors = make_vectors_df(spark, rows)
    assert collect_multiset(search.search(vectors, vectors)) == Counter(
        expected_neighbours(rows, 5)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1])], [(1, [2**29 + 1, 1]), (2, [2**29 + 1, -2]), (3, [-(2**29), 0])]],
)
def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(
    spark, rows
):
    vectors = make_vectors_df(spark, rows)
    assert collect_multiset(ThresholdSearch().search(vectors, vectors)) == Counter(
        expected_neighbours(rows, 5)
    )


def test_raises_when_scores_could_overflow(spark):
    vectors = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        ThresholdSearch().search(vectors, vectors)


def test_only_finite_embeddings_are_quantized(spark):
    rows = [[0.5, -0.001], None, [None], [math.nan], [1.0, -math.inf]]
    embeddings = literal_frame(
        spark, enumerate(rows), "vec_id long, embedding array<float>"
    )
    assert quantize(with_conflicting_columns(embeddings)).collect() == [(0, [128, -1])]
