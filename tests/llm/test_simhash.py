"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from rollcall.llm import bk_trees, queries
from rollcall.llm.simhash import SimHash
from rollcall.session import literal_frame
from tests.llm.samples import (
    LONG_ROWS,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text):
    words = split_words(text)
    starts = range(max(len(words) - 3, bool(words)))
    hashes = Counter(
        xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts
    )
    votes = (
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(votes) if 2 * count > hashes.total()
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def expected_component_roots(values, radius):
    roots = {}
    for start in sorted(values):
        stack = [start]
        while stack:
            if (value := stack.pop()) not in roots:
                roots[value] = start
                stack += [other for other in values if distance(value, other) <= radius]
    return roots


def expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    roots = expected_component_roots({value for _, value in fingerprints}, 4)
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    component_ids = {roots[value]: doc_id for doc_id, value in rows_with_id}
    return Counter(
        (doc_id, value, component_ids.get(roots[value]))
        for doc_id, value in fingerprints
    )


def test_sample_corpus_components_match_brute_force(spark, corpus):
    rows = queries.simhash_components(spark, corpus.folder).collect()
    assert {len(row.fingerprint) for row in rows} == {16}
    groups = Counter(
        (doc_id, int(hex_value, 16), component_id)
        for doc_id, hex_value, component_id in rows
    )
    assert groups == expected_groups(corpus.table("documents").collect())


def test_edge_case_rows_get_fingerprint_and_component(spark):
    rows = EDGE_CASE_ROWS + LONG_ROWS
    actual = (
        SimHash()
        .components(with_conflicting_columns(make_documents_df(spark, rows)))
        .collect()
    )
    groups = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    assert groups == expected_groups(rows)
    assert groups[None, 0, -3] == 1


@pytest.mark.usefixtures("either_join")
def test_finds_near_duplicates_across_trees_in_skewed_shard(spark):
    rng, values = random.Random(1), [0]
    for step in range(600):
        bits = rng.sample(range(40 if step < 500 else 0, 64), rng.choice([3, 4, 4, 5]))
        values.append(values[-1] ^ sum(1 << bit for bit in bits))
    values = set(np.array(values, np.uint64).view(np.int64).tolist())
    fingerprints = literal_frame(
        spark, [(value,) for value in values], "fingerprint long"
    )
    roots = dict(
        bk_trees.find_near_duplicate_components(fingerprints, 4, tree_size=12).collect()
    )
    assert {
        value: roots.get(value, value) for value in values
    } == expected_component_roots(values, 4)


@given(st.lists(st.integers(-300, 300), min_size=1, unique=True), st.integers(0, 5))
def test_bk_tree_radius_search_matches_brute_force(values, radius):
    nodes = np.array(values)
    roots = np.zeros(len(values), np.int64)
    parents, edges = bk_trees.build_trees(nodes, roots)
    assert edges[1:].tolist() == list(
        map(distance, values[1:], nodes[parents[1:]].tolist())
    )
    actual = bk_trees.search_trees(nodes, parents, edges, nodes, roots, radius)
    expected = [[a, b] for a in values for b in values if 0 < distance(a, b) <= radius]
    assert sorted(actual.T.tolist()) == sorted(expected)


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**7, 10**9, 10**12])
)
def test_near_duplicates_share_a_shard_at_any_corpus_size(bits, corpus_size):
    difference = sum(1 << bit for bit in bits)
    assert any(
        mask & difference == 0 for mask in bk_trees.build_shard_masks(corpus_size, 4)
    )


def test_deduplicate_keeps_one_row_per_component(spark):
    original = generate_text(1, 3000)
    near_duplicates = [(100 + n, f"{original} {n % 7}".upper(), "a") for n in range(40)]
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + near_duplicates)
    )
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [-3, None, -4, -5, -5, -6, -(2**63), 100]
    assert collect_multiset(deduplicated_df, "doc_id", "row") == Counter(
        (doc_id, "mine") for doc_id in expected_ids
    )


def test_deduplicate_handles_empty_input(spark):
    assert SimHash().deduplicate(make_documents_df(spark, [])).isEmpty()
