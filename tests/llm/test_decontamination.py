"""Test winnowing-based decontamination against a brute-force n-gram matcher."""

import random
from collections import Counter

import pytest

from rollcall.definitions import definition
from rollcall.llm import queries
from rollcall.llm.decontamination import Winnowing
from rollcall.session import literal_frame
from tests.comparison import assert_same_rows, records, run_sql
from tests.llm.samples import (
    LONG_ROWS,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        literal_frame(spark, items, "item_id long, text string")
    )


def expected_overlaps(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text, _ in rows:
        words = split_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), tuple(sorted(matched_positions)), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def collect_overlaps(overlaps_df):
    for row in overlaps_df.collect():
        matched_positions = tuple(
            position for span in row.spans for position in range(*span)
        )
        assert len(matched_positions) == row.n_hit
        assert not {span.start for span in row.spans} & {
            span.stop for span in row.spans
        }
        yield row.doc_id, row.n_words, matched_positions, tuple(row["items"])


def test_overlaps_match_reference_sql_on_sample_corpus(spark, corpus):
    actual = records(queries.benchmark_overlaps(spark, corpus.folder))
    assert any(row["contaminated"] for row in actual)
    assert_same_rows(actual, run_sql(corpus.folder, definition("benchmark_overlaps")))


@pytest.mark.parametrize("gram_words", [1, 7, 12])
def test_overlaps_handle_hash_ties_and_near_matches(spark, gram_words):
    rng = random.Random(gram_words)
    # These words collide because they differ only in a character that the hash ignores.
    colliding_words = ["abcdefgh0stuvwxyz", "abcdefgh1stuvwxyz"]
    vocabularies = [["a", "b"], ["a", "b"], colliding_words]
    texts = [
        " ".join(rng.choices(vocabularies[i % 3], k=rng.randrange(40)))
        for i in range(130)
    ]
    rows = [(i, text, "a") for i, text in enumerate(texts[:100])]
    items = [(i, text) for i, text in enumerate(texts[100:]) if text.count(" ") > 5]
    winnowing = Winnowing(10, gram_words)
    overlaps_df = winnowing.overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert Counter(collect_overlaps(overlaps_df)) == Counter(
        expected_overlaps(rows, items)
    )


@pytest.mark.usefixtures("either_join")
def test_overlaps_handle_edge_case_documents_and_items(spark):
    items = [
        (9, "SAME-row"),
        (9, "SAME-row"),
        (10, "word"),
        (None, "an id"),
        (1, None),
        (2, "?!"),
    ]
    items += [(3, "cd the very end"), (4, "one id with two")]
    rows = EDGE_CASE_ROWS + LONG_ROWS
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    overlaps_df = Winnowing().overlaps(docs_df, make_benchmark_df(spark, items))
    assert Counter(collect_overlaps(overlaps_df)) == Counter(
        expected_overlaps(rows, items)
    )


def test_decontaminate_drops_ten_word_overlap_but_keeps_nine(spark):
    item_words = generate_text(0, 30).split()
    overlapping_rows = [
        (n, " ".join([generate_text(n, 50), *item_words[5 : 5 + n], "so"]), "a")
        for n in (9, 10)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + overlapping_rows)
    )
    clean_df = Winnowing().decontaminate(
        docs_df, make_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert collect_multiset(clean_df) == collect_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 10")
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), (EDGE_CASE_ROWS, [])])
def test_decontaminate_is_noop_when_either_input_is_empty(spark, rows, items):
    clean_df = Winnowing().decontaminate(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_multiset(clean_df) == Counter(rows)
