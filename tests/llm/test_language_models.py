"""Tests for the unigram model against reference counts, and context mixing on held-out text."""

import math
import random
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import context_mixing, queries
from rollcall.llm.context_mixing import ContextMixer
from rollcall.llm.unigram import UnigramModel
from rollcall.session import literal_frame, overriding
from tests.llm.samples import (
    LONG_ROWS,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)

TRAINING_ROWS = [(n, generate_text(n, 300), "a") for n in range(100)]


def tokenize_with_eos(text):
    return [*split_words(text), "<the end>"]


def score_texts(model, spark, *texts):
    docs = make_documents_df(spark, [(n, text, "a") for n, text in enumerate(texts)], 1)
    return [row.bits for row in model.score(docs).orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def mixer(spark):
    return ContextMixer.fit(make_documents_df(spark, TRAINING_ROWS), table_bits=20)


@pytest.mark.parametrize(
    ("training", "common_words"),
    [
        (TRAINING_ROWS + EDGE_CASE_ROWS, 9999),
        (TRAINING_ROWS, 20),
        (EDGE_CASE_ROWS, 0),
        ([], 9),
    ],
)
def test_unigram_scores_match_reference_for_any_broadcast_size(
    spark, training, common_words
):
    counts = Counter(
        token for _, text, _ in training for token in tokenize_with_eos(text)
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    rows = EDGE_CASE_ROWS + LONG_ROWS + [(500, generate_text(500, 80), "a")]
    model = UnigramModel.fit(
        with_conflicting_columns(make_documents_df(spark, training))
    )
    scores = model.score(
        with_conflicting_columns(make_documents_df(spark, rows)), common_words
    ).collect()

    assert model.tokens == counts.total()
    assert len(scores) == len(set(rows))
    actual = {
        (row.doc_id, row.n_tokens): (row.n_known, row.log10_probability)
        for row in scores
    }
    for doc_id, text, _ in rows:
        freqs = [counts[token] for token in tokenize_with_eos(text)]
        expected = math.fsum(math.log10((count + 0.5) / total) for count in freqs)
        assert actual[doc_id, len(freqs)] == (
            sum(map(bool, freqs)),
            pytest.approx(expected, abs=1e-3),
        )


def test_held_out_scores_are_close_to_unigram_baseline(spark, corpus):
    scores = queries.language_model_scores(spark, corpus.folder)
    assert collect_multiset(scores, "doc_id") == collect_multiset(
        corpus.table("documents"), "doc_id"
    )
    train_totals = (
        scores.filter("NOT held_out")
        .agg(F.sum("n_tokens"), F.max("train_tokens"))
        .first()
    )
    assert train_totals[0] == train_totals[1]
    mixer_score, base_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 0.9 < mixer_score / base_score < 1.1


def test_mixer_outperforms_unigram_baseline_on_larger_corpus(spark, sample_data):
    scores = queries.language_model_scores(spark, sample_data("0.1"))
    mixer_score, base_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert mixer_score / base_score < 0.96


def test_next_byte_probabilities_sum_to_one(spark, mixer):
    contexts = (b"\n", b"ka ", b" tralo", b"qqqqqqq")
    events = [
        (int.from_bytes(context + bytes([n])),)
        for context in contexts
        for n in range(256)
    ]
    costs = mixer.byte_costs(literal_frame(spark, events, "key long"))
    totals = (
        costs.groupBy(F.shiftright("key", 8)).agg(F.sum(F.pow(0.5, "bits"))).collect()
    )
    assert [total for _, total in totals] == pytest.approx(
        [1] * len(contexts), abs=1e-4
    )


def test_mixer_scores_are_independent_of_broadcast_size(spark, mixer):
    docs = make_documents_df(
        spark, EDGE_CASE_ROWS + TRAINING_ROWS[:3] + [(500, generate_text(500, 80), "a")]
    )
    expected = collect_multiset(mixer.score(docs))
    assert collect_multiset(mixer.score(docs, common_events=300)) == expected
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_multiset(mixer.score(docs, common_events=0)) == expected
    assert mixer.score(make_documents_df(spark, [])).isEmpty()


def test_mixer_learns_vocabulary_larger_than_broadcast_table(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=20)) for _ in range(10_200)]
    known, unknown = words[:10_000], words[10_000:]
    training_df = make_documents_df(
        spark, [(n, " ".join(known), "a") for n in range(3)]
    )
    model = ContextMixer.fit(training_df, table_bits=16)
    known_bits, unknown_bits = score_texts(
        model, spark, " ".join(known[:200]), " ".join(unknown)
    )
    uniform_bits = 200 * 20 * math.log2(26)
    assert known_bits < 0.4 * uniform_bits and unknown_bits > uniform_bits


def test_unseen_text_costs_fewer_bits_than_reversed_text(spark, mixer):
    text = generate_text(999, 300)
    forward_bits, reversed_bits = score_texts(mixer, spark, text, text[::-1])
    assert forward_bits < 2.2 * len(text) and reversed_bits > 3 * forward_bits


def test_online_learning_outperforms_unweighted_mean_of_predictors(spark, mixer):
    untrained = ContextMixer.fit(make_documents_df(spark, []), table_bits=16)
    assert score_texts(untrained, spark, None, "ab") == pytest.approx([8, 32])
    unweighted = replace(mixer, parameters=untrained.parameters)
    assert score_texts(mixer, spark, generate_text(999, 900)) < score_texts(
        unweighted, spark, generate_text(999, 900)
    )


def test_scores_cover_full_text_regardless_of_partitioning_and_chunking(
    spark, mixer, monkeypatch
):
    rows = EDGE_CASE_ROWS + LONG_ROWS
    multi_partition_df = mixer.score(
        with_conflicting_columns(make_documents_df(spark, rows, len(rows)))
    )
    monkeypatch.setattr(context_mixing, "_BYTES_PER_CHUNK", 99_991)
    monkeypatch.setattr(context_mixing, "on_all_cores", lambda df: df)
    single_partition_df = mixer.score(make_documents_df(spark, rows, 1))
    first, second = (
        sorted(collect_multiset(df, "bits").elements())
        for df in (multi_partition_df, single_partition_df)
    )
    assert len(first) == len(rows)
    assert np.allclose(first, second, rtol=1e-6)
    sizes = (
        sum(len(word.encode()) + 1 for word in split_words(text)) + 1
        for _, text, _ in rows
    )
    assert collect_multiset(multi_partition_df, "n_bytes") == Counter(
        (size,) for size in sizes
    )


def test_mixer_fit_is_independent_of_row_order(spark, mixer):
    reordered = ContextMixer.fit(
        make_documents_df(spark, TRAINING_ROWS[::-1], 7), table_bits=20
    )
    assert np.array_equal(reordered.table.value, mixer.table.value)
    assert np.array_equal(reordered.parameters, mixer.parameters)
