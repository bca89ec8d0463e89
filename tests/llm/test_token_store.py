"""Tests that token files round-trip the exact tokenizer output for each full document."""

from collections import Counter
from contextlib import closing
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollcall.llm import queries
from rollcall.llm.files import StagedFile, RangeReader
from rollcall.llm.token_ids import Encoding
from rollcall.llm.token_store import TokenStore
from rollcall.session import literal_frame
from tests.llm.samples import (
    LONG_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoding():
    return Encoding.load("word_bpe_49k.json", end_id=1, by_word=True)


def encode(encoding, texts):
    tokenizer = Tokenizer.from_str(encoding.definition)
    ids_per_text = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, encoding.end_id], "<u4").tobytes() for ids in ids_per_text]


def test_sample_corpus_round_trips_in_order(spark, corpus, encoding):
    docs = corpus.table("documents").orderBy("doc_id").collect()
    packed = encode(encoding, [doc.text for doc in docs])
    offsets = accumulate((len(ids) // 4 for ids in packed), initial=0)
    assert sorted(queries.token_round_trip(spark, corpus.folder).collect()) == [
        (doc.doc_id, offset, len(ids) // 4, crc32(ids))
        for doc, ids, offset in zip(docs, packed, offsets, strict=False)
    ]


def test_edge_case_rows_and_hot_key_round_trip_across_files(spark, encoding, tmp_path):
    tokenizer_edge_cases = [(8, "ΟΔΟΣ it's\u2003we 'll<|endoftext|>x 12\x85.", "a")]
    rows = (
        EDGE_CASE_ROWS
        + LONG_ROWS
        + tokenizer_edge_cases
        + [(min(n, 50), generate_text(n, 9), "a") for n in range(10, 99)]
    )
    store = TokenStore(spark, str(tmp_path / "a store[1]"))
    store.write(
        with_conflicting_columns(make_documents_df(spark, rows)),
        encoding,
        file_bytes=300,
    )

    stored = store.read().orderBy("start").collect()
    ids, texts, _ = zip(*rows, strict=True)
    expected = Counter(zip(ids, encode(encoding, texts), strict=True))
    assert Counter((row.doc_id, row.ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == [None] * 2 + sorted(filter(None, ids))
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    lookup_ids = literal_frame(
        spark, [(-4,), (-4,), (50,), (None,), (9999,)], "doc_id long"
    )
    fetched = store.fetch(lookup_ids).orderBy("start").collect()
    assert fetched == [row for row in stored if row.doc_id in (-4, 50)]


def test_round_trip_preserves_whitespace_and_ids_above_16_bits(spark, tmp_path):
    byte_encoding = Encoding.load("byte_bpe_50k.json", end_id=70_000)
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents_df(spark, [(1, "two  spaces\n", "a")]), byte_encoding)
    assert [store.read().first().ids] == encode(byte_encoding, ["two  spaces\n"])


def test_shared_dictionary_improves_compression_of_short_documents(
    spark, encoding, tmp_path
):
    footer = generate_text(0, 30)
    docs = make_documents_df(
        spark, [(n, f"{generate_text(n, 10)} {footer}", "a") for n in range(500)]
    )
    sizes = {}
    for sample_size in (0, 300):
        TokenStore(spark, str(tmp_path / str(sample_size))).write(
            docs, encoding, sample_size, 4096
        )
        sizes[sample_size] = sum(
            file.stat().st_size for file in tmp_path.glob(f"{sample_size}/*.tokens")
        )
    assert sizes[300] < sizes[0] / 2


def test_read_rejects_mismatched_dictionary(spark, encoding, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents_df(spark, EDGE_CASE_ROWS), encoding)
    next(tmp_path.glob("*.zdict")).write_bytes(b"corrupted for the test")
    with pytest.raises(Exception, match="was not written with the dictionary"):
        store.read().collect()


def test_failed_and_duplicate_task_attempts_leave_one_complete_file(tmp_path):
    failed, first, second = (StagedFile(f"file:{tmp_path}") for _ in range(3))
    failed.append(b"half")
    for attempt in (first, second):
        attempt.append(b"whole")
        attempt.publish("part-0", ".tokens")
    assert [file.read_bytes() for file in tmp_path.glob("[!_]*")] == [b"whole"]


def test_read_ahead_returns_exact_ranges_and_raises_past_eof(tmp_path):
    (tmp_path / "file").write_bytes(b"0123456789")
    with closing(RangeReader(f"file:{tmp_path}", read_ahead=4)) as reader:
        ranges = [(0, 2), (2, 2), (3, 2), (1, 1), (8, 2), (2, None)]
        actual = [reader.read("file", *byte_range) for byte_range in ranges]
        assert actual == [b"01", b"23", b"34", b"1", b"89", b"23456789"]
        with pytest.raises(EOFError):
            reader.read("file", 9, 2)


def test_empty_store_returns_no_rows(spark, encoding, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents_df(spark, []), encoding)
    assert store.read().isEmpty()
    assert store.fetch(literal_frame(spark, [(1,)], "doc_id long")).isEmpty()
