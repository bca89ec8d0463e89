"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted the same way, by selecting the minimum k-gram hash
in each sliding window of words. A window shared by two texts has the same minimum in both, so a
join on fingerprints finds every shared window. Each hit is then extended word by word, which keeps
the result exact even when hashes collide.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.arrays import (
    Batches,
    sliding_uint64_view,
    hash_uint64,
    split_text_batches,
)
from rollcall.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    null_safe_join,
    select_keyed_texts,
    text_bytes,
    exclude_by_row_key,
)
from rollcall.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts
from rollcall.session import materialize, on_all_cores

# A fingerprint plus the context words that a window can cover on each side of its k-gram. Both
# context lists start with the word nearest the k-gram.
_FINGERPRINT_FIELDS = [
    ("window", pa.int64()),
    ("fingerprint", pa.int64()),
    ("position", pa.int64()),
    ("gram", pa.binary()),
    ("before", pa.list_(pa.binary())),
    ("after", pa.list_(pa.binary())),
]
_ITEM_SCHEMA = pa.schema([("item_id", pa.string()), *_FINGERPRINT_FIELDS])
_SCAN_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in (*ROW_KEY, "n_words")), *_FINGERPRINT_FIELDS]
)

_FILTER_BITS_PER_FINGERPRINT = 1 << 14
_MAX_FILTER_BITS = 1 << 27
_FINGERPRINTS_PER_BATCH = 1 << 14
_GRAM_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Winnowing:
    """Finds every run of ``window_words`` words that a document shares with a benchmark item.

    Shorter items must match in full, and items with no words never match. Text is split on
    non-alphanumeric ASCII characters, and A-Z is lowercased. ``gram_words`` trades fingerprint
    count against false-positive candidates and does not affect the result.
    """

    window_words: int = 10
    gram_words: int = 7

    def __post_init__(self):
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError(f"need positive lengths: {self}")

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's key, ``n_words`` and overlap with the ``(item_id, text)`` benchmark.

        ``spans`` lists the maximal word ranges ``[start, stop)`` covered by shared windows, and
        ``n_hit`` counts those words. ``items`` holds the distinct matching ids as sorted strings.
        Items with a null id contribute to spans but are not listed. Null texts have no words, and
        long texts are not truncated. Duplicate rows and rows with null ids are preserved, and other
        columns are ignored. An empty benchmark produces no hits, and empty input returns no rows.
        """
        items = benchmark.select(
            F.col("item_id").cast("string"), text_bytes().alias("text")
        )
        fingerprint_fn = partial(
            _index_items, longest=self.window_words, gram=self.gram_words
        )
        fingerprinted = items.mapInArrow(
            fingerprint_fn, from_arrow_schema(_ITEM_SCHEMA)
        )
        index = materialize(
            fingerprinted.drop("position").distinct(), "benchmark-index"
        )
        scanned = self._scan(docs, index)
        merged_hits = _merge_hits(
            self._extend_hits(scanned.where("n_words IS NULL"), index)
        )
        word_counts = scanned.where("n_words IS NOT NULL").select(*ROW_KEY, "n_words")
        return null_safe_join(word_counts, merged_hits, ROW_KEY, "left").selectExpr(
            *ROW_KEY,
            "n_words",
            "coalesce(aggregate(spans, 0L, (n, span) -> n + span.stop - span.start), 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(items, array()) AS items",
        )

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that share a window with the benchmark, preserving all columns."""
        contaminated_keys = (
            self.overlaps(docs, benchmark).where("n_hit > 0").select(*ROW_KEY)
        )
        return exclude_by_row_key(docs, materialize(contaminated_keys, "contaminated"))

    def _scan(self, docs: DataFrame, index: DataFrame) -> DataFrame:
        """Emit one word-count row per document and one row per candidate fingerprint.

        A bitmap filter of at most 16 MB drops nearly all non-matching fingerprints map-side.
        """
        counts_by_window = dict(index.groupBy("window").count().collect())
        bitmap = docs.sparkSession.sparkContext.broadcast(
            _build_bitmap_filter(index, sum(counts_by_window.values()))
        )
        scan_fn = partial(
            _scan_documents,
            windows=sorted(counts_by_window),
            gram=self.gram_words,
            bitmap=bitmap,
        )
        texts = on_all_cores(select_keyed_texts(docs))
        return materialize(
            texts.mapInArrow(scan_fn, from_arrow_schema(_SCAN_SCHEMA)), "winnowed"
        )

    def _extend_hits(self, candidates: DataFrame, index: DataFrame) -> DataFrame:
        """Extend each hit in both directions and keep word ranges at least one window long."""
        items = index.withColumnsRenamed(
            {"before": "item_before", "after": "item_after"}
        )
        gram_end = F.col("position") + F.least("window", F.lit(self.gram_words))
        return (
            candidates.join(
                broadcast_if_small(items), ["window", "fingerprint", "gram"]
            )
            .withColumn(
                "start",
                F.col("position") - _common_prefix_length("before", "item_before"),
            )
            .withColumn("stop", gram_end + _common_prefix_length("after", "item_after"))
            .where("stop - start >= window")
        )


def _index_items(batches: Batches, longest: int, gram: int) -> Batches:
    for batch in split_text_batches(batches):
        words = TokenizedTexts.split(batch["text"], ASCII_NON_ALPHANUMERIC)
        hashes = _hash_words(words)
        text_indices = words.owners()
        windows = np.minimum(words.counts(), longest)
        for window in np.unique(windows[windows > 0]).tolist():
            positions, fingerprints = winnow(hashes, text_indices, window, gram)
            mask = windows[text_indices[positions]] == window
            ids = batch.select(["item_id"])
            yield from _build_fingerprint_batches(
                ids,
                words,
                window,
                gram,
                positions[mask],
                fingerprints[mask],
                _ITEM_SCHEMA,
            )


def _scan_documents(
    batches: Batches, windows: list[int], gram: int, bitmap: Broadcast
) -> Batches:
    for batch in split_text_batches(batches):
        words = TokenizedTexts.split(batch["text"], ASCII_NON_ALPHANUMERIC)
        hashes = _hash_words(words)
        text_indices = words.owners()
        keys = batch.select(ROW_KEY)
        yield _build_null_padded_batch(keys, {"n_words": words.counts()}, _SCAN_SCHEMA)
        for window in windows:
            positions, fingerprints = winnow(hashes, text_indices, window, gram)
            cells = bitmap.value[(fingerprints >> 6) & (len(bitmap.value) - 1)]
            mask = (cells >> (fingerprints & 63)) & 1 == 1
            yield from _build_fingerprint_batches(
                keys,
                words,
                window,
                gram,
                positions[mask],
                fingerprints[mask],
                _SCAN_SCHEMA,
            )


def _build_fingerprint_batches(
    keys: pa.RecordBatch,
    words: TokenizedTexts,
    window: int,
    gram: int,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    schema: pa.Schema,
) -> Batches:
    """Yield batches of fingerprint rows for the k-grams starting at the given word positions."""
    gram = min(window, gram)
    for offset in range(0, len(positions), _FINGERPRINTS_PER_BATCH):
        chunk = slice(offset, offset + _FINGERPRINTS_PER_BATCH)
        starts = positions[chunk]
        text_indices = words.first.searchsorted(starts, "right") - 1
        before = words.phrases(
            np.maximum(starts + gram - window, words.first[text_indices]), starts
        )
        after = words.phrases(
            starts + gram, np.minimum(starts + window, words.first[text_indices + 1])
        )
        columns = {
            "window": np.full(len(starts), window),
            "fingerprint": fingerprints[chunk].view(np.int64),
            "position": starts - words.first[text_indices],
            "gram": words.phrases(starts, starts + gram),
            "before": [phrase.split()[::-1] for phrase in before],
            "after": [phrase.split() for phrase in after],
        }
        yield _build_null_padded_batch(keys.take(text_indices), columns, schema)


def winnow(
    hashes: np.ndarray, text_indices: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and fingerprints of the minimum-hash k-grams in each window."""
    gram = min(gram, window)
    n_grams = len(hashes) - gram + 1
    n_windows = len(hashes) - window + 1
    if n_windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    shifted_hashes = (hashes[i : i + n_grams] for i in range(gram))
    gram_hashes = reduce(lambda acc, x: acc * _GRAM_MULTIPLIER + x, shifted_hashes)
    offsets = range(window - gram + 1)
    min_hashes = reduce(
        np.minimum, (gram_hashes[offset : offset + n_windows] for offset in offsets)
    )
    in_same_text = text_indices[:n_windows] == text_indices[window - 1 :]
    is_selected = np.zeros(n_grams, bool)
    for offset in offsets:
        gram_slice = slice(offset, offset + n_windows)
        is_selected[gram_slice] |= in_same_text & (
            gram_hashes[gram_slice] == min_hashes
        )
    positions = np.flatnonzero(is_selected)
    return positions, hash_uint64(gram_hashes[positions])


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    """Hash each word from its length and its first and last eight bytes."""
    uint64_view = sliding_uint64_view(np.frombuffer(words.data + bytes(8), np.uint8))
    starts = words.starts[:-1]
    lengths = np.diff(words.starts) - 1
    unused_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    head = uint64_view[starts] >> unused_bits
    tail = uint64_view[starts + np.maximum(lengths - 8, 0)] >> unused_bits
    return hash_uint64(head * _GRAM_MULTIPLIER + 2 * tail + lengths.view(np.uint64))


def _build_null_padded_batch(
    keys: pa.RecordBatch, values: dict, schema: pa.Schema
) -> pa.RecordBatch:
    """Build a batch from the keys and values, filling the schema's other columns with nulls."""
    columns = dict(zip(keys.column_names, keys.columns, strict=True)) | values
    nulls = {field.name: pa.nulls(len(keys), field.type) for field in schema}
    return pa.record_batch(nulls | columns, schema=schema)


def _build_bitmap_filter(index: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a bitmap of 64-bit cells, setting the bit indexed by each fingerprint's low bits."""
    n_bits = min(
        _FILTER_BITS_PER_FINGERPRINT << n_fingerprints.bit_length(), _MAX_FILTER_BITS
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    nonzero_cells = (
        index.groupBy(
            F.pmod(F.shiftright("fingerprint", 6), F.lit(len(bitmap))).alias("cell")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _common_prefix_length(left: str, right: str) -> Column:
    matches = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(matches, False), False) - 1


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Collect each document's item ids and merge its overlapping or adjacent ranges.

    With starts and stops sorted independently, a gap occurs where a start exceeds the previous stop.
    """
    return (
        hits.groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.collect_set(F.struct("start", "stop")).alias("hits"),
        )
        .withColumns(
            {"starts": F.sort_array("hits.start"), "stops": F.sort_array("hits.stop")}
        )
        .selectExpr(
            *ROW_KEY,
            "items",
            "filter(starts, (start, i) -> coalesce(start > get(stops, i - 1), true)) AS start",
            "filter(stops, (stop, i) -> coalesce(get(starts, i + 1) > stop, true)) AS stop",
        )
        .select(*ROW_KEY, "items", F.arrays_zip("start", "stop").alias("spans"))
    )
