"""Near-duplicate detection by SimHash fingerprints of word shingles (Charikar, 2002)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rollcall.llm.arrays import Batches, expand_ranges, split_text_batches
from rollcall.llm.bk_trees import FINGERPRINT_BITS, find_near_duplicate_components
from rollcall.llm.frames import (
    ROW_KEY,
    null_safe_join,
    select_keyed_rows,
    select_keyed_texts,
    exclude_by_row_key,
)
from rollcall.llm.words import TokenizedTexts
from rollcall.session import materialize, on_all_cores

_HASH_SEED = 42
# Small enough that the per-bit counts of one step fit in 16 bits.
_SHINGLES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Groups documents whose 64-bit fingerprints are within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in the XXH64 of more than half the shingles, including duplicates. A text shorter than a shingle
    counts as one shingle. Null, empty and blank texts have fingerprint zero and are matched like
    any other. Long texts are not truncated, other columns are ignored, and empty input gives no
    groups. ``tree_size`` bounds the work per search and does not change the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tree_size: int = 256

    def __post_init__(self):
        if (
            min(self.shingle_words, self.tree_size) < 1
            or not 0 <= self.max_distance < FINGERPRINT_BITS
        ):
            raise ValueError(
                f"need positive sizes and a distance below {FINGERPRINT_BITS}: {self}"
            )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return the row key and ``fingerprint`` of every row."""
        fingerprint_fn = partial(_fingerprint_batches, width=self.shingle_words)
        schema = "doc_id long, text_key long, fingerprint long"
        return on_all_cores(select_keyed_texts(docs)).mapInArrow(fingerprint_fn, schema)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, ``fingerprint`` and connected component of near-duplicates.

        ``component_id`` is the component's smallest ``doc_id``, or null if all its ids are null.
        ``root`` is its smallest fingerprint and is never null. Duplicate rows are all returned.
        Exact duplicates share a fingerprint, which is searched for only once.
        """
        fingerprints_df = materialize(self.fingerprints(docs), "fingerprints")
        min_ids_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id")
        )
        distinct_df = materialize(min_ids_df, "distinct-fingerprints")
        roots_df = find_near_duplicate_components(
            distinct_df.select("fingerprint"), self.max_distance, self.tree_size
        )
        joined_df = distinct_df.join(
            roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        members_df = materialize(
            joined_df.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
        )
        component_ids_df = members_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        return (
            fingerprints_df.join(members_df, "fingerprint")
            .join(materialize(component_ids_df, "component-ids"), "root")
            .select(*ROW_KEY, "fingerprint", "component_id", "root")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each component, with all its columns.

        Null ids sort last, and the text hash breaks ties. Only one copy of a duplicate row is kept.
        """
        components_df = materialize(self.components(docs), "components")
        key_counts_df = components_df.groupBy("root", *ROW_KEY).count()
        min_key = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY, "count")
        )
        canonical_df = materialize(
            key_counts_df.groupBy("root").agg(min_key.alias("best")).select("best.*"),
            "kept",
        )
        drop_keys_df = null_safe_join(
            components_df.select(*ROW_KEY),
            canonical_df.filter("count = 1"),
            ROW_KEY,
            "left_anti",
        )
        unique_df = exclude_by_row_key(
            docs, materialize(drop_keys_df.distinct(), "surplus")
        )
        duplicate_keys_df = canonical_df.filter("count > 1")
        if duplicate_keys_df.isEmpty():
            return unique_df
        deduped_df = null_safe_join(
            select_keyed_rows(docs), duplicate_keys_df, ROW_KEY, "left_semi"
        ).dropDuplicates([*ROW_KEY])
        return unique_df.union(deduped_df.select("row.*"))


def _fingerprint_batches(batches: Batches, width: int) -> Batches:
    for batch in split_text_batches(batches):
        fingerprints = _compute_fingerprints(TokenizedTexts.split(batch["text"]), width)
        yield batch.select(ROW_KEY).append_column("fingerprint", pa.array(fingerprints))


def _compute_fingerprints(words: TokenizedTexts, width: int) -> np.ndarray:
    word_counts = words.counts()
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_idx, starts = expand_ranges(
        words.first[:-1], words.first[:-1] + shingle_counts
    )
    stops = starts + np.minimum(word_counts, width)[text_idx]
    bit_counts = np.zeros((len(word_counts), FINGERPRINT_BITS), np.int64)
    for offset in range(0, len(starts), _SHINGLES_PER_STEP):
        chunk = slice(offset, offset + _SHINGLES_PER_STEP)
        shingles = words.phrases(starts[chunk], stops[chunk])
        hashes = np.array(
            [xxh64_intdigest(shingle, _HASH_SEED) for shingle in shingles], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        unique_text_idx, first_shingle_idx = np.unique(
            text_idx[chunk], return_index=True
        )
        bit_counts[unique_text_idx] += np.add.reduceat(
            bits, first_shingle_idx, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)
