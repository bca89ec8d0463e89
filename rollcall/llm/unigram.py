"""A smoothed unigram language model over the full vocabulary, the baseline for better models."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import Batches, preaggregate_counts, split_text_batches
from rollcall.llm.frames import (
    ROW_KEY,
    build_top_count_filter,
    select_keyed_texts,
    limit_arrow_batch_size,
    text_bytes,
)
from rollcall.llm.words import TokenizedTexts
from rollcall.session import materialize, on_all_cores

_SMOOTHING = 0.5
_COMMON_WORD_BYTES = 32
_PARTIAL_SCORE_SCHEMA = "doc_id long, text_key long, n_words long, n_known long, log_counts double, rare array<binary>"


@dataclass(frozen=True)
class UnigramModel:
    """The ``counts`` of all training words, and the totals that normalize them to probabilities.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. A token
    seen c times has probability (c + 0.5) / (N + 0.5 (V + 1)), where N is the number of training
    tokens and V is the vocabulary size.
    """

    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count every token of every row. A null text contributes only the end token."""
        texts_df = on_all_cores(docs.select(text_bytes().alias("text")))
        partial_df = texts_df.mapInArrow(_count_words, "key binary, count long")
        totals_df = partial_df.groupBy(F.col("key").alias("word")).agg(
            F.sum("count").alias("count")
        )
        with limit_arrow_batch_size(docs.sparkSession):
            counts_df = materialize(totals_df, "word-counts")
        n_words, n_distinct = counts_df.agg(F.sum("count"), F.count("*")).first()
        n_docs = docs.count()
        return cls(
            counts_df, n_docs, (n_words or 0) + n_docs, n_distinct + (n_docs > 0)
        )

    def score(self, docs: DataFrame, max_common_words: int = 1 << 19) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and ``log10_probability`` for each distinct row key.

        At most ``max_common_words`` short words are broadcast, so most tokens are scored map-side.
        The remaining, infrequent tokens are joined with the full vocabulary, so the result is exact
        and does not depend on this limit.
        """
        common = docs.sparkSession.sparkContext.broadcast(
            self._most_common(max_common_words)
        )
        scored_df = on_all_cores(select_keyed_texts(docs)).mapInArrow(
            partial(_score_common_words, common=common), _PARTIAL_SCORE_SCHEMA
        )
        with limit_arrow_batch_size(docs.sparkSession):
            partial_scores_df = materialize(scored_df, "word-scores")
        count = F.coalesce("count", F.lit(0))
        rare_scores_df = (
            partial_scores_df.select(*ROW_KEY, F.explode("rare").alias("word"))
            .join(self.counts, "word", "left")
            .withColumn("n_known", (count > 0).cast("long"))
            .select(
                *ROW_KEY, "n_known", F.log10(count + _SMOOTHING).alias("log_counts")
            )
        )
        # Duplicate rows share a key and have equal sums, so divide by the number of copies.
        n_copies = F.count("n_words")
        n_tokens = F.max("n_words") + 1
        n_known = (F.sum("n_known") / n_copies).cast("long") + int(self.texts > 0)
        log_counts = F.sum("log_counts") / n_copies + math.log10(
            self.texts + _SMOOTHING
        )
        log_total = math.log10(self.tokens + _SMOOTHING * (self.distinct_tokens + 1))
        return (
            partial_scores_df.drop("rare")
            .unionByName(rare_scores_df, allowMissingColumns=True)
            .groupBy(*ROW_KEY)
            .agg(
                n_tokens.alias("n_tokens"),
                n_known.alias("n_known"),
                (log_counts - n_tokens * log_total).alias("log10_probability"),
            )
        )

    def _most_common(self, limit: int) -> pa.Table:
        """Return the counts of up to ``limit`` of the most frequent short words."""
        short_df = self.counts.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
        return (
            short_df.filter(build_top_count_filter(short_df, limit))
            .toArrow()
            .combine_chunks()
        )


def _count_words(batches: Batches) -> Batches:
    token_batches = (
        TokenizedTexts.split(batch["text"]).as_arrow()
        for batch in split_text_batches(batches)
    )
    return preaggregate_counts(
        pc.value_counts(tokens).flatten() for tokens in token_batches
    )


def _score_common_words(batches: Batches, common: Broadcast) -> Batches:
    """Yield each text's partial sums over common words, and a list of its remaining words."""
    for batch in split_text_batches(batches):
        words = TokenizedTexts.split(batch["text"])
        tokens = words.as_arrow()
        vocab_idx = pc.index_in(tokens, common.value["word"])
        counts = common.value["count"].take(vocab_idx).fill_null(0).to_numpy()
        is_common = counts > 0
        text_idx = words.owners()[is_common]
        n_known = np.bincount(text_idx, minlength=len(batch))
        log_counts = np.bincount(
            text_idx, np.log10(counts[is_common] + _SMOOTHING), len(batch)
        )
        offsets = pa.array(
            np.append(0, np.cumsum(words.counts() - n_known)), pa.int32()
        )
        yield (
            batch.select(ROW_KEY)
            .append_column("n_words", pa.array(words.counts()))
            .append_column("n_known", pa.array(n_known))
            .append_column("log_counts", pa.array(log_counts, pa.float64()))
            .append_column(
                "rare", pa.ListArray.from_arrays(offsets, tokens.filter(~is_common))
            )
        )
