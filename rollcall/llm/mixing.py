"""Mix sources to target weights, fitting word budgets by subset sum.

Each source is repeated for as many full epochs as fit its target. To fill the remaining budget, its
documents are counted by exact length, and a bounded knapsack chooses how many of each length get an
extra copy. Only this histogram is processed in a single task, and a source of n words has at most
sqrt(2n) distinct lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    null_safe_join,
    select_keyed_rows,
    text_key,
    with_position,
)
from rollcall.session import materialize, on_all_cores

_WORD = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = (*ROW_KEY, "source")
_KNAPSACK_WORDS = 1 << 16
_BUCKET_BITS = 8


@dataclass(frozen=True)
class SourceMix:
    """Allocates ``share`` times the corpus word count across sources by weight.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed
    by weight. Null is treated as its own source. Sources without a positive weight are excluded,
    and multiple weights for one source are summed. Texts with no words are included once per full
    epoch. Rows with the same id, text and source are sampled together. Texts are never truncated,
    so a source with only a few long texts can miss its target. The seed breaks ties between equal
    lengths. Null ids and extra columns have no effect, and empty input returns no rows.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                f"need a share of 0 or more and at least one epoch: {self}"
            )

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute the number of ``copies`` of each row in ``docs`` from ``(source, weight)`` rows.

        Also returns the row's key, ``source`` and ``size`` in words, and its source's
        ``source_size`` and ``target``. The plan is independent of row order.
        """
        duplicate_index = F.explode(F.sequence(F.lit(1), "rows"))
        return (
            self._plan_units(docs, weights)
            .withColumn("rows", duplicate_index)
            .drop("rows")
        )

    def apply(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Replicate each row by its planned number of copies, preserving all columns."""
        selected = (
            self._plan_units(docs, weights)
            .filter("copies > 0")
            .select(*_DOCUMENT_KEY, "copies")
        )
        copies = broadcast_if_small(materialize(selected, "mix-copies"))
        keyed_rows = select_keyed_rows(docs).withColumn("source", F.col("row.source"))
        return (
            null_safe_join(keyed_rows, copies, _DOCUMENT_KEY, "inner")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*")
        )

    def _plan_units(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Build the plan with one row per distinct document and its input row count in ``rows``."""
        distinct_docs = materialize(_aggregate_distinct_documents(docs), "mix-units")
        length_counts = materialize(
            distinct_docs.groupBy("group", "length").count(), "mix-lengths"
        )
        sources = broadcast_if_small(self._targets(length_counts, weights))
        quotas = materialize(
            _compute_quotas(length_counts, sources, self.seed), "mix-quotas"
        )
        ranked = with_position(
            distinct_docs,
            group=["group", "length"],
            draw=F.xxhash64(F.lit(self.seed), *ROW_KEY),
            ties=[F.col(name) for name in ROW_KEY],
            bucket_bits=_BUCKET_BITS,
        )
        extra_copy = F.when(F.col("position") < F.col("quota"), 1).otherwise(0)
        return (
            ranked.join(broadcast_if_small(quotas), ["group", "length"], "left")
            .join(sources, "group")
            .withColumn("copies", (F.col("epochs") + extra_copy).cast("int"))
            .select(*_DOCUMENT_KEY, "rows", "size", "source_size", "target", "copies")
        )

    def _targets(self, length_counts: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute source sizes and targets, as full ``epochs`` plus a remaining word ``budget``."""
        valid_weights = weights.filter(
            (F.col("weight") > 0) & (F.col("weight") < float("inf"))
        )
        source_weights = valid_weights.groupBy(_source_join_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sizes = length_counts.groupBy("group").agg(
            F.expr("sum(length * count) AS source_size")
        )
        sources = materialize(
            sizes.join(source_weights, "group", "left").fillna({"weight": 0}), "sizes"
        )
        cap = F.col("source_size") * self.max_epochs
        target_words = F.round("target").cast("long")
        divisor = F.greatest("source_size", F.lit(1))
        return (
            sources.withColumn("target", F.least(cap, self._fair_share(sources, cap)))
            .withColumn("budget", target_words % divisor)
            .withColumn(
                "epochs",
                F.round((target_words - F.col("budget")) / divisor).cast("long"),
            )
        )

    def _fair_share(self, sources: DataFrame, cap: Column) -> Column:
        """Compute each source's weighted allocation, redistributing excess from capped sources."""
        allocation, prev_n_capped = F.lit(0.0), -1
        while True:
            is_capped = allocation >= cap
            total_words, n_capped, capped_words, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.count_if(is_capped),
                F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if n_capped <= prev_n_capped or not uncapped_weight:
                return allocation
            allocation = (
                F.col("weight")
                * float(total_words * self.share - capped_words)
                / uncapped_weight
            )
            prev_n_capped = n_capped


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.to_json(F.array(F.col("source").cast("string"))).alias("group")


def _aggregate_distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, adding word count ``size`` and total ``length`` over all ``rows``."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return (
        on_all_cores(docs.select("doc_id", "text", "source"))
        .select(
            "doc_id", text_key().alias("text_key"), "source", word_count.alias("size")
        )
        .groupBy(*_DOCUMENT_KEY, "size")
        .agg(F.count("*").alias("rows"))
        .select(
            "*", _source_join_key(), (F.col("size") * F.col("rows")).alias("length")
        )
    )


def _compute_quotas(
    length_counts: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute how many documents of each length to sample to fill each source's budget."""

    def fit_source(histogram: pa.Table) -> pa.Table:
        order = np.random.default_rng(seed).permutation(len(histogram))
        histogram = histogram.sort_by("length").take(order)
        budget = histogram["budget"][0].as_py()
        quotas = fit_budget(
            histogram["length"].to_numpy(), histogram["count"].to_numpy(), budget
        )
        return histogram.select(["group", "length"]).append_column(
            "quota", pa.array(quotas)
        )

    return (
        length_counts.filter("length > 0")
        .join(sources.select("group", "budget"), "group")
        .groupBy("group")
        .applyInArrow(fit_source, "group string, length long, quota long")
    )


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Choose a document count for each positive length so the total is closest to ``budget``.

    All but roughly the last 65,536 words are allocated proportionally, which preserves the length
    distribution and bounds the size of the knapsack table. The knapsack then fills the remainder.
    """
    quotas = np.zeros(len(lengths), np.int64)
    fraction = max(budget - _KNAPSACK_WORDS, 0) / max(int(lengths @ counts), 1)
    carry = 0.0
    for index in np.argsort(-lengths).tolist():
        carry += fraction * lengths[index] * counts[index]
        quotas[index] = min(carry // lengths[index], counts[index])
        carry -= quotas[index] * lengths[index]
    return quotas + solve_bounded_knapsack(
        lengths, counts - quotas, budget - int(lengths @ quotas)
    )


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select up to ``counts`` items per length with the sum closest to ``budget``, lower on ties."""
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    chunks = list(_binary_split_counts(np.minimum(counts, 2 * budget // lengths)))
    for chunk_index, (index, n_items) in enumerate(chunks):
        if reachable[budget]:
            break
        n_words = n_items * int(lengths[index])
        new_sums = np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        reachable[new_sums] = True
        backpointers[new_sums] = chunk_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros(len(lengths), np.int64)
    while remaining:
        index, n_items = chunks[backpointers[remaining]]
        selected_counts[index] += n_items
        remaining -= n_items * lengths[index]
    return selected_counts


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into chunks of 1, 2, 4, ... items, small chunks first for length diversity."""
    remaining, size = counts.copy(), 1
    while remaining.any():
        n_items = np.minimum(remaining, size)
        yield from (
            (index, int(n_items[index])) for index in np.flatnonzero(n_items).tolist()
        )
        remaining, size = remaining - n_items, 2 * size
