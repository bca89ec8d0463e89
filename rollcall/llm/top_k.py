"""Exact top-k inner-product search by the three-phase uniform threshold (Cao and Wang, 2004).

The dimensions are split into m slices. Each slice produces a list of partial scores per query, and
a candidate's score is the sum of its m partial scores.

1. Gather the top candidates of each local list. Their k-th best score is a safe cutoff.
2. Broadcast the cutoff. Any candidate that reaches it has a partial score of at least cutoff / m,
   so only partial scores that meet this uniform threshold need to be collected.
3. Look up the remaining partial scores of the candidates that can still reach the cutoff.

A task holds all slices of its candidates, so it runs the last two phases together and emits at
most k exact scores per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.arrays import Batches
from rollcall.llm.frames import fits_in_broadcast
from rollcall.session import materialize

# Query ids may not be unique, so queries are keyed by block and position within the block.
_QUERY_KEY = ("query_block", "place")
_SCORE_SCHEMA = "query_block long, place long, query_id long, vec_id long, score long"
_NO_SCORE = -(2**62)
_MAX_EXACT_DOUBLE_INT = 2**53
_QUERIES_PER_TILE = 64


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


@dataclass(frozen=True)
class ThresholdSearch:
    """Finds each query's top ``k`` candidates by scoring query blocks against candidate blocks.

    ``slices`` and ``block_rows`` control work and memory per task, and do not change the result.
    """

    k: int = 5
    slices: int = 2
    block_rows: int = 4096

    def __post_init__(self):
        if min(self.k, self.slices, self.block_rows) < 1:
            raise ValueError(f"need positive sizes: {self}")

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top matches.

        Both inputs are integer ``(vec_id, vector)`` rows. A query never matches its own id and gets
        all candidates if there are fewer than ``k``. Ties go to the smaller id. Rows with a null
        id, vector or component are dropped, and duplicate rows count once. Shorter and empty
        vectors are zero-padded. Other columns are ignored, and the result is empty if either input
        is. Raises ``OverflowError`` if a score could overflow 62 bits.
        """
        queries = materialize(_filter_valid_vectors(queries).distinct(), "queries")
        candidates = materialize(
            self._contenders(_filter_valid_vectors(candidates)), "candidates"
        )
        n_queries, query_width, query_max_abs = _compute_vector_stats(queries)
        n_candidates, candidate_width, candidate_max_abs = _compute_vector_stats(
            candidates
        )
        width = min(query_width, candidate_width)
        if self.slices * width * query_max_abs * candidate_max_abs >= -_NO_SCORE:
            raise OverflowError("the components are too large for exact 64-bit scores")

        n_query_blocks = max(math.ceil(n_queries / self.block_rows), 1)
        n_candidate_blocks = max(math.ceil(n_candidates / self.block_rows), 1)
        query_blocks = _pack_vector_blocks(queries, n_query_blocks, width).toDF(
            "query_block", "query_ids", "queries"
        )
        query_blocks = materialize(query_blocks, "query-blocks")
        candidate_blocks = _pack_vector_blocks(candidates, n_candidate_blocks, width)

        gather_fn = partial(_gather_top_candidates, k=self.k, slices=self.slices)
        local_top_df = _cross_join_blocks(
            query_blocks, n_query_blocks, candidate_blocks
        ).mapInArrow(gather_fn, _SCORE_SCHEMA)
        with_cutoffs_df = materialize(
            query_blocks.join(self._cutoffs(local_top_df), "query_block", "left"),
            "cutoffs",
        )
        resolve_fn = partial(_collect_and_resolve, k=self.k, slices=self.slices)
        scores_df = _cross_join_blocks(
            with_cutoffs_df, n_query_blocks, candidate_blocks
        ).mapInArrow(resolve_fn, _SCORE_SCHEMA)
        return self._best(scores_df).select("query_id", "rank", "vec_id", "score")

    def _contenders(self, candidates: DataFrame) -> DataFrame:
        """Keep the k + 1 smallest ids per distinct vector, as no others can appear in a result."""
        rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
        ranked_df = candidates.withColumn("rank", rank).filter(
            F.col("rank") <= self.k + 1
        )
        return ranked_df.drop("rank").distinct()

    def _best(self, scores_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*_QUERY_KEY).orderBy(F.desc("score"), "vec_id")
        return scores_df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= self.k
        )

    def _cutoffs(self, local_top_df: DataFrame) -> DataFrame:
        """Collect, per block, the k-th best score of each query that has at least k scores."""
        kth_df = self._best(local_top_df).filter(F.col("rank") == self.k)
        cutoffs = F.collect_list(F.struct("place", "score"))
        return kth_df.groupBy("query_block").agg(cutoffs.alias("cutoffs"))


def _gather_top_candidates(batches: Batches, k: int, slices: int) -> Batches:
    """Phase 1: score the top candidates of each local list and keep the best k per query."""
    for tile in _read_tiles(batches, slices):
        top_n = min(k + 1, len(tile.ids))
        is_top = np.zeros(tile.lists.shape[1:], bool)
        for slice_scores in tile.lists:
            np.put_along_axis(
                is_top, slice_scores.argpartition(-top_n)[:, -top_n:], True, axis=1
            )
        query_idx, vec_idx = np.nonzero(is_top)
        yield tile.best(
            query_idx, vec_idx, tile.lists[:, query_idx, vec_idx].sum(axis=0), k
        )


def _collect_and_resolve(batches: Batches, k: int, slices: int) -> Batches:
    """Phases 2 and 3: apply the threshold, prune by upper bound, and compute exact scores."""
    for tile in _read_tiles(batches, slices):
        thresholds = -(-tile.cutoffs // slices)
        meets_threshold = tile.lists >= thresholds[:, None]
        query_idx, vec_idx = np.nonzero(meets_threshold.any(axis=0))
        upper_bounds = np.maximum(
            tile.lists[:, query_idx, vec_idx], thresholds[query_idx] - 1
        ).sum(axis=0)
        can_reach_cutoff = upper_bounds >= tile.cutoffs[query_idx]
        query_idx = query_idx[can_reach_cutoff]
        vec_idx = vec_idx[can_reach_cutoff]

        scores = tile.lists[:, query_idx, vec_idx].sum(axis=0)
        meets_cutoff = scores >= tile.cutoffs[query_idx]
        yield tile.best(
            query_idx[meets_cutoff], vec_idx[meets_cutoff], scores[meets_cutoff], k
        )


@dataclass(frozen=True)
class _Tile:
    """Partial scores for a chunk of queries against a block of candidates.

    The scores are indexed as ``lists[slice, query, candidate]``.
    """

    query_block: int
    first_place: int
    query_ids: np.ndarray
    ids: np.ndarray
    lists: np.ndarray
    cutoffs: np.ndarray

    def best(
        self, query_idx: np.ndarray, vec_idx: np.ndarray, scores: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top ``k`` scored pairs for each query, excluding matches on its own id."""
        non_self = np.flatnonzero(self.query_ids[query_idx] != self.ids[vec_idx])
        order = non_self[
            np.lexsort(
                (self.ids[vec_idx[non_self]], -scores[non_self], query_idx[non_self])
            )
        ]
        ranks = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        top_k = order[ranks < k]
        return pa.record_batch(
            {
                "query_block": np.full(len(top_k), self.query_block),
                "place": self.first_place + query_idx[top_k],
                "query_id": self.query_ids[query_idx[top_k]],
                "vec_id": self.ids[vec_idx[top_k]],
                "score": scores[top_k],
            }
        )


def _read_tiles(batches: Batches, slices: int) -> Iterator[_Tile]:
    for batch in batches:
        for row in batch.to_struct_array():
            query_ids, queries, ids, vectors = (
                row[name].values.to_numpy()
                for name in ("query_ids", "queries", "ids", "vectors")
            )
            width = len(vectors) // len(ids)
            queries = queries.reshape(len(query_ids), width)
            scored_chunks = _compute_partial_scores(
                queries, vectors.reshape(len(ids), width), slices
            )
            cutoffs = np.full(len(query_ids), _NO_SCORE)
            if "cutoffs" in row and row["cutoffs"].is_valid:
                query_idx, scores = row["cutoffs"].values.flatten()
                cutoffs[query_idx.to_numpy()] = scores.to_numpy()
            block = row["query_block"].as_py()
            for chunk, partial_scores in scored_chunks:
                yield _Tile(
                    block,
                    chunk.start,
                    query_ids[chunk],
                    ids,
                    partial_scores,
                    cutoffs[chunk],
                )


def _compute_partial_scores(
    queries: np.ndarray, vectors: np.ndarray, slices: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield exact partial scores per chunk of queries, using doubles when no precision is lost."""
    max_product = int(np.abs(queries).max(initial=0)) * int(
        np.abs(vectors).max(initial=0)
    )
    dtype = (
        np.float64
        if max_product * vectors.shape[1] < _MAX_EXACT_DOUBLE_INT
        else np.int64
    )
    sliced = [
        np.array_split(matrix.astype(dtype), slices, axis=1)
        for matrix in (queries, vectors)
    ]
    for start in range(0, len(queries), _QUERIES_PER_TILE):
        chunk = slice(start, start + _QUERIES_PER_TILE)
        yield chunk, np.array(
            [a[chunk] @ b.T for a, b in zip(*sliced, strict=True)], np.int64
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    has_no_nulls = F.forall("vector", lambda x: x.isNotNull())
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(F.col("vec_id").isNotNull() & has_no_nulls)


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum absolute component value."""
    max_value, min_value = (
        fn("vector").cast("double") for fn in (F.array_max, F.array_min)
    )
    count, width, max_abs = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(F.greatest(max_value, -min_value))
    ).first()
    return count, width or 0, max_abs or 0


def _pack_vector_blocks(vectors: DataFrame, n_blocks: int, width: int) -> DataFrame:
    """Return one row per ``block``, with its ``ids`` and flattened ``vectors``."""
    padded = F.concat("vector", F.array_repeat(F.lit(0), width))
    member = F.struct("vec_id", F.slice(padded, 1, width).alias("vector"))
    return (
        vectors.withColumn(
            "block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks))
        )
        .repartition(n_blocks, "block")
        .groupBy("block")
        .agg(F.collect_list(member).alias("members"))
        .selectExpr(
            "block", "members.vec_id AS ids", "flatten(members.vector) AS vectors"
        )
    )


def _cross_join_blocks(
    query_blocks: DataFrame, n_query_blocks: int, candidate_blocks: DataFrame
) -> DataFrame:
    """Cross join the blocks by broadcasting the queries if they fit, or else with a salted join."""
    exploded_df = candidate_blocks.selectExpr(
        "*", f"explode(sequence(0, {n_query_blocks - 1})) AS query_block"
    )
    if fits_in_broadcast(query_blocks):
        return exploded_df.join(F.broadcast(query_blocks), "query_block")
    n_salts = query_blocks.sparkSession.sparkContext.defaultParallelism
    salted_df = query_blocks.selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS lane"
    )
    return exploded_df.withColumn("lane", F.col("block") % n_salts).join(
        salted_df, ["query_block", "lane"]
    )
