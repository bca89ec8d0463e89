"""A language model that predicts text bit by bit through logistic context mixing (Mahoney, 2005).

Several predictors count the bits that follow a hashed context: the last one, two, three and five
bytes, and the current word prefix. A mixer takes a weighted sum of their log-odds, with a gate
selecting the weights based on how often the longest contexts were observed. An adaptive probability
map then refines the sum. The mixer and the map are trained by online gradient descent on the
coding cost.

A byte and all the history that the predictors use are packed into one 64-bit *event*. Spark counts
events over the whole corpus, and the model trains on each distinct event, weighted by its count.

Short contexts have low cardinality and share one broadcast table. The number of long contexts grows
with the corpus, so their counts stay in the events table. Events with the same last five bytes of
history form a *family*, which contains all counts for their long contexts. Events are partitioned
by family, and each task computes costs for a few families at a time. A family has at most 2^24
distinct events, regardless of data skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from rollcall.llm.arrays import (
    Batches,
    iter_rows,
    sliding_uint64_view,
    hash_uint64,
    split_text_batches,
    flatten_lists,
)
from rollcall.llm.frames import (
    ROW_KEY,
    build_top_count_filter,
    select_keyed_texts,
    limit_arrow_batch_size,
    text_bytes,
)
from rollcall.llm.words import SPACE, TokenizedTexts
from rollcall.session import materialize, on_all_cores

# Context length in bytes for each predictor. Beyond five bytes, history stops at the word's start.
SHORT_ORDERS = (1, 2, 3)
LONG_ORDERS = (5, 7)
ORDERS = SHORT_ORDERS + LONG_ORDERS
END = ord("\n")

_CROSS_WORD_ORDER = 5
_HISTORY_BYTES = max(ORDERS)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_PRIOR_COUNT = 0.2
_CONFIDENCE_LEVELS = 8
_NUM_GATES = _CONFIDENCE_LEVELS**2
_MAP_LIMIT = 12
_NUM_MAP_KNOTS = 2 * _MAP_LIMIT + 2
_NUM_MIXER_WEIGHTS = len(ORDERS) * _NUM_GATES
_NUM_PARAMETERS = _NUM_MIXER_WEIGHTS + 256 * _NUM_MAP_KNOTS
_LEARNING_RATE = 0.1
# Costs are fixed-point integers, so their sums do not depend on the order of addition.
_UNITS_PER_BIT = 1 << 20

_BYTES_PER_CHUNK = 1 << 21
_BYTES_PER_LOOKUP = 1 << 18
_EVENTS_PER_AGGREGATION = 1 << 20
_NUM_BUCKETS = 1 << 12
_BUCKETS_PER_BATCH = 1 << 7
_EVENTS_PER_STEP = 1 << 11
_EVENTS_PER_LEARNER = 1 << 19
_PAGE_BITS = 16
_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, text_key long, n_bytes long, cost long, rare array<long>"
)

_Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ContextMixer:
    """A fitted model: predictor bit counts plus the mixer and probability map parameters.

    Text is split on ASCII whitespace and A-Z is lowercased. Each word is followed by a space, and
    an end-of-text byte is appended. Null or blank text consists of that byte alone.
    """

    events: DataFrame
    table: Broadcast
    parameters: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, table_bits: int = 22) -> ContextMixer:
        """Train on every byte of every row. With empty input, each bit has probability 0.5.

        Short contexts are hashed into a broadcast table of ``2 ** table_bits`` 8-byte slots.
        Families are hash-partitioned across parallel learners, whose parameters are averaged.
        The model does not depend on the order or the partitioning of the rows.
        """
        if not _PAGE_BITS <= table_bits <= 27:
            raise ValueError(f"table_bits must be from {_PAGE_BITS} to 27")
        with limit_arrow_batch_size(docs.sparkSession):
            events = materialize(_count_events(docs), "events")
        num_learners = max(math.ceil(events.count() / _EVENTS_PER_LEARNER), 1)
        sc = docs.sparkSession.sparkContext
        num_partitions = min(num_learners, sc.defaultParallelism)
        table = sc.broadcast(
            _count_bits_per_slot(events, 2**table_bits, num_partitions)
        )
        return cls(events, table, _learn_parameters(events, table, num_learners))

    def score(self, docs: DataFrame, common_events: int = 3 << 19) -> DataFrame:
        """Return each row's key, modelled ``n_bytes``, coding cost in ``bits`` and ``bits_per_byte``.

        Scoring does not update the model, so a score depends only on the full text and duplicates
        score the same. Duplicate rows and rows with null ids are preserved. Other columns are
        ignored, and empty input produces empty output. The costs of at most ``common_events``
        events are broadcast and the rest are joined, so this setting does not affect the result.
        """
        spark = docs.sparkSession
        is_common = build_top_count_filter(self.events, common_events)
        common_costs = self._price(
            self.events.withColumn("wanted", is_common)
        ).toArrow()
        # Put frequent events first, since keys inserted into a hash table earlier are found faster.
        common_costs = common_costs.sort_by([("count", "descending")])
        cost_by_event = pd.Series(
            common_costs["cost"].to_numpy(), common_costs["key"].to_numpy()
        )
        score = partial(
            _score_common_events, common=spark.sparkContext.broadcast(cost_by_event)
        )
        with limit_arrow_batch_size(spark):
            partial_scores = materialize(
                on_all_cores(select_keyed_texts(docs)).mapInArrow(
                    score, _PARTIAL_SCORE_SCHEMA
                ),
                "costs",
            )
        rare_events = partial_scores.select(*ROW_KEY, F.explode("rare").alias("key"))
        rare_costs = rare_events.join(
            materialize(self._costs_of(rare_events), "rare-costs"), "key"
        )
        return (
            partial_scores.drop("rare")
            .unionByName(rare_costs.drop("key"), allowMissingColumns=True)
            .groupBy(*ROW_KEY)
            .agg(
                F.max("n_bytes").alias("n_bytes"),
                (F.sum("cost") / F.count("n_bytes") / _UNITS_PER_BIT).alias("bits"),
                F.count("n_bytes").alias("repeats"),
            )
            .withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats")))
            .selectExpr(*ROW_KEY, "n_bytes", "bits", "bits / n_bytes AS bits_per_byte")
        )

    def byte_costs(self, events: DataFrame) -> DataFrame:
        """Return each distinct ``key`` with the cost in ``bits`` of its lowest byte given the rest."""
        return self._costs_of(events).select(
            "key", (F.col("cost") / _UNITS_PER_BIT).alias("bits")
        )

    def _costs_of(self, events: DataFrame) -> DataFrame:
        requested_events = events.selectExpr(
            "key", "0L AS count", "true AS wanted"
        ).distinct()
        training_events = self.events.withColumn("wanted", F.lit(False))
        return self._price(training_events.unionByName(requested_events)).drop("count")

    def _price(self, events: DataFrame) -> DataFrame:
        """Compute the coding ``cost`` of each ``wanted`` event using the counts of all events."""
        compute_costs = partial(
            _compute_event_costs, table=self.table, parameters=self.parameters
        )
        return _partition_by_family(events).mapInArrow(
            compute_costs, "key long, count long, cost int"
        )


class _Predictors:
    """Bit counts for all short contexts and for the long contexts of a set of complete families."""

    def __init__(self, table: np.ndarray, events: np.ndarray, counts: np.ndarray):
        keys = _compute_long_context_keys(events).ravel()
        order = keys.argsort()
        self._table, self._keys = table, keys[order]
        self._counts_below = np.append(
            0, np.tile(counts, len(LONG_ORDERS))[order].cumsum()
        )

    def counts(self, events: np.ndarray) -> np.ndarray:
        """Return each predictor's counts of zeros and ones in the context of each event bit."""
        short_counts = self._table.take(
            _compute_short_context_slots(events, len(self._table)), axis=0
        )
        # Bytes sharing a bit prefix form a contiguous key range, with next bit 0 sorted first.
        half_widths = 1 << np.arange(7, -1, -1)[:, None, None]
        starts = _compute_long_context_keys(events)[:, None, :, None] & -2 * half_widths
        long_counts = np.diff(
            self._counts_below[
                self._keys.searchsorted(starts + half_widths * np.arange(3))
            ]
        )
        return np.concatenate(
            [short_counts, long_counts.reshape(len(LONG_ORDERS), -1, 2)],
            dtype=np.float32,
        )


class _Prediction:
    """The forward pass for a batch of events. The last axis of each array indexes their bits."""

    def __init__(
        self,
        events: np.ndarray,
        predictors: _Predictors,
        parameters: np.ndarray,
        leave_out: bool,
    ):
        """If ``leave_out`` is set, subtract each bit from its own counts first (leave-one-out)."""
        prefixes, self.bits = _unpack_event_bits(events)
        counts = predictors.counts(events)
        zeros, ones = counts[..., 0], counts[..., 1]
        if leave_out:
            zeros, ones = zeros - ~self.bits, ones - self.bits
        self.inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))

        support = (zeros[-2:] + ones[-2:]) * 2 + 1
        levels = np.minimum(np.log(support), _CONFIDENCE_LEVELS - 1).astype(np.intp)
        self.gates = levels[0] * _CONFIDENCE_LEVELS + levels[1]
        weights = (
            parameters[:_NUM_MIXER_WEIGHTS]
            .reshape(len(ORDERS), _NUM_GATES)
            .take(self.gates, axis=1)
        )
        logits = (weights * self.inputs).sum(axis=0)

        self.blend, knot = np.modf(
            np.clip(logits, -_MAP_LIMIT, _MAP_LIMIT) + _MAP_LIMIT
        )
        self.knots = (
            _NUM_MIXER_WEIGHTS + prefixes * _NUM_MAP_KNOTS + knot.astype(np.intp)
        )
        lower = parameters.take(self.knots)
        upper = parameters[1:].take(self.knots)
        self.log_odds = logits + lower + self.blend * (upper - lower)

    def costs(self) -> np.ndarray:
        """Return the coding cost in bits of each event's byte."""
        neg_margins = np.where(self.bits, -self.log_odds, self.log_odds)
        nats = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
        return nats.reshape(8, -1).sum(axis=0, dtype=np.float64) / math.log(2)

    def descent(self, counts: np.ndarray) -> np.ndarray:
        """Return the gradient descent direction for the cost, with events weighted by ``counts``."""
        errors = (self.bits - 0.5 - 0.5 * np.tanh(self.log_odds / 2)) * np.tile(
            counts, 8
        )
        weight_indices = np.arange(len(ORDERS))[:, None] * _NUM_GATES + self.gates
        parameter_indices = np.vstack([weight_indices, self.knots, self.knots + 1])
        neg_gradients = np.vstack([self.inputs, 1 - self.blend, self.blend]) * errors
        return np.bincount(
            parameter_indices.ravel(), neg_gradients.ravel(), _NUM_PARAMETERS
        )


def _unpack_event_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (with a leading sentinel 1) and value of each bit in the events' bytes."""
    prefixes = (events & 255 | 256).astype(np.intp) >> np.arange(8, -1, -1)[:, None]
    return prefixes[:-1].ravel(), prefixes[1:].ravel() & 1 == 1


def _hash_contexts(events: np.ndarray, orders: tuple[int, ...]) -> np.ndarray:
    return hash_uint64(
        np.stack(
            [(events >> 8) & _LOW_BYTE_MASKS[order] | order << 56 for order in orders]
        )
    )


def _compute_short_context_slots(events: np.ndarray, table_size: int) -> np.ndarray:
    """Return the hash table slot of each bit for each short context."""
    bases = (_hash_contexts(events, SHORT_ORDERS) % (table_size - 255)).astype(np.intp)
    return np.tile(bases, 8) + _unpack_event_bits(events)[0]


def _compute_long_context_keys(events: np.ndarray) -> np.ndarray:
    """Return a key per event and long context: a 54-bit context hash followed by the event's byte."""
    return (_hash_contexts(events, LONG_ORDERS) >> 10 << 8 | events & 255).view(
        np.int64
    )


def _iter_events(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield one event per modelled byte, in chunks. History never crosses a text boundary."""
    text = np.insert(
        np.frombuffer(words.data, np.uint8), words.starts[words.first[1:]], END
    )
    stream = np.append(np.full(_HISTORY_BYTES, END, np.uint8), text)
    for start in range(0, len(text), _BYTES_PER_CHUNK):
        chunk = stream[start : start + _HISTORY_BYTES + _BYTES_PER_CHUNK]
        in_text = chunk != END
        in_word = in_text & (chunk != SPACE)
        same_text, same_word = (
            np.ones(len(chunk) - _HISTORY_BYTES, bool) for _ in range(2)
        )
        event_lengths = np.full(len(same_text), 2, np.uint8)
        for lag in range(1, _HISTORY_BYTES):
            same_text &= in_text[_HISTORY_BYTES - lag : -lag]
            same_word &= in_word[_HISTORY_BYTES - lag : -lag]
            event_lengths += same_text if lag < _CROSS_WORD_ORDER else same_word
        yield (sliding_uint64_view(chunk) & _LOW_BYTE_MASKS[event_lengths]).view(
            np.int64
        )


def _iter_chunks(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield chunks small enough for the prediction arrays to fit in the CPU cache."""
    for start in range(0, len(values), _EVENTS_PER_STEP):
        yield values[start : start + _EVENTS_PER_STEP]


def _unpack_counts(batch: pa.RecordBatch) -> _Counts:
    return batch["key"].to_numpy().view(np.uint64), batch["count"].to_numpy()


def _partition_by_family(events: DataFrame, *partitions: int) -> DataFrame:
    """Repartition events by family, add the ``family`` hash, and sort by it within partitions."""
    history = F.shiftright("key", 8).bitwiseAND(int(_LOW_BYTE_MASKS[min(LONG_ORDERS)]))
    partitioned = events.repartition(*partitions, history).withColumn(
        "family", F.xxhash64(history)
    )
    return partitioned.sortWithinPartitions("family", "key")


def _align_batches_to_families(batches: Batches) -> Batches:
    """Rebatch sorted rows so that no family spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        families = batch["family"].to_numpy()
        last_family_start = families.searchsorted(families[-1])
        if last_family_start:
            yield pa.concat_batches([*buffer, batch.slice(0, last_family_start)])
            buffer = []
        buffer.append(batch.slice(last_family_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _count_events(docs: DataFrame) -> DataFrame:
    """Return each event's ``key`` and ``count``, shuffling partial counts as per-bucket arrays."""
    texts = on_all_cores(docs.select(text_bytes().alias("text")))
    num_partitions = min(max(texts.rdd.getNumPartitions(), 1), _NUM_BUCKETS)
    return (
        texts.mapInArrow(
            _count_into_buckets, "bucket long, keys array<long>, counts array<long>"
        )
        .repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_merge_bucket_counts, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _count_into_buckets(batches: Batches) -> Batches:
    tokenized = (
        TokenizedTexts.split(batch["text"]) for batch in split_text_batches(batches)
    )
    runs = (
        np.unique(events, return_counts=True)
        for words in tokenized
        for events in _iter_events(words)
    )
    for keys, counts in _merge_sorted_counts(runs):
        buckets = hash_uint64(keys.view(np.uint64)).astype(np.uint16) % _NUM_BUCKETS
        order, sizes = buckets.argsort(kind="stable"), np.bincount(buckets)
        offsets = pa.array(np.append(0, sizes[sizes > 0].cumsum()), pa.int32())
        lists = (
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (keys, counts)
        )
        packed = pa.record_batch(
            [np.flatnonzero(sizes), *lists], ["bucket", "keys", "counts"]
        )
        # Limit the batch size, since the JVM retains buffers sized for the largest batch received.
        yield from pa.Table.from_batches([packed]).to_batches(_BUCKETS_PER_BATCH)


def _merge_bucket_counts(batches: Batches) -> Batches:
    runs = (
        (flatten_lists(batch["keys"])[0], flatten_lists(batch["counts"])[0])
        for batch in batches
    )
    return (
        pa.record_batch({"key": keys, "count": counts})
        for keys, counts in _merge_sorted_counts(runs)
    )


def _merge_sorted_counts(runs: Iterable[_Counts]) -> Iterator[_Counts]:
    """Merge sorted runs and sum their counts by key, buffering a bounded number of events."""
    buffer: list[_Counts] = []

    def flush_buffer() -> _Counts:
        keys, counts = map(np.concatenate, zip(*buffer, strict=True))
        buffer.clear()
        order = keys.argsort(kind="stable")
        keys = keys[order]
        counts = counts[order]
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[group_starts], np.add.reduceat(counts, group_starts)

    for run in runs:
        buffer.append(run)
        if sum(len(keys) for keys, _ in buffer) >= _EVENTS_PER_AGGREGATION:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _count_bits_per_slot(
    events: DataFrame, table_size: int, num_partitions: int
) -> np.ndarray:
    """Count the zeros and ones in each slot per partition, then merge the counts by page."""

    def count_partition(batches: Batches) -> Batches:
        cells = np.zeros(2 * table_size, np.int64)
        for keys, counts in map(_unpack_counts, batches):
            cell_indices = (
                2 * _compute_short_context_slots(keys, table_size)
                + _unpack_event_bits(keys)[1]
            )
            np.add.at(
                cells, cell_indices.ravel(), np.tile(counts, 8 * len(SHORT_ORDERS))
            )
        for page_id, page in enumerate(cells.reshape(-1, 2**_PAGE_BITS)):
            yield pa.record_batch(
                {"page": [page_id], "cells": [compress(page.tobytes(), 1)]}
            )

    def merge_pages(batches: Batches) -> Batches:
        for page_id, page_rows in groupby(iter_rows(batches), itemgetter("page")):
            page = sum(
                np.frombuffer(decompress(row["cells"]), np.int64) for row in page_rows
            )
            yield pa.record_batch(
                {"page": [page_id], "cells": [page.astype(np.float32).tobytes()]}
            )

    schema = "page long, cells binary"
    partial_counts = (
        events.coalesce(num_partitions)
        .mapInArrow(count_partition, schema)
        .repartition("page")
    )
    table = np.zeros((2 * table_size >> _PAGE_BITS, 2**_PAGE_BITS), np.float32)
    for page_id, cells in (
        partial_counts.sortWithinPartitions("page")
        .mapInArrow(merge_pages, schema)
        .collect()
    ):
        table[page_id] = np.frombuffer(cells, np.float32)
    return table.reshape(table_size, 2)


def _learn_parameters(
    events: DataFrame, table: Broadcast, num_learners: int
) -> np.ndarray:
    """Run one AdaGrad epoch over the events in hash order and average the learners' parameters."""
    initial_parameters = np.zeros(_NUM_PARAMETERS, np.float32)
    initial_parameters[:_NUM_MIXER_WEIGHTS] = 1 / len(ORDERS)

    def train_partition(batches: Batches) -> Batches:
        parameters = initial_parameters.copy()
        squared_gradient_sum = np.ones(_NUM_PARAMETERS)
        num_events = 0
        for keys, counts in map(_unpack_counts, _align_batches_to_families(batches)):
            predictors = _Predictors(table.value, keys, counts)
            for minibatch, weights in zip(
                _iter_chunks(keys), _iter_chunks(counts), strict=True
            ):
                descent = _Prediction(
                    minibatch, predictors, parameters, leave_out=True
                ).descent(weights)
                squared_gradient_sum += descent**2
                parameters += _LEARNING_RATE * descent / np.sqrt(squared_gradient_sum)
            num_events += len(keys)
        if num_events:
            yield pa.record_batch({"events": [num_events], "parameters": [parameters]})

    averaged = (
        _partition_by_family(events, num_learners)
        .mapInArrow(train_partition, "events long, parameters array<float>")
        .select("events", F.posexplode("parameters").alias("index", "value"))
        .groupBy("index")
        .agg(F.expr("sum(events * value) / sum(events) AS value"))
        .toArrow()
    )
    parameters = initial_parameters.copy()
    parameters[averaged["index"].to_numpy()] = averaged["value"].to_numpy()
    return parameters


def _compute_event_costs(
    batches: Batches, table: Broadcast, parameters: np.ndarray
) -> Batches:
    for batch in _align_batches_to_families(batches):
        keys, counts = _unpack_counts(batch)
        predictors = _Predictors(table.value, keys, counts)
        for indices in _iter_chunks(
            np.flatnonzero(batch["wanted"].to_numpy(zero_copy_only=False))
        ):
            bits = _Prediction(
                keys[indices], predictors, parameters, leave_out=False
            ).costs()
            costs = pa.array(np.rint(bits * _UNITS_PER_BIT), pa.int32())
            yield batch.select(["key", "count"]).take(indices).append_column(
                "cost", costs
            )


def _score_common_events(batches: Batches, common: Broadcast) -> Batches:
    """Sum the cost of each text's common events and list its remaining (rare) events."""
    # Events missing from the lookup get index -1, which selects this trailing zero cost.
    costs = np.append(common.value.to_numpy(), np.int32(0))
    for batch in split_text_batches(batches, _BYTES_PER_LOOKUP):
        words = TokenizedTexts.split(batch["text"])
        text_offsets = words.starts[words.first] + np.arange(len(batch) + 1)
        prefix_costs = 0
        rare_offsets = 0
        rare_events = []
        chunk_start = 0
        for events in _iter_events(words):
            indices = common.value.index.get_indexer(events)
            missing = np.flatnonzero(indices < 0)
            chunk_offsets = np.clip(text_offsets - chunk_start, 0, len(events))
            prefix_costs += np.append(0, costs.take(indices).cumsum(dtype=np.int64))[
                chunk_offsets
            ]
            rare_offsets += missing.searchsorted(chunk_offsets)
            rare_events.append(events[missing])
            chunk_start += len(events)
        rare_lists = pa.ListArray.from_arrays(
            pa.array(rare_offsets, pa.int32()), np.concatenate(rare_events)
        )
        yield (
            batch.select(ROW_KEY)
            .append_column("n_bytes", pa.array(np.diff(text_offsets)))
            .append_column("cost", pa.array(np.diff(prefix_costs)))
            .append_column("rare", rare_lists)
        )
