"""Array helpers for the work that tasks do on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_AGGREGATION = 1 << 20


def split_batches_by_cost(
    batches: Batches, cost: Callable[[pa.RecordBatch], np.ndarray], limit: int
) -> Batches:
    """Slice batches so that the rows of each, but for the last, cost less than ``limit``."""
    for batch in filter(len, batches):
        spent_before = np.append(0, np.cumsum(cost(batch), dtype=np.int64)[:-1])
        cuts = np.flatnonzero(np.diff(spent_before // limit)) + 1
        for start, stop in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, stop - start)


def split_text_batches(batches: Batches, size: int = 2 << 20) -> Batches:
    """Slices with about ``size`` bytes of ``text``, so that arrays over their bytes stay small."""
    return split_batches_by_cost(
        batches, lambda rows: pc.binary_length(rows["text"]), size
    )


def iter_rows(batches: Batches) -> Iterator[dict]:
    """The rows of a partition one by one, converting only a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def preaggregate_counts(counts: Iterable[tuple[pa.Array, pa.Array]]) -> Batches:
    """Add up pairs of keys and counts in bounded memory, so that fewer rows leave the task."""
    held: list[pa.RecordBatch] = []
    for keys, numbers in counts:
        held.append(pa.record_batch({"key": keys, "count": numbers}))
        if sum(map(len, held)) >= _ROWS_PER_AGGREGATION:
            yield from _sum_by_key(held)
            held = []
            pa.default_memory_pool().release_unused()
    if held:
        yield from _sum_by_key(held)
        held.clear()
    pa.default_memory_pool().release_unused()


def _sum_by_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    groups = pa.Table.from_batches(batches).group_by("key", use_threads=False)
    return (
        groups.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every integer of the ranges ``[start, stop)``: the index of its range, and its value."""
    lengths = stops - starts
    owner = np.repeat(np.arange(len(starts)), lengths)
    return owner, np.arange(len(owner)) + (stops - np.cumsum(lengths))[owner]


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the offsets at which the lists start and end."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of a byte array in which element ``i`` is the big-endian number in bytes i to i+7."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers. The shifts and multipliers are those of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
