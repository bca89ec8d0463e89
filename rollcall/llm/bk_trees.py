"""Cluster 64-bit fingerprints within a Hamming radius using sharded BK-trees.

A BK-tree (Burkhard and Keller, 1973) keys each child by its distance to the parent. A probe at
distance d from a node can only have matches in the subtrees keyed d - radius to d + radius.

A single tree for the whole corpus would be too large to broadcast and too slow to search, so the
bits are split into blocks. Two fingerprints within the radius differ in at most ``radius`` blocks,
and each combination of all but ``radius`` blocks defines a shard key (Manku et al., 2007). A
fingerprint probes only the trees in its own shards, without missing any matches.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    Batches,
    expand_ranges,
    split_batches_by_cost,
    flatten_lists,
)
from rollcall.llm.frames import broadcast_if_small
from rollcall.operators.components import connected_components
from rollcall.session import materialize

FINGERPRINT_BITS = 64
_EDGE_KEYS = FINGERPRINT_BITS + 1
_TARGET_SHARD_SIZE = 64
_MAX_MATCHING_BLOCKS = 4
_FIRST_ROUND_TREES = 4
_ROUND_GROWTH_FACTOR = 8
_VISITS_PER_BATCH = 1 << 20
_LINK_SCHEMA = "a long, b long"


def find_near_duplicate_components(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` (``node``) to the smallest one in its component (``root``).

    Roots have no row of their own. A shard that fits in one tree is searched locally, since it
    contains all its own probes. An oversized shard is split into trees of about ``tree_size``
    nodes, which are broadcast to its members in rounds of increasing size. Members of the same
    component need no further link, so those already in the shard's largest component skip later
    rounds. Every other member probes every tree. This avoids an all-pairs comparison within a
    large cluster of near-duplicates.
    """
    schema = "shard long, tree long, trees long, nodes array<long>, parents array<int>"
    tree_nodes = _partition_into_trees(fingerprints, radius, tree_size)
    trees = materialize(
        tree_nodes.mapInArrow(_build_tree_batches, f"{schema}, edges array<byte>"),
        "trees",
    )
    search = partial(_search_tree_batches, radius=radius)

    local_probes = trees.withColumn("probes", F.col("nodes"))
    cross_tree_probes = _join_probes_to_trees(
        local_probes, trees, 0, _FIRST_ROUND_TREES, below="tree"
    )
    first_round = cross_tree_probes.union(
        local_probes.select(cross_tree_probes.columns)
    )
    roots = connected_components(first_round.mapInArrow(search, _LINK_SCHEMA))

    max_trees = trees.agg(F.max("trees")).first()[0] or 0
    start = _FIRST_ROUND_TREES
    if max_trees <= start:
        return roots
    pending = local_probes.filter(F.col("tree") >= start)
    anchors = materialize(_find_shard_anchors(pending, roots), "anchors")
    while start < max_trees:
        pending = materialize(
            _filter_unconnected_probes(pending, anchors, roots), "outsiders"
        )
        round_probes = _join_probes_to_trees(
            pending, trees, start, start * _ROUND_GROWTH_FACTOR, below="trees"
        )
        roots = connected_components(
            round_probes.mapInArrow(search, _LINK_SCHEMA).union(roots)
        )
        start *= _ROUND_GROWTH_FACTOR
    return roots


def _join_probes_to_trees(
    probes: DataFrame, trees: DataFrame, start: int, stop: int, below: str
) -> DataFrame:
    """Join each ``probes`` list to the trees in its shard with an index in ``[start, stop)``.

    The column named by ``below`` is an additional exclusive upper bound on the tree index. Trees
    are broadcast, falling back to a shuffle join if they are too large.
    """
    end = F.least(F.lit(stop), below)
    target_trees = trees.filter(
        (F.col("trees") > 1) & F.col("tree").between(start, stop - 1)
    )
    # Probe lists are small but slow to search, so data size must not determine the partition count.
    num_partitions = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        probes.filter(end > start)
        .select(
            "shard",
            F.explode(F.sequence(F.lit(start), end - 1)).alias("tree"),
            "probes",
        )
        .repartition(num_partitions)
        .join(broadcast_if_small(target_trees), ["shard", "tree"])
        .select("nodes", "parents", "edges", "probes")
    )


def _with_component_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_shard_anchors(pending: DataFrame, roots: DataFrame) -> DataFrame:
    """Return one ``node`` per shard, from the component with the most pending probes in it."""
    members = _with_component_root(
        pending.select("shard", F.explode("probes").alias("node")), roots
    )
    component_sizes = members.groupBy("shard", "root").count()
    return component_sizes.groupBy("shard").agg(F.max_by("root", "count").alias("node"))


def _filter_unconnected_probes(
    pending: DataFrame, anchors: DataFrame, roots: DataFrame
) -> DataFrame:
    """Drop probes that are already connected to their shard's anchor from the probe lists."""
    anchor_roots = materialize(
        _with_component_root(anchors, roots).select("shard", "root"), "main-components"
    )
    return (
        _with_component_root(
            pending.select("shard", "tree", "trees", F.explode("probes").alias("node")),
            roots,
        )
        .join(broadcast_if_small(anchor_roots), ["shard", "root"], "left_anti")
        .groupBy("shard", "tree", "trees")
        .agg(F.collect_list("node").alias("probes"))
    )


def build_shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two values within the radius match under at least one.

    Larger inputs get more and wider masks to keep the shards small.
    """
    for num_matching in range(
        1, min(_MAX_MATCHING_BLOCKS, FINGERPRINT_BITS - radius) + 1
    ):
        num_blocks = radius + num_matching
        if num_fingerprints <= _TARGET_SHARD_SIZE * 2 ** (
            num_matching * FINGERPRINT_BITS / num_blocks
        ):
            break
    boundaries = [
        FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(block_masks, num_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _partition_into_trees(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return one row per tree: its shard, index, shard tree count (``trees``) and ``nodes``."""
    masks = [
        F.lit(mask).cast("long")
        for mask in build_shard_masks(fingerprints.count(), radius)
    ]
    shard_keys = [
        F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    members = fingerprints.select(
        "fingerprint", F.explode(F.array(shard_keys)).alias("shard")
    )
    tree_counts = members.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("trees")
    )
    oversized_shards = materialize(tree_counts.filter("trees > 1"), "crowded-shards")
    return (
        members.join(broadcast_if_small(oversized_shards), "shard", "left")
        .fillna({"trees": 1})
        .groupBy(
            "shard", F.pmod(F.xxhash64("fingerprint"), "trees").alias("tree"), "trees"
        )
        .agg(F.collect_list("fingerprint").alias("nodes"))
        .filter("size(nodes) > 1 OR trees > 1")
    )


def _build_tree_batches(batches: Batches) -> Batches:
    """Append each node's tree-local parent index and edge distance. Roots get placeholders."""
    for batch in batches:
        nodes, node_offsets = flatten_lists(batch["nodes"])
        roots = np.repeat(node_offsets[:-1], np.diff(node_offsets))
        parents, edges = build_trees(nodes, roots)
        offsets = pa.array(node_offsets, pa.int32())
        for name, values in ("parents", (parents - roots).astype(np.int32)), (
            "edges",
            edges,
        ):
            batch = batch.append_column(name, pa.ListArray.from_arrays(offsets, values))
        yield batch


def build_trees(nodes: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build all trees level by level. Return parent indices and edge distances (-1 for roots)."""
    parents = roots.copy()
    edges = np.full(len(nodes), -1, np.int8)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        edges[pending] = _hamming_distance(nodes[pending], nodes[parents[pending]])
        edge_keys = parents[pending] * _EDGE_KEYS + edges[pending]
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return parents, edges


def _search_tree_batches(batches: Batches, radius: int) -> Batches:
    def compute_max_visits(batch: pa.RecordBatch) -> np.ndarray:
        num_nodes, num_probes = (
            pc.list_value_length(batch[name]) for name in ("nodes", "probes")
        )
        return np.multiply(num_nodes, num_probes, dtype=np.int64)

    for batch in split_batches_by_cost(batches, compute_max_visits, _VISITS_PER_BATCH):
        nodes, node_offsets = flatten_lists(batch["nodes"])
        probes, probe_offsets = flatten_lists(batch["probes"])
        parents = flatten_lists(batch["parents"])[0] + np.repeat(
            node_offsets[:-1], np.diff(node_offsets)
        )
        edges = flatten_lists(batch["edges"])[0]
        roots = np.repeat(node_offsets[:-1], np.diff(probe_offsets))
        a, b = _build_spanning_forest(
            *search_trees(nodes, parents, edges, probes, roots, radius)
        )
        yield pa.record_batch({"a": a, "b": b})


def search_trees(
    nodes: np.ndarray,
    parents: np.ndarray,
    edges: np.ndarray,
    probes: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Search from each probe's root and return a 2 x N array of (probe, match) pairs.

    A match is any value within the radius other than the probe itself.
    """
    edge_keys = np.where(edges < 0, -1, parents * _EDGE_KEYS + edges)
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]
    matches = [np.empty((2, 0), np.int64)]
    frontier = roots
    while len(frontier):
        distance = _hamming_distance(probes, nodes[frontier])
        is_match = (distance > 0) & (distance <= radius)
        matches.append(np.stack([probes[is_match], nodes[frontier[is_match]]]))
        min_keys = frontier * _EDGE_KEYS + np.maximum(distance - radius, 0)
        max_keys = frontier * _EDGE_KEYS + np.minimum(
            distance + radius, FINGERPRINT_BITS
        )
        probe_idx, edge_idx = expand_ranges(
            edge_keys.searchsorted(min_keys), edge_keys.searchsorted(max_keys, "right")
        )
        probes = probes[probe_idx]
        frontier = children[edge_idx]
    return np.hstack(matches)


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _build_spanning_forest(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the links to one from each non-root value to the minimum value in its component."""
    values = np.union1d(a, b)
    a = values.searchsorted(a)
    b = values.searchsorted(b)
    parents = np.arange(len(values))
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    has_parent = parents != np.arange(len(values))
    return values[has_parent], values[parents[has_parent]]
