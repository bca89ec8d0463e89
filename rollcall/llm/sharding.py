"""Sharding by a weighted hash tree of regions, racks and shards, in built-in Spark expressions.

Each row is routed from the root to a leaf by weighted rendezvous hashing. At each level, every
child gets an exponentially distributed score from a hash of the row's key and the child's name,
with a rate equal to the child's weight, and the lowest score is selected (after Weil et al.,
"CRUSH", 2006). A child's score does not depend on its siblings, so changing a weight only moves
rows into or out of the subtrees that contain it.

A tree may have vacant slots. They are weighted and scored like the others but never selected: a
row falls back to the next lowest score, which then counts for its whole subtree. Shards therefore
get exactly their weighted shares at any occupancy, and filling a slot only moves rows to the new
shard.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import with_position

LEVELS = ("region", "rack", "shard")

_CHILDREN_SCHEMA = (
    "array<array<struct<node: int, name: string, weight: double, open: boolean>>>"
)
_UNIFORM_BITS = 52


@dataclass(frozen=True)
class Slot:
    """A position in a rack. ``shard`` is its shard id, or None if the slot is vacant."""

    region: str
    rack: str
    name: str
    shard: int | None
    weight: float = 1.0


class ShardTree:
    """A hierarchy of regions, racks and slots. A node's weight is the sum of its slot weights."""

    def __init__(self, slots: Iterable[Slot], seed: int = 0):
        slots = list(slots)
        self._seed = seed
        self._shards = {
            (slot.region, slot.rack, slot.name): slot.shard for slot in slots
        }
        ids = [slot.shard for slot in slots if slot.shard is not None]
        if not ids or len(set(ids)) < len(ids) or len(self._shards) < len(slots):
            raise ValueError("need at least one shard, and no shard or slot twice")
        if not all(0 < slot.weight < math.inf for slot in slots):
            raise ValueError(
                "weights must be positive; to drain a shard, leave its slot vacant"
            )

        self._slots_under: dict[tuple, list[Slot]] = {}
        for path, slot in zip(self._shards, slots, strict=True):
            for depth in range(len(LEVELS) + 1):
                self._slots_under.setdefault(path[:depth], []).append(slot)
        self._nodes = {
            path: node for node, path in enumerate(sorted(self._slots_under))
        }

    @classmethod
    def even(
        cls, n_shards: int, racks_per_region: int = 4, slots_per_rack: int = 4
    ) -> ShardTree:
        """Build a tree of equal-weight shards 0 to ``n_shards - 1``, filling slots in order.

        For any shard count, adding a shard moves its share of rows from all existing shards and
        moves no other rows.
        """
        slots_per_region = racks_per_region * slots_per_rack
        return cls(
            Slot(
                region=f"region-{index // slots_per_region}",
                rack=f"rack-{index // slots_per_rack}",
                name=f"slot-{index}",
                shard=index if index < n_shards else None,
            )
            for index in range(
                math.ceil(n_shards / slots_per_region) * slots_per_region
            )
        )

    def place(self, df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add each row's ``region``, ``rack`` and ``shard``, without a shuffle.

        Placement depends only on the key, so rows with equal keys, including null, are co-located.
        Existing columns with these three names are replaced and all others are preserved,
        regardless of type. Empty input gives empty output.
        """
        return self._descend(df, key, LEVELS).select("row.*", *LEVELS)

    def lay_out(
        self, df: DataFrame, key: str = "doc_id", bucket_bits: int = 10
    ) -> DataFrame:
        """Like ``place``, but also add ``slot``, a 0-based row number per shard in seeded order.

        Rows that share a key get distinct consecutive slots, ordered by row hash. Each shard is
        numbered in ``2 ** bucket_bits`` independent buckets, which does not change the result.
        """
        numbered_df = with_position(
            self._descend(df, key, (*LEVELS, "slot")),
            group=["shard"],
            draw=F.xxhash64("key_hash"),
            ties=[F.xxhash64(F.col("row").cast("string"))],
            bucket_bits=bucket_bits,
        )
        return numbered_df.select("row.*", *LEVELS, F.col("position").alias("slot"))

    def _descend(
        self, df: DataFrame, key: str, replaced_cols: tuple[str, ...]
    ) -> DataFrame:
        """Return each ``row``, minus ``replaced_cols``, with its key hash and assigned path."""
        key_hash = F.xxhash64(F.lit(self._seed), F.col(key).cast("string"))
        row = F.struct("*").dropFields(*replaced_cols)
        root = F.lit(self._nodes[()])
        routed_df = df.select(
            row.alias("row"), key_hash.alias("key_hash"), root.alias("node")
        )
        for depth in range(len(LEVELS)):
            best_child = F.array_min(self._race(F.col("node"), depth))
            # Unlike a projection, a generator is never inlined into the next level's expression.
            routed_df = routed_df.withColumn(
                "node", F.explode(F.array(best_child["node"]))
            )
        leaves = [
            (
                dict(zip(LEVELS, (*path[:2], self._shards[path]), strict=True))
                if path in self._shards
                else None
            )
            for path in self._nodes
        ]
        lookup = _nested_literal(
            leaves, "array<struct<region: string, rack: string, shard: int>>"
        )
        return routed_df.select(
            "row", "key_hash", F.inline(F.array(lookup[F.col("node")]))
        )

    def _race(self, parent: Column, depth: int) -> Column:
        """Return the score (``time``) and ``node`` id of each child that contains a shard."""
        penalties = self._delays(depth + 1)

        def score_child(child: Column) -> Column:
            cases = [
                F.when(child["node"] == node, penalty)
                for node, penalty in penalties.items()
            ]
            score = _draw_exponential(child) + F.coalesce(*cases, F.lit(0.0))
            return F.struct(score.alias("time"), child["node"].alias("node"))

        return F.transform(
            F.filter(self._children(parent), lambda child: child["open"]), score_child
        )

    def _delays(self, depth: int) -> dict[int, Column]:
        """Return the score penalty due to vacant slots for each partly vacant node at ``depth``."""
        penalties = {}
        for path, slots in self._slots_under.items():
            if len(path) == depth and len({slot.shard is None for slot in slots}) == 2:
                node = F.lit(self._nodes[path])
                min_score = F.array_min(
                    F.transform(self._children(node), _draw_exponential)
                )
                penalties[self._nodes[path]] = (
                    F.array_min(self._race(node, depth))["time"] - min_score
                )
        return penalties

    def _children(self, parent: Column) -> Column:
        children: list[list[dict]] = [[] for _ in self._nodes]
        for path, node in list(self._nodes.items())[1:]:
            slots = self._slots_under[path]
            child = {
                "node": node,
                "name": json.dumps(path),
                "weight": math.fsum(slot.weight for slot in slots),
                "open": any(slot.shard is not None for slot in slots),
            }
            children[self._nodes[path[:-1]]].append(child)
        return _nested_literal(children, _CHILDREN_SCHEMA)[parent]


def _draw_exponential(child: Column) -> Column:
    """Derive an exponentially distributed score from the row's key hash and the child's name."""
    bits = F.shiftrightunsigned(
        F.xxhash64("key_hash", child["name"]), 64 - _UNIFORM_BITS
    )
    return -F.log((bits + 0.5) / 2.0**_UNIFORM_BITS) / child["weight"]


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal as a single expression, regardless of the size of the tree."""
    return F.from_json(F.lit(json.dumps(value)), schema)
