"""Tests for hash tree shard assignment and for rebalancing when the tree changes."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.sharding import ShardTree, Slot
from tests.llm.samples import (
    LONG_ROWS,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    with_conflicting_columns,
)

N_ROWS = 60_000
SLOTS = [
    Slot(f"region {n // 4}", f"rack {n // 2}", str(n), n, 1.0 + n % 3)
    for n in range(12)
]


def moves(spark, old_tree, new_tree):
    old_assignments = old_tree.place(spark.range(N_ROWS), "id").selectExpr(
        "id", "shard AS old"
    )
    return (
        new_tree.place(old_assignments, "id").groupBy("old", "shard").count().toPandas()
    )


@pytest.mark.parametrize("shards", [1, 3, 16, 17, 40, 41, 47])
def test_adding_shard_rebalances_evenly_and_only_moves_rows_to_new_shard(spark, shards):
    transitions = moves(spark, ShardTree.even(shards), ShardTree.even(shards + 1))
    assert set(transitions[transitions.old != transitions.shard].shard) == {shards}
    mean_size = N_ROWS / (shards + 1)
    expected = dict.fromkeys(
        range(shards + 1), pytest.approx(mean_size, abs=4 * mean_size**0.5)
    )
    assert dict(transitions.groupby("shard")["count"].sum()) == expected


def test_shard_sizes_follow_weights_and_rows_only_move_into_reweighted_subtrees(spark):
    transitions = moves(
        spark, ShardTree(SLOTS), ShardTree([replace(SLOTS[0], weight=5.0), *SLOTS[1:]])
    )
    shares = transitions.groupby("old")["count"].sum() / N_ROWS
    assert list(shares) == pytest.approx([slot.weight / 24 for slot in SLOTS], rel=0.08)
    moved = transitions[transitions.old != transitions.shard]
    assert set(moved.shard) == {0, 1, 2, 3}
    assert set(moved[moved.old < 4].shard) == {0, 1}
    assert set(moved[moved.old < 2].shard) == {0}


@pytest.mark.usefixtures("either_join")
def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + LONG_ROWS + [(n, "copy", "a") for n in range(200)]
    docs, reordered = (
        with_conflicting_columns(make_documents_df(spark, rows[::step]))
        for step in (1, -1)
    )
    layout = ShardTree.even(3).lay_out(docs.withColumn("SLOT", F.lit("replaced")))
    assert layout.columns == [*docs.columns, "region", "rack", "shard", "slot"]
    assert collect_multiset(layout) == collect_multiset(
        ShardTree.even(3).lay_out(reordered, bucket_bits=1)
    )
    assert collect_multiset(
        layout.drop("region", "rack", "shard", "slot")
    ) == collect_multiset(docs)
    for _, slots in layout.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))
    assert len(collect_multiset(layout, "doc_id", "shard")) == len(
        collect_multiset(docs, "doc_id")
    )


def test_sample_corpus_is_sharded_without_python_udfs(spark, corpus, capsys):
    layout = queries.shard_layout(spark, corpus.folder)
    layout.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)
    sizes = {
        row.doc_id: len(row.text.encode()) + 16
        for row in corpus.table("documents").collect()
    }
    assert dict(layout.select("doc_id", "size").collect()) == sizes
    assert set(
        collect_multiset(layout.where("shard != grown_shard"), "grown_shard")
    ) == {(40,)}


def test_empty_input_returns_empty_layout(spark):
    assert ShardTree.even(5).lay_out(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("slots", [[], SLOTS[:1] * 2, [replace(SLOTS[0], weight=0)]])
def test_shard_tree_rejects_invalid_slots(slots):
    with pytest.raises(ValueError):
        ShardTree(slots)
