"""Tests for size-checked broadcasts and for loading tasks on executors without this package."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from rollcall.llm import (
    bk_trees,
    context_mixing,
    decontamination,
    frames,
    token_store,
    top_k,
    warc,
)


@pytest.mark.parametrize(("repeats", "broadcast"), [(1, True), (5000, False)])
def test_broadcast_size_check_includes_nested_strings(
    spark, monkeypatch, repeats, broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10_000)
    nested = F.array(F.struct(F.repeat(F.lit("é"), repeats).alias("text")), F.lit(None))
    df = spark.range(2).withColumn("nested", nested)
    assert (frames.broadcast_if_small(df) is not df) == broadcast


def test_task_functions_unpickle_without_package_installed():
    tasks = [
        bk_trees._search_tree_batches,
        context_mixing._score_common_events,
        decontamination._scan_documents,
        token_store._compress_batches,
        top_k._collect_and_resolve,
        warc._write_files,
    ]
    script = "import pickle, sys; sys.modules['rollcall'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(tasks), check=True
    )
