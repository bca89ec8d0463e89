"""Tests that plain Parquet output tables apply each batch exactly once and never lose files."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollcall.session import literal_frame, overriding, work_folder
from rollcall.sources.table import BatchId, Table
from tests.builders import jan
from tests.comparison import collect_sorted
from tests.failures import dying_before_commit_to

SCHEMA = "dt DATE, n BIGINT"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table[1]"), SCHEMA, partition_by="dt")


@pytest.fixture
def rows(spark):
    return lambda *pairs: literal_frame(
        spark, [(day and jan(day), n) for day, n in pairs], SCHEMA
    )


def content(table):
    return [(day and day.day, n) for day, n in collect_sorted(table.read(), "dt", "n")]


def add_up(rows):
    return rows.groupBy("dt").agg(F.sum("n").alias("n"))


def test_missing_table_reads_as_empty_and_empty_append_is_noop(table, rows, tmp_path):
    assert table.read().schema == table.schema
    assert table.append(rows()) == []
    assert (table.days(), content(table), list(tmp_path.rglob("*.parquet"))) == (
        [],
        [],
        [],
    )


def test_replace_overwrites_only_specified_partitions(table, rows):
    table.append(rows((1, 1), (2, 2), (3, 3)))
    table.replace(rows((2, 20)), ["2024-01-01", "2024-01-02"])
    assert content(table) == [(2, 20), (3, 3)]


def test_upsert_rewrites_only_affected_partitions(table, rows, tmp_path):
    table.append(rows((1, 1), (2, 2), (None, 5)))
    unaffected_files = table.read([jan(1)]).inputFiles()
    table.upsert(rows((2, 10), (4, 4), (None, 1)), add_up)
    assert content(table) == [(None, 6), (1, 1), (2, 12), (4, 4)]
    assert table.read([jan(1)]).inputFiles() == unaffected_files
    archived_partitions = sorted(
        file.parent.name for file in tmp_path.glob("*/_changes/*/old/*/*.parquet")
    )
    assert archived_partitions == ["dt=2024-01-02", "dt=__HIVE_DEFAULT_PARTITION__"]


def test_compaction_merges_files_in_partitions_exceeding_max_appends(table, rows):
    table.append(rows((1, 1), (2, 2)))
    assert table.accumulate(rows((2, 3)), BatchId("feed"), max_appends=1) == [
        "2024-01-02"
    ]
    assert len(table.read().inputFiles()) == 2
    assert content(table) == [(1, 1), (2, 2), (2, 3)]
    assert table.holds(BatchId("feed"))


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "DATE '2024-01-01' + int(id < 9) AS dt", "id AS n"
    )
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        table.append(skewed_df)
    assert len(table.read([jan(1)]).inputFiles()) > 3
    assert len(table.read([jan(2)]).inputFiles()) == 1


def test_upsert_is_idempotent_per_batch_id(table, rows):
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("b"),
        BatchId("a", 0),
        BatchId("b"),
    ):
        table.upsert(rows((1, 1)), add_up, batch_id)
    assert content(table) == [(1, 3)]


def test_out_of_order_batches_are_applied_once(table, rows):
    for batch_number in (2, 1, 2, 1):
        table.upsert(rows((1, batch_number)), add_up, BatchId("feed", batch_number))
    assert content(table) == [(1, 3)]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows((1, 1)))
    failing_df = spark.range(4).selectExpr(
        "DATE '2024-01-01' AS dt", "if(id < 3, id, raise_error('lost')) AS n"
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert content(table) == [(1, 1)]


@pytest.mark.parametrize("moves", range(7))
def test_commit_interrupted_at_any_step_is_applied_once(spark, table, rows, moves):
    table.append(rows((1, 1), (2, 2), (3, 3)))
    replace_args = rows((2, 20), (3, 30), (4, 40)), [jan(1), jan(2)], BatchId("feed")
    with dying_before_commit_to("a table[1]", after_moves=moves):
        table.replace(*replace_args)
    before = [(1, 1), (2, 2), (3, 3)]
    after = [(2, 20), (3, 3), (3, 30), (4, 40)]
    assert content(table) == (after if moves else before)
    table.replace(*replace_args)
    assert content(table) == after


def test_reader_raises_on_incomplete_commit_without_modifying_files(
    table, rows, tmp_path
):
    table.append(rows((1, 1)))
    with dying_before_commit_to("a table[1]", after_moves=2):
        table.replace(rows((1, 2)))
    paths_before_read = set(tmp_path.rglob("*"))
    with pytest.raises(RuntimeError, match="being changed"):
        table.for_reading().read()
    assert set(tmp_path.rglob("*")) == paths_before_read
    assert content(table) == content(table.for_reading()) == [(1, 2)]


def test_orphaned_files_from_aborted_append_are_not_committed(table, rows, tmp_path):
    orphaned_task_dir = (
        tmp_path / "a table[1]/_temporary/0/task_202401010000000000_0001_m_000000"
    )
    rows((9, 9)).write.partitionBy("dt").parquet(str(orphaned_task_dir))
    table.append(rows((1, 1)))
    assert content(table) == [(1, 1)]


def test_append_rejects_directory_with_unmanaged_files(spark, rows, tmp_path):
    rows((1, 1)).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="belong to no table"):
        Table(spark, str(tmp_path / "plain"), SCHEMA, "dt").append(rows((2, 2)))


def test_write_preserves_session_config(spark, table, rows):
    original_conf = spark.conf.getAll
    table.append(rows((1, 1)))
    assert spark.conf.getAll == original_conf


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = work_folder(spark, "job")
    second_dir = work_folder(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    mock_sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    work_dirs = [
        work_folder(SimpleNamespace(conf={}, sparkContext=mock_sc), "job")
        for _ in range(2)
    ]
    assert {Path(work_dir).parent for work_dir in work_dirs} == set(tmp_path.iterdir())
    assert len(checkpoint_dirs) == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(conf={}, sparkContext=mock_sc), "job")
