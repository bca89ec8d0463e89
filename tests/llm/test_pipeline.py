"""Tests that each pipeline stage is applied to the output of the previous stage."""

import pytest

import corpus_pipeline
from rollcall.session import literal_frame, materialize
from tests.llm.samples import (
    LONG_ROWS,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

CLEAN_ROWS = [(n, generate_text(n, 1000 + 10 * n), "abc"[n % 3]) for n in range(30)]
# Deliberately corrupted so that the quality classifier rejects them.
LOW_QUALITY_ROWS = [
    (100 + n, generate_text(100 + n, 1000).replace(" ", "### "), "a") for n in range(16)
]
DUPLICATE_ROWS = [(200, CLEAN_ROWS[0][1], "b"), (201, f"{CLEAN_ROWS[1][1]} ka", "c")]
BENCHMARK_TEXT = generate_text(300, 20)
CONTAMINATED_ROWS = [(300, f"{generate_text(301, 1000)} {BENCHMARK_TEXT}", "a")]


def write_corpus(spark, folder, rows):
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _, _ in CLEAN_ROWS[:-4] + LOW_QUALITY_ROWS[:-4]
    ]
    tables = {
        "documents": with_conflicting_columns(make_documents_df(spark, rows)),
        "labels": literal_frame(spark, labels, "doc_id long, quality int"),
        "benchmark": literal_frame(
            spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(rows):
    return {row[0] for row in rows}


def test_each_stage_drops_expected_rows(spark, tmp_path):
    docs = write_corpus(
        spark,
        tmp_path,
        CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert output_df.columns[: len(docs.columns)] == docs.columns
        assert output_df.columns == docs.columns or name == "sharding"
        dropped_ids[name], docs = (
            ids(docs.collect()) - ids(output_df.collect()),
            output_df,
        )

    assert dropped_ids["quality"] == ids(LOW_QUALITY_ROWS)
    assert dropped_ids["near_duplicates"] == ids(DUPLICATE_ROWS)
    assert dropped_ids["decontamination"] == ids(CONTAMINATED_ROWS)
    assert (
        set() == dropped_ids["sharding"] < dropped_ids["mixing"] < ids(CLEAN_ROWS[::3])
    )
    assert collect_multiset(docs, "source") == {("a",): 5, ("b",): 10, ("c",): 15}

    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", str(tmp_path / "shards")], spark
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df, "doc_id", "shard", "slot") == collect_multiset(
        docs, "doc_id", "shard", "slot"
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_does_not_modify_retained_edge_case_rows(spark, tmp_path, name, stage):
    docs = write_corpus(spark, tmp_path, CLEAN_ROWS[:6] + EDGE_CASE_ROWS + LONG_ROWS)
    output_df = stage(spark, docs, str(tmp_path)).drop(
        "region", "rack", "shard", "slot"
    )
    assert set() < set(collect_multiset(output_df)) <= set(collect_multiset(docs)), name


def test_empty_input_returns_no_shards(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
