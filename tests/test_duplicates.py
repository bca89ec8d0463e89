"""Tests for deduplicating inputs that are too large for a full shuffle."""

import pytest
from pyspark.sql import functions as F

from rollcall.quality import duplicates
from rollcall.session import overriding
from rollcall.sources.dataset import Dataset
from tests.builders import entry, report, make_reports_df, write_dataset
from tests.comparison import assert_same_rows, records, collect_sorted


def test_only_duplicate_candidates_are_shuffled(spark, tmp_path, monkeypatch, capsys):
    originals = [report("2024-01-01", gid=f"g{n}") for n in range(200)]
    data_dir = write_dataset(tmp_path, handshake_reports=[*originals, originals[7]])
    original_collapse = duplicates._collapse
    candidate_gids = []

    def collapse_spy(reports_df, *args):
        candidate_gids.extend(collect_sorted(reports_df, "gid"))
        return original_collapse(reports_df, *args)

    monkeypatch.setattr(duplicates, "_collapse", collapse_spy)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = duplicates.distinct_reports(
            Dataset(spark, data_dir).reports(), max_ids=10
        )
        deduplicated_df.explain()
    assert candidate_gids == [("g7",), ("g7",)]
    assert capsys.readouterr().out.count(" Exchange ") == 1
    assert tuple(deduplicated_df.agg(F.count("*"), F.sum("n_rows")).first()) == (
        200,
        201,
    )


@pytest.mark.parametrize("full_filter", [False, True])
def test_prefiltered_deduplication_matches_full_comparison(
    spark, monkeypatch, full_filter
):
    entry_lists = [
        None,
        [],
        [None],
        [{}],
        [{"raw": {}}],
        [entry(), entry("x")],
        [entry("x"), entry()],
    ]
    same_timestamp = [report("2024-01-01", entries=entries) for entries in entry_lists]
    unique = [
        report("2024-01-02", gid=f"g{n}", entries=entries)
        for n, entries in enumerate(entry_lists)
    ]
    same_hash = [report(None, gid="x", mv=None), report(None, gid=None, mv="x")]
    resent = [
        report(None, gid=None, mv=None, landed_at=day) for day in (None, "2024-01-05")
    ]
    hot_key_rows = [report("2024-01-03") for _ in range(20)]
    without_id = report("2024-01-04", report_id=None)
    reports_df = make_reports_df(
        spark,
        *(same_timestamp + hot_key_rows) * 2,
        *unique,
        *same_hash,
        *resent,
        without_id,
    )
    if full_filter:
        monkeypatch.setattr(duplicates, "_WORD", "moment & 1")
        monkeypatch.setattr(duplicates, "_BITS", "1L")
    prefiltered_df, baseline_df = (
        duplicates.distinct_reports(reports_df, limit) for limit in (15, 1000)
    )
    assert prefiltered_df.dtypes == baseline_df.dtypes
    assert_same_rows(records(prefiltered_df), records(baseline_df))
