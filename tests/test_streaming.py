"""Tests for streaming job output between micro-batches and recovery from mid-batch failures."""

import json
import os
import time
from datetime import datetime
from functools import partialmethod
from itertools import count

import pyarrow.parquet as pq
import pytest

from rollcall import schemas
from rollcall.functions import json_fallback
from rollcall.sources.exports import IngestTables
from rollcall.sources.table import Table
from rollcall.streaming.groups import GroupSessions, ServerVersions
from rollcall.streaming.ingest import ExportIngest
from rollcall.streaming.monitors import ConnectionAlerts, NewVersions, ParseErrorRate
from rollcall.streaming.rollups import ClosedDays, DailyRollup, HourlyConnections
from tests.builders import arrow_table, entry, make_history_df, jan, report, stored
from tests.comparison import collect_sorted
from tests.failures import dying_before_commit_to


class StreamingJobHarness:
    """Manage an input directory and process it with a new job instance on every run."""

    def __init__(self, spark, folder, job, *args):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.job = lambda: job(spark, str(folder / "job"), *args)
        self._numbers = count()

    def land(self, *reports):
        staging_file = self.inbox.parent / "draft"
        pq.write_table(arrow_table(list(reports), schemas.REPORTS_SCHEMA), staging_file)
        staging_file.rename(self.inbox / f"{next(self._numbers)}.parquet")

    def run(self, *reports):
        if reports:
            self.land(*reports)
        job = self.job()
        job.catch_up(str(self.inbox))
        return job


def count_parquet_rows(folder):
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def backdate_file(path):
    a_month_ago = time.time() - 30 * 24 * 3600
    os.utime(path, (a_month_ago, a_month_ago))


@pytest.fixture
def feed_of(spark, tmp_path):
    return lambda job, *args: StreamingJobHarness(spark, tmp_path, job, *args)


def test_running_query_processes_files_on_arrival(feed_of, catalog):
    harness = feed_of(DailyRollup, catalog)
    job = harness.job()
    query = job.start(str(harness.inbox), every="100 milliseconds", max_files=1)
    try:
        for expected in (1, 2):
            harness.land(report("2024-01-01"))
            query.processAllAvailable()
            assert collect_sorted(job.result(), "c", "lver") == [(expected, "20.1.0")]
    finally:
        query.stop()


def test_batch_replay_is_idempotent(feed_of, catalog, monkeypatch):
    harness = feed_of(DailyRollup, catalog)
    original_apply = DailyRollup.apply

    def apply_and_fail(job, df, batch):
        original_apply(job, df, batch)
        raise RuntimeError("died before saving progress")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="died before"
    ):
        patched.setattr(DailyRollup, "apply", apply_and_fail)
        harness.run(report("2024-01-01"))
    assert collect_sorted(harness.run().result(), "c") == [(1,)]


@pytest.mark.parametrize("table", ["late", "published", "open_days"])
def test_day_is_published_once_when_arrival_watermark_closes_it(
    feed_of, catalog, table
):
    harness = feed_of(ClosedDays, catalog)
    on_time_report = report("2024-01-01", landed_at="2024-01-03T23:59:59.999999")
    future_report = report("2024-01-30", landed_at="2024-01-02")
    assert (
        collect_sorted(harness.run(on_time_report, future_report).result(), "dt") == []
    )

    late_report = report("2024-01-01", landed_at="2024-01-04")
    with dying_before_commit_to(table):
        harness.run(on_time_report, late_report)
    harness.run()
    out_of_order_report = report("2024-01-01", landed_at="2024-01-02")
    job = harness.run(out_of_order_report)

    assert collect_sorted(job.result(), "dt", "connections", "n_groups") == [
        (jan(1), 2, 1)
    ]
    assert collect_sorted(job.open_days.read(), "dt") == [(jan(30),)]
    expected_late_ids = [
        (row["report_id"],) for row in (late_report, out_of_order_report)
    ]
    assert collect_sorted(job.late.read(), "report_id") == expected_late_ids


def test_filtered_out_report_still_advances_watermark(feed_of, catalog):
    harness = feed_of(ClosedDays, catalog)
    assert (
        collect_sorted(harness.run(report("2024-01-01", gid=None)).result(), "dt") == []
    )
    job = harness.run(report(None, entries=None, landed_at="2024-01-04"))
    assert collect_sorted(job.result(), "dt", "n_entries", "n_groups") == [
        (jan(1), 1, 0)
    ]
    assert job.open_days.read().isEmpty()


@pytest.mark.parametrize("table", ["hours", "counted"])
def test_deduplicates_reports_across_batches_and_failures(feed_of, catalog, table):
    harness = feed_of(HourlyConnections, catalog)
    duplicate_report = report("2024-01-01T10:59", entry(count=2), entry(count=2))
    with dying_before_commit_to(table):
        harness.run(duplicate_report, duplicate_report)
    harness.run()
    job = harness.run(duplicate_report, duplicate_report | {"report_id": -1})
    assert collect_sorted(
        job.result(), "hour_start", "connections", "n_entries", "n_reports"
    ) == [(datetime(2024, 1, 1, 10), 8, 4, 2)]


def test_late_report_merges_sessions_across_date_partitions(feed_of):
    harness = feed_of(GroupSessions)
    session_timestamps = [
        f"2024-01-0{day}T{hour:02}:00" for day in (2, 3, 4) for hour in (5, 11, 17, 23)
    ]
    job = harness.run(
        *map(
            report,
            ["2024-01-01T17:00", *session_timestamps, "2024-01-05T05:00:00.000001"],
        )
    )
    assert collect_sorted(job.result(), "n_reports") == [(1,), (1,), (12,)]
    unaffected_files = job.sessions.read([jan(5)]).inputFiles()
    job = harness.run(report("2024-01-01T23:00", entries=None))
    assert collect_sorted(job.result(), "n_reports", "connections") == [
        (1, 1),
        (14, 13),
    ]
    assert job.sessions.read([jan(5)]).inputFiles() == unaffected_files


def test_outlier_timestamp_does_not_trigger_scan_of_old_sessions(feed_of, tmp_path):
    harness = feed_of(GroupSessions)
    harness.run(report("2024-01-02T12:00"), report("2024-01-20T12:00"))
    # Corrupt the old partition's file so the batch fails if it is read.
    (old_file,) = (tmp_path / "job/sessions/end_day=2024-01-02").glob("*.parquet")
    old_file.write_text("no longer Parquet")
    job = harness.run(report("2000-01-01"), report("2024-01-20T13:00"))
    assert collect_sorted(job.sessions.read([jan(20)]), "n_reports") == [(2,)]


@pytest.mark.parametrize("job", [DailyRollup, ServerVersions])
def test_late_report_writes_one_row_regardless_of_table_size(
    feed_of, catalog, tmp_path, job
):
    harness = feed_of(job, catalog) if job is DailyRollup else feed_of(job)
    harness.run(*(report("2024-01-01", gid=str(n)) for n in range(50)))
    initial_row_count = count_parquet_rows(tmp_path / "job")
    assert harness.run(report("2024-01-01T09:00", gid="7")).result().count() == 50
    assert count_parquet_rows(tmp_path / "job") == initial_row_count + 1


def test_compaction_merges_rows_by_key_after_max_appends(feed_of, catalog, monkeypatch):
    monkeypatch.setattr(
        Table, "accumulate", partialmethod(Table.accumulate, max_appends=2)
    )
    harness = feed_of(DailyRollup, catalog)
    stored_counts = [
        collect_sorted(harness.run(report("2024-01-01")).daily.read(), "c")
        for _ in range(3)
    ]
    assert stored_counts == [[(1,)], [(1,), (1,)], [(3,)]]


def test_backdated_report_file_is_processed_once(feed_of, catalog):
    harness = feed_of(DailyRollup, catalog)
    harness.run(report("2024-01-01"))
    harness.land(report("2024-01-01", entry(count=10)))
    backdate_file(harness.inbox / "1.parquet")
    assert [collect_sorted(harness.run().result(), "c") for _ in range(2)] == [
        [(11,)]
    ] * 2


def test_backdated_export_file_is_processed_once(feed_of):
    harness = feed_of(ExportIngest)
    (harness.inbox / "new.jsonl").write_text("{}")
    harness.run()
    (harness.inbox / "old.jsonl").write_text('{"x": 1, "x": 2}')
    backdate_file(harness.inbox / "old.jsonl")
    harness.run()
    ledger_rows = collect_sorted(harness.run().result(), "file_name", "ok_lines")
    assert ledger_rows == [("new.jsonl", 1), ("old.jsonl", 1)]


def test_older_report_does_not_overwrite_current_server_version(feed_of):
    harness = feed_of(ServerVersions)
    harness.run(report("2024-01-05", mv="6.0"))
    job = harness.run(report("2024-01-02", mv="7.0"), report("2024-01-02", mv="5.0"))
    assert collect_sorted(job.result(), "current_sv", "previous_sv", "n_versions") == [
        ("6.0", "7.0", 3)
    ]


def test_late_report_updates_first_seen_group_for_version(spark, feed_of, catalog):
    harness = feed_of(
        NewVersions, catalog, make_history_df(spark, stored("2023-12-01", dv="old"))
    )
    harness.run(report("2024-01-05", entry(dv="new"), entry(dv="old"), gid="a"))
    job = harness.run(
        *(report("2024-01-02", entry(dv="new"), gid=gid) for gid in (None, "c", "b"))
    )
    assert collect_sorted(job.result(), "dv", "first_gid", "n_entries") == [
        ("new", "b", 4)
    ]


def test_alert_is_raised_immediately_and_can_be_retracted(spark, feed_of, catalog):
    history_df = make_history_df(
        spark, *(stored(str(jan(day)), c=5) for day in range(1, 8))
    )
    harness = feed_of(ConnectionAlerts, catalog, history_df)
    assert (
        collect_sorted(
            harness.run(report("2024-01-08", entry(count=10))).result(), "dt"
        )
        == []
    )
    with dying_before_commit_to("alerts"):
        harness.run(report("2024-01-08"))
    assert collect_sorted(harness.run().result(), "dt", "ratio") == [(jan(8), 2.2)]
    assert (
        collect_sorted(
            harness.run(report("2024-01-08", entry(count=-1))).result(), "dt"
        )
        == []
    )


def test_late_report_writes_one_total_and_preserves_other_alerts(
    spark, feed_of, catalog, tmp_path
):
    groups = [str(n) for n in range(20)]
    baseline_rows = (
        stored(str(jan(day)), gid=gid, c=5) for day in range(1, 8) for gid in groups
    )
    harness = feed_of(ConnectionAlerts, catalog, make_history_df(spark, *baseline_rows))
    reports_at_threshold = [
        report("2024-01-08", entry(count=10), gid=gid) for gid in groups
    ]
    harness.run(*reports_at_threshold, report("2024-01-08", gid="3"))
    initial_row_count = count_parquet_rows(tmp_path / "job/totals")
    job = harness.run(report("2024-01-08", entry(count=2), gid="7"))
    assert collect_sorted(job.result(), "gid", "connections") == [("3", 11), ("7", 12)]
    assert count_parquet_rows(tmp_path / "job/totals") == initial_row_count + 1


def test_error_rates_recover_from_failure_and_include_late_reports(feed_of, catalog):
    harness = feed_of(ParseErrorRate, catalog)
    valid_entry, invalid_entry = (
        entry("mongo-java-driver", p=platform) for platform in ("Java/Acme/17", "Java")
    )
    harness.run(
        report("2024-01-01", valid_entry),
        report("2024-01-25", valid_entry, invalid_entry),
    )
    with dying_before_commit_to("windows"):
        harness.run(report("2024-01-01", invalid_entry))
    assert (
        collect_sorted(harness.run().result(), "n_entries", "error_rate")
        == [(2, 0.5)] * 8
    )


def test_each_export_file_is_ingested_once(feed_of):
    harness = feed_of(ExportIngest)
    valid_line = json.dumps(
        {"rt": "2024-01-01T00:00:00Z", "entries": [{"count": 3}, {"count": 4}]}
    )
    (harness.inbox / "a.jsonl").write_text(f"{valid_line}\n\n{valid_line}\n")
    with dying_before_commit_to("ledger"):
        harness.run()
    harness.run()
    (harness.inbox / "b +%c.jsonl").write_text('{"mv": 7}\n')
    job = harness.run()
    assert collect_sorted(
        job.result(), "file_name", "n_lines", "ok_lines", "connections"
    ) == [
        ("a.jsonl", 3, 2, 14),
        ("b +%c.jsonl", 1, 0, 0),
    ]
    assert job.tables.reports.read().count() == 2
    assert collect_sorted(job.tables.quarantine.read(), "status") == [
        ("bad_type",),
        ("not_json",),
    ]


def test_python_fallback_parses_each_rejected_line_once_for_all_tables(
    spark, feed_of, monkeypatch
):
    parse_calls = spark.sparkContext.accumulator(0)
    original_parse = json_fallback.parse_object
    monkeypatch.setattr(
        json_fallback,
        "parse_object",
        lambda text: parse_calls.add(1) or original_parse(text),
    )
    harness = feed_of(ExportIngest)
    # Synthetic test lines. Two contain duplicate keys, which Spark's parser rejects.
    lines = [
        '{"x": 1, "x": 2, "entries": [{"count": 3}]}',
        '{"mv": "7", "mv": 7}',
        "{}",
    ]
    (harness.inbox / "a.jsonl").write_text("\n".join(lines))
    job = harness.run()
    assert collect_sorted(
        job.result(), "ok_lines", "bad_type_lines", "connections"
    ) == [(2, 1, 3)]
    assert (
        job.tables.reports.read().count(),
        job.tables.quarantine.read().count(),
    ) == (2, 1)
    assert parse_calls.value == 2


def test_ledger_aggregates_export_parts_with_empty_blank_and_duplicate_content(feed_of):
    harness = feed_of(ExportIngest, "nullif(left(_metadata.file_name, 1), 'n')")
    (harness.inbox / "empty").write_text("")
    assert harness.run().result().isEmpty()

    # Synthetic test lines, three of which are intentionally malformed.
    valid_line = '{"rt": "2024-01-02T00:00:00Z", "entries": [{"count": 3}, null, {"count": null}]}'
    bad_type_line = (
        '{"rt": "2024-01-01T00:00:00Z", "mv": 7, "entries": [{"count": 50}]}'
    )
    (harness.inbox / "a1").write_text(
        "\n".join([valid_line, "", valid_line, bad_type_line, "{}"])
    )
    (harness.inbox / "nameless").write_text(
        '{"rt": "soon", "entries": [{"count": 50}]}'
    )
    harness.run()
    (harness.inbox / "a2").write_text(valid_line.replace("01-02", "01-03"))
    (harness.inbox / "nameless too").write_text("\n")
    ledger_df = harness.run().result()
    assert collect_sorted(ledger_df, *ledger_df.columns) == [
        (None, 2, 0, 1, 1, 0, 0, None, None),
        ("a", 6, 4, 1, 0, 1, 9, datetime(2024, 1, 2), datetime(2024, 1, 3)),
    ]


def test_batch_retains_raw_text_only_for_quarantine_candidates(feed_of, monkeypatch):
    retained_texts = set()
    original_store = IngestTables.store

    def capture_and_store(tables, decoded_df, batch):
        retained_texts.update(
            text for (text,) in collect_sorted(decoded_df, "json_text")
        )
        original_store(tables, decoded_df, batch)

    monkeypatch.setattr(IngestTables, "store", capture_and_store)
    harness = feed_of(ExportIngest)
    # Synthetic test lines; the invalid ones are intentionally malformed.
    prefix = '{"rt": "2024-01-01T00:00:00Z"'
    valid_lines = [prefix + "}", prefix + ', "mv": 7, "mv": "7"}']
    invalid_lines = [
        "",
        prefix,
        prefix + ', "mv": 7}',
        prefix + ', "mv": "7", "mv": 7}',
        '{"rt": "soon"}',
    ]
    (harness.inbox / "a.jsonl").write_text("\n".join([*valid_lines, *invalid_lines]))
    job = harness.run()
    quarantined = collect_sorted(job.tables.quarantine.read(), "json_text")
    assert sorted(text for (text,) in quarantined) == sorted(invalid_lines)
    assert collect_sorted(job.tables.reports.read(), "dt", "mv") == [
        (jan(1), None),
        (jan(1), "7"),
    ]
    assert retained_texts == {None, *invalid_lines}
