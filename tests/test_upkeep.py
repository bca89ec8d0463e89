"""Tests for the raw report archive, audit log and document feed."""

import json

import pytest

from rollcall.day_range import DayRange
from rollcall.definitions import expand_definitions
from rollcall.plans import archive, audit, loads, queries
from rollcall.plans.feed import DocumentFeed
from rollcall.sources.table import BatchId
from tests.builders import entry, make_history_df, jan, report, make_reports_df, stored
from tests.comparison import assert_same_rows, records, run_sql, collect_sorted
from tests.failures import dying_before_commit_to


@pytest.fixture
def table(spark, tmp_path):
    return loads.daily_table(spark, str(tmp_path / "daily"))


def test_archive_expires_only_old_loaded_partitions_without_rewriting_others(
    spark, tmp_path
):
    archive_table = archive.report_archive(spark, str(tmp_path / "lake"))
    timestamps = None, "2024-01-01", "2024-01-02T23:59:59.999999", "2024-01-03"
    for _ in range(2):
        archive.archive_reports(
            make_reports_df(spark, *map(report, timestamps)),
            archive_table,
            BatchId("monday"),
        )
    retained_files = {
        file for file in archive_table.read().inputFiles() if "2024-01-02" not in file
    }

    loaded_df = make_history_df(spark, stored("2024-01-02"), stored("2024-01-03"))
    expired = [
        archive.expire_loaded_days(archive_table, loaded_df, cut_off=jan(3))
        for _ in range(2)
    ]
    assert expired == [["2024-01-02"], []]
    assert collect_sorted(spark.read.parquet(archive_table.path), "dt") == [
        (None,),
        (jan(1),),
        (jan(3),),
    ]
    assert set(archive_table.read().inputFiles()) == retained_files


@pytest.mark.parametrize("stopped_at", ["daily", "log"])
def test_audited_load_is_written_and_logged_exactly_once(
    spark, catalog, table, tmp_path, stopped_at
):
    malformed_entries = (
        entry("mongo-java-driver", p=platform, osv=osv)
        for platform in ("", "J")
        for osv in "12"
    )
    reports_df = make_reports_df(
        spark, report("2024-01-01", *malformed_entries, entry(p=None, count=7))
    )
    audit_log = audit.audit_log(spark, str(tmp_path / "log"))
    load_args = reports_df, catalog, table, DayRange(jan(1), jan(2)), audit_log, 1
    with dying_before_commit_to(stopped_at):
        audit.append_audited(*load_args)
    for _ in range(2):
        audit.append_audited(*load_args)
    assert table.read().count() == 5
    assert collect_sorted(
        audit_log.read(), "kind", "d", "p", "n_rows", "connections"
    ) == [
        ("error", "mongo-java-driver", "", 2, 2),
        ("error", "mongo-java-driver", "J", 2, 2),
        ("no_platform", "nodejs", None, 1, 7),
        ("no_rule", None, None, 0, 0),
        ("parsed", None, None, 0, 0),
        ("written", None, None, 5, 11),
    ]


def test_next_run_delivers_days_loaded_by_failed_run(spark, catalog, table, tmp_path):
    loads.import_history(make_history_df(spark, stored("2024-01-01")), catalog, table)
    reports_df = make_reports_df(
        spark, *(report(str(jan(day))) for day in (1, 2, 3, 4))
    )
    feed = DocumentFeed(spark, str(tmp_path / "feed"))
    with dying_before_commit_to("feed"):
        feed.load_and_deliver(reports_df, catalog, table, jan(3))
    for run_day in (4, 4, 5, 6):
        feed.load_and_deliver(reports_df, catalog, table, jan(run_day))
    assert collect_sorted(feed.read(), "delivered_on", "day") == [
        (jan(4), 2),
        (jan(4), 3),
        (jan(5), 4),
    ]


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data"])
def test_nightly_feed_delivers_each_appended_row_exactly_once(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected_sql = """
        SELECT greatest(dt + 1, DATE '2024-01-27') AS delivered_on, * EXCLUDE (dt, parse_status)
        FROM {{incremental_load}} ANTI JOIN stored_rollup USING (_id)"""
    delivered_rows = records(queries.nightly_document_feed(spark, data_dir))
    assert delivered_rows
    for row in delivered_rows:
        assert json.loads(row.pop("document"))["_id"] == row["_id"]
    assert_same_rows(
        delivered_rows, run_sql(data_dir, expand_definitions(expected_sql))
    )
