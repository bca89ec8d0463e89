"""Tests for incremental loads, backfills, failure recovery and repair of the daily table."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from rollcall import schemas
from rollcall.catalog import DEFAULT_FAMILIES, DriverCatalog
from rollcall.day_range import DayRange
from rollcall.plans import (
    late_reports,
    loads,
    repair,
    requests,
    slices,
    summaries,
    wrappers,
)
from rollcall.session import literal_frame
from rollcall.sources.dataset import Dataset
from rollcall.sources.folder import literal_path
from rollcall.sources.table import BatchId
from tests.builders import (
    at,
    entry,
    make_history_df,
    jan,
    report,
    make_reports_df,
    stored,
)
from tests.comparison import assert_same_rows, records, collect_sorted
from tests.failures import dying_before_commit_to


@pytest.fixture
def table(spark, tmp_path):
    return loads.daily_table(spark, str(tmp_path / "daily"))


@pytest.fixture
def on_days(spark):
    return lambda *days: make_reports_df(
        spark, *(report(f"{jan(day)}T12:00") for day in days)
    )


def counts(table):
    return [(dt.day, c) for dt, c in collect_sorted(table.read(), "dt", "c")]


@pytest.mark.parametrize("mark", ["2024-01-10T00:00", "2024-01-10T23:59:59.999999"])
def test_loads_only_complete_days_after_high_watermark(
    spark, catalog, table, on_days, mark
):
    loads.import_history(make_history_df(spark, stored(mark, c=7)), catalog, table)
    reports_df = on_days(9, 10, 11, 14, 15)
    first_load, second_load = (
        loads.load_new_days(reports_df, catalog, table, jan(15)) for _ in range(2)
    )
    assert (first_load.days, second_load.days) == (["2024-01-11", "2024-01-14"], [])
    assert counts(table) == [(10, 7), (11, 1), (14, 1)]


def test_import_history_is_idempotent(spark, catalog, table):
    history_df = make_history_df(spark, stored("2024-01-01"))
    assert [loads.import_history(history_df, catalog, table) for _ in range(2)] == [
        ["2024-01-01"],
        [],
    ]


@pytest.mark.parametrize("name", ["daily", "daily[eu]"])
def test_plain_parquet_readers_match_table_read(
    spark, catalog, on_days, tmp_path, name
):
    table = loads.daily_table(spark, str(tmp_path / name))
    loads.load_new_days(on_days(1, 2, 3), catalog, table)
    loads.replace_window(on_days(1, 1), catalog, table, DayRange(jan(1), jan(2)))
    loads.replace_window(on_days(3, 3, 3), catalog, table, DayRange(jan(2), jan(4)))
    assert counts(table) == [(1, 2), (3, 3)]
    parquet_df = spark.read.parquet(literal_path(str(tmp_path / name)))
    assert_same_rows(records(parquet_df), records(table.read()))
    assert sorted(pq.read_table(tmp_path / name)["c"].to_pylist()) == [2, 3]


def test_load_returns_write_metrics_and_warns_on_parse_failures(
    spark, catalog, table, caplog
):
    entries = (
        entry(count=5),
        entry("mongo-java-driver", p="Java"),
        entry("mgo"),
        entry(p=None),
    )
    reports_df = make_reports_df(
        spark, report("2024-01-01", *entries), report("2024-01-02")
    )
    summary = loads.load_new_days(reports_df, catalog, table)
    assert (summary.rows, summary.connections) == (5, 9)
    assert summary.by_status == {
        "parsed": 2,
        "error": 1,
        "no_rule": 1,
        "no_platform": 1,
    }
    assert [record.levelname for record in caplog.records][-1] == "WARNING"


def test_late_report_is_skipped_until_its_partition_is_replaced(
    catalog, table, on_days
):
    loads.load_new_days(on_days(9, 10), catalog, table)
    loads.load_new_days(on_days(9, 9, 10), catalog, table)
    assert counts(table) == [(9, 1), (10, 1)]
    loads.replace_window(on_days(9, 9, 10), catalog, table, DayRange(jan(9), jan(10)))
    assert counts(table) == [(9, 2), (10, 1)]


def test_appending_twice_duplicates_rows_with_unique_ids(catalog, table, on_days):
    for _ in range(2):
        loads.append_window(on_days(2), catalog, table, DayRange(jan(2), jan(7)))
    assert counts(table) == [(2, 1), (2, 1)]
    assert len(set(collect_sorted(table.read(), "_id"))) == 2


def test_replace_window_preserves_ids_and_clears_days_without_reports(
    catalog, table, on_days
):
    loads.replace_window(on_days(2, 3, 7), catalog, table, DayRange(jan(1), jan(9)))
    rows_before = collect_sorted(table.read(), "dt", "_id")
    loads.replace_window(on_days(2), catalog, table, DayRange(jan(2), jan(7)))
    assert collect_sorted(table.read(), "dt", "_id") == [rows_before[0], rows_before[2]]


@pytest.mark.parametrize("load", [loads.append_window, loads.replace_window])
@pytest.mark.parametrize("end", [7, 2])
def test_empty_or_inverted_range_writes_nothing(
    catalog, table, on_days, tmp_path, load, end
):
    assert load(on_days(3, 7), catalog, table, DayRange(jan(7), jan(end))).days == []
    assert list(tmp_path.iterdir()) == []


def test_reparse_rewrites_only_partitions_affected_by_new_rule(spark, catalog, table):
    rows = stored("2024-01-01", p="Node.js v18"), stored(
        "2024-01-02", d="mgo", p="go1.14"
    )
    loads.import_history(make_history_df(spark, *rows), catalog, table)
    assert loads.reparse(table, catalog) == []
    updated_catalog = DriverCatalog.of(spark, DEFAULT_FAMILIES | {"mgo": "go"})
    assert loads.reparse(table, updated_catalog) == ["2024-01-02"]
    assert collect_sorted(table.read(), "_id", "lver") == [
        (rows[0]["_id"], "18"),
        (rows[1]["_id"], "1.14"),
    ]


def test_future_high_watermark_leaves_no_days_to_load(spark):
    plan_df = loads.describe_next_load(
        make_history_df(spark, stored("2024-01-20")), jan(15)
    )
    assert collect_sorted(plan_df, "window_start", "n_days", "n_slices") == [
        (jan(21), 0, 0)
    ]


def test_sliced_load_retries_only_unfinished_slices(
    spark, catalog, table, on_days, tmp_path
):
    journal = slices.slice_journal(spark, str(tmp_path / "journal"))
    load_args = on_days(2, 3, 4), catalog, table, DayRange(jan(2), jan(7)), journal

    def fail_on_second_slice(slice_range):
        if slice_range.start == jan(3):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        slices.load_in_slices(*load_args, after_write=fail_on_second_slice)
    assert counts(table) == [(3, 1), (4, 1)]

    slices.load_in_slices(*load_args)
    assert counts(table) == [(2, 1), (3, 1), (4, 1)]
    completed_slices = collect_sorted(journal.read(), "slice_start", "attempt")
    assert completed_slices == [(jan(2), 2), (jan(3), 2), (jan(5), 1)]


@pytest.mark.parametrize("per_pass", [1, 5])
def test_request_results_are_independent_of_batch_size(
    spark, catalog, table, on_days, tmp_path, per_pass
):
    request_rows = [
        (1, at("2024-01-05"), None, None, None),
        (2, at("2024-01-05"), False, "20240103", "tomorrow"),
        (3, at("2024-01-05"), False, "20240103", "20240108"),
        (4, at("2024-01-06"), True, "20240101", "20240109"),
        (5, at("2024-01-20"), None, None, None),
    ]
    queue_df = literal_frame(spark, request_rows, schemas.LOAD_REQUESTS_SCHEMA)
    outcomes = requests.outcome_log(spark, str(tmp_path / "outcomes"))
    requests.run_queue(
        queue_df, on_days(2, 3, 6, 9), catalog, table, outcomes, per_pass
    )
    assert collect_sorted(outcomes.read(), *requests.RequestOutcome._fields) == [
        (1, "loaded", jan(2), jan(5), 2, 2),
        (2, "rejected", None, None, 0, 0),
        (3, "loaded", jan(3), jan(8), 2, 2),
        (4, "empty", jan(7), jan(6), 0, 0),
        (5, "loaded", jan(7), jan(20), 1, 1),
    ]
    assert counts(table) == [(2, 1), (3, 1), (3, 1), (6, 1), (9, 1)]
    assert len(set(collect_sorted(table.read(), "_id"))) == 5


@pytest.mark.parametrize("stopped_at", ["outcomes", "daily"])
def test_interrupted_queue_is_processed_exactly_once(
    spark, catalog, table, on_days, tmp_path, stopped_at
):
    request_row = (1, at("2024-01-09"), False, "20240101", "20240105")
    queue_df = literal_frame(spark, [request_row], schemas.LOAD_REQUESTS_SCHEMA)
    outcomes = requests.outcome_log(spark, str(tmp_path / "outcomes"))
    with dying_before_commit_to(stopped_at):
        requests.run_queue(queue_df, on_days(2), catalog, table, outcomes)
    for _ in range(2):
        requests.run_queue(queue_df, on_days(2), catalog, table, outcomes)
    assert counts(table) == [(2, 1)]
    assert collect_sorted(outcomes.read(), "status", "rows_loaded") == [("loaded", 1)]


def test_partition_skewed_by_repeated_requests_is_split_across_write_tasks(
    spark, catalog, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(requests, "_WRITTEN_ROWS_PER_TASK", 1000, raising=False)
    reports = [
        report(f"{jan(day)}T12:00", gid=f"g{n}") for day in (2, 3) for n in range(1000)
    ]
    end_dates = ["20240104", *["20240103"] * 18]
    request_rows = [
        (n, at("2024-01-09"), False, "20240102", end) for n, end in enumerate(end_dates)
    ]
    queue_df = literal_frame(spark, request_rows, schemas.LOAD_REQUESTS_SCHEMA)
    outcomes = requests.outcome_log(spark, str(tmp_path / "outcomes"))
    requests.run_queue(
        queue_df, make_reports_df(spark, *reports), catalog, table, outcomes
    )
    rows_per_task = Counter()
    for file in tmp_path.glob("daily/dt=*/part-*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_per_task.values()) < 1500
    assert Counter(counts(table)) == {(2, 1): 19_000, (3, 1): 1000}


def test_dataset_without_history_has_no_high_watermark(spark, tmp_path):
    plan_df = loads.describe_next_load(Dataset(spark, str(tmp_path)).history(), jan(15))
    assert collect_sorted(plan_df, *plan_df.columns) == [
        (None, None, jan(15), None, None)
    ]


def test_late_batch_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, catalog, on_days, tmp_path
):
    table = late_reports.merged_totals_table(spark, str(tmp_path))
    late_reports.load_on_time(on_days(2, 3), catalog, table)
    late_df = make_reports_df(spark, report("2024-01-03T23:59", landed_at="2024-01-04"))
    assert late_reports.merge_late(late_df, catalog, table, BatchId("late")) == [
        "2024-01-03"
    ]
    assert late_reports.merge_late(late_df, catalog, table, BatchId("late")) == []
    merged_rows = collect_sorted(table.read(), "c", "late_c", "change_kind")
    assert merged_rows == [(1, 0, "unchanged"), (2, 1, "updated")]


def test_day_split_across_batches_counts_as_one_active_day(spark, tmp_path):
    table = summaries.monthly_table(spark, str(tmp_path))
    for batch_number, days in enumerate(
        [("2023-12-31", "2024-01-31"), ("2024-01-31", "2024-01-01")]
    ):
        batch_df = make_history_df(spark, *map(stored, days))
        updated_months = summaries.merge_monthly_totals(
            batch_df, table, BatchId("daily", batch_number)
        )
    assert updated_months == ["2024-01-01"]
    assert collect_sorted(table.read(), "c", "active_days") == [(1, 1), (3, 2)]


def test_repair_keeps_latest_run_per_day_after_failure(spark, tmp_path):
    def make_row(epoch_seconds, run_id, counter, day):
        return stored(
            str(jan(day)),
            _id=f"{epoch_seconds:08x}{run_id:010x}{counter:06x}",
            c=counter,
        )

    table, removed_table = (
        repair.run_history_table(spark, str(tmp_path / name)) for name in "ab"
    )
    rows = make_row(1, 9, 1, day=1), make_row(1, 9, 2, day=2), make_row(2, 3, 3, day=2)
    table.append(repair.with_run_id(make_history_df(spark, *rows)))
    with dying_before_commit_to("a"):
        repair.keep_latest_runs(table, removed_table)
    assert repair.keep_latest_runs(table, removed_table) == ["2024-01-02"]
    assert repair.keep_latest_runs(table, removed_table) == []
    assert (counts(table), counts(removed_table)) == ([(1, 1), (2, 3)], [(2, 2)])


def test_wrappers_are_loaded_exactly_once_after_failure(
    spark, catalog, table, tmp_path
):
    driver_names = [
        "PyMongo|Motor|odm",
        "PyMongo|Motors",
        "PyMongo|Motor",
        "PyMongo/odm",
        "pymongo|odm",
    ]
    reports_df = make_reports_df(spark, report("2024-01-02", *map(entry, driver_names)))
    stored_catalog = wrappers.catalog_table(spark, str(tmp_path / "catalog"))
    wrappers.store_catalog(catalog, stored_catalog)
    load_args = reports_df, stored_catalog, table, DayRange(jan(1), jan(3))
    with dying_before_commit_to("catalog"):
        wrappers.load_wrappers(*load_args)
    for _ in range(2):
        wrappers.load_wrappers(*load_args)
    assert collect_sorted(table.read(), "d") == [
        ("PyMongo|Motors",),
        ("PyMongo|Motor|odm",),
    ]
    assert collect_sorted(
        stored_catalog.read().dropna(), "d", "base_name", "family"
    ) == [
        ("PyMongo|Motors", "PyMongo", "python"),
        ("PyMongo|Motor|odm", "PyMongo|Motor", "python"),
    ]
