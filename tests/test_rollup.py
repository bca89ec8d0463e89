"""Edge case and property-based tests for the daily rollup."""

import re
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange, parse_day
from rollcall.operators.rollup import roll_up
from rollcall.sources.dataset import FULL_DAYS, Dataset, read_reports
from tests.builders import entry, jan, report, make_reports_df
from tests.comparison import assert_same_rows, records, collect_sorted

DATE_RANGE = DayRange(date(2023, 12, 31), jan(3))


@pytest.fixture
def rolled(spark, catalog):
    return lambda *reports: roll_up(
        make_reports_df(spark, *reports), catalog, DATE_RANGE
    )


def test_date_range_includes_start_and_excludes_end(rolled):
    timestamps = ["2023-12-30T23:59:59.999999", "2023-12-31", "2024-01-03", None]
    assert collect_sorted(rolled(*map(report, timestamps)), "ts") == [
        (datetime(2023, 12, 31),)
    ]


def test_counts_only_entries_for_catalog_drivers(rolled):
    rollup_df = rolled(
        report(
            "2024-01-01",
            entry(count=2),
            entry("NodeJS"),
            entry("nodejs "),
            entry(None),
            None,
        ),
        report("2024-01-01", entries=None),
        report("2024-01-01", entries=[]),
    )
    assert collect_sorted(rollup_df, "d", "c", "lver") == [("nodejs", 2, "20.1.0")]


def test_sums_counts_and_keeps_latest_timestamp(rolled):
    rollup_df = rolled(
        report("2024-01-01T18:00", entry(count=3), entry(count=None)),
        report("2024-01-01T09:00", entry(count=-4)),
        report("2024-01-02T09:00", entry(count=None)),
    )
    assert collect_sorted(rollup_df, "ts", "c") == [
        (datetime(2024, 1, 1, 18), -1),
        (datetime(2024, 1, 2, 9), 0),
    ]


def test_splits_days_at_utc_midnight(rolled):
    rollup_df = rolled(report("2023-12-31T23:59:59.999999"), report("2024-01-01"))
    assert collect_sorted(rollup_df, "year", "month", "day") == [
        (2023, 12, 31),
        (2024, 1, 1),
    ]


def test_os_version_is_in_grouping_key_and_id_but_not_output(rolled):
    similar_keys = [("a", None), (None, "a"), ("-", "a"), ("", "a")]
    rollup_df = rolled(
        report("2024-01-01", *(entry(osv=osv, p=p) for osv, p in similar_keys))
    )
    assert "osv" not in rollup_df.columns
    ids = {row_id for (row_id,) in collect_sorted(rollup_df, "_id")}
    assert len(ids) == 4
    assert all(re.fullmatch("[0-9a-f]{24}", row_id) for row_id in ids)


def test_empty_catalog_returns_no_rows(spark):
    reports_df = make_reports_df(spark, report("2024-01-01"))
    assert records(roll_up(reports_df, DriverCatalog.of(spark, {}), DATE_RANGE)) == []


def test_missing_and_extra_fields_are_tolerated(spark, catalog, tmp_path):
    spark.sql("""
        SELECT TIMESTAMP '2024-01-01 00:00:00Z' AS rt, 1 AS surplus,
               array(struct(5L AS count, struct(struct('mgo' AS name, 2 AS bits) AS driver) AS raw))
                   AS entries
    """).write.parquet(str(tmp_path / "raw"))
    rollup_df = roll_up(read_reports(spark, str(tmp_path / "raw")), catalog, DATE_RANGE)
    assert collect_sorted(rollup_df, "d", "gid", "os", "c") == [("mgo", None, None, 5)]


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(days=st.integers(1, 40), partitions=st.integers(2, 9))
def test_rollup_is_independent_of_date_splits_and_partitioning(
    spark, catalog, awkward_data, days, partitions
):
    reports_df = Dataset(spark, awkward_data).reports()
    split_date = FULL_DAYS.start + timedelta(days)
    repartitioned_df = reports_df.repartition(partitions)
    before_split_df = roll_up(
        repartitioned_df, catalog, DayRange(FULL_DAYS.start, split_date)
    )
    after_split_df = roll_up(
        repartitioned_df, catalog, DayRange(split_date, FULL_DAYS.end)
    )
    assert_same_rows(
        records(before_split_df.union(after_split_df)),
        records(roll_up(reports_df, catalog, FULL_DAYS)),
    )


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "2024011",
        "2024-01-08",
        " 20240108",
        "20240108\n",
        "20230229",
        "２0240108",
    ],
)
def test_parse_day_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


@settings(database=None)
@given(n_days=st.integers(-3, 40), slice_days=st.integers(1, 9))
def test_slices_cover_range_contiguously_in_reverse_order(n_days, slice_days):
    date_range = DayRange(jan(1), jan(1) + timedelta(n_days))
    slices = date_range.slices(slice_days)
    assert date_range.is_empty == (not slices)
    if slices:
        assert [date_range.end, *(s.start for s in slices)] == [
            *(s.end for s in slices),
            date_range.start,
        ]
        assert all((s.end - s.start).days == slice_days for s in slices[:-1])
