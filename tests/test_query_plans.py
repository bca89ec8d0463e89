"""Tests that physical query plans have the structure needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from rollcall.analytics import servers, traffic
from rollcall.day_range import DayRange
from rollcall.functions.dates import utc_day
from rollcall.operators.enrichment import enrich
from rollcall.operators.rollup import roll_up
from rollcall.operators.timeline import driver_calendar
from rollcall.plans.loads import keyed_daily_table, load_exports
from rollcall.quality import coverage, duplicates, feed
from rollcall.sources.dataset import FULL_DAYS, TODAY, Dataset, read_reports
from rollcall.sources.exports import decoded_lines, quarantine_table
from rollcall.sources.table import BatchId, Table
from rollcall.streaming.ingest import ExportIngest
from tests.builders import report, make_reports_df
from tests.comparison import assert_same_rows, records


@pytest.fixture
def data(spark, small_data):
    return Dataset(spark, small_data)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the query plan of the latest batch written to each table, keyed by table name."""
    plans, original_replace = {}, Table.replace

    def explain_and_replace(table, df, *args, **kwargs):
        plans[table.path.rpartition("/")[2]] = plan_of(df)
        return original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", explain_and_replace)
    return plans


def count_plan_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) \w*{operator_name}", plan, re.MULTILINE))


def test_nightly_rollup_shuffles_once_with_predicate_pushdown_and_column_pruning(
    data, catalog, plan_of
):
    plan = plan_of(roll_up(data.reports(), catalog, DayRange.before(TODAY, 1)))
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Join"),
        count_plan_operators(plan, "Python"),
    ) == (1, 0, 0)
    assert "partial_sum" in plan
    assert re.search(r"PushedFilters: .*LessThan\(rt.*GreaterThanOrEqual\(rt", plan)
    assert not re.search("ReadSchema: .*(application|type:|landed_at|report_id)", plan)


def test_rollup_prunes_date_partitions(spark, catalog, plan_of, tmp_path):
    reports_df = make_reports_df(spark, report("2024-01-01")).withColumn(
        "dt", utc_day("rt")
    )
    reports_df.write.partitionBy("dt").parquet(str(tmp_path / "raw"))
    plan = plan_of(
        roll_up(read_reports(spark, str(tmp_path / "raw")), catalog, FULL_DAYS)
    )
    assert re.search(r"PartitionFilters: .*< 2024-01-29.*>= 2023-12-19", plan)


def test_load_funnel_scans_once_with_nested_schema_pruning(data, catalog, plan_of):
    plan = plan_of(feed.compute_load_funnel(data.reports(), catalog))
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 1)
    assert (
        "entries:array<struct<count:bigint,raw:struct<driver:struct<name:string>>>>"
        in plan
    )


def test_reconcile_shuffles_once_without_join(data, catalog, plan_of):
    plan = plan_of(
        coverage.reconcile(data.history(), data.reports(), catalog, FULL_DAYS)
    )
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Join"),
    ) == (1, 0)


def test_filter_on_parsed_column_does_not_duplicate_catalog_lookup(
    data, catalog, plan_of
):
    plan = plan_of(enrich(data.history(), catalog).filter(F.col("lver") > "3"))
    assert (plan.count("nodejs-core"), count_plan_operators(plan, "Exchange")) == (1, 0)


def test_lines_are_parsed_once_regardless_of_filters(data, plan_of):
    with decoded_lines(data.report_lines()) as decoded_df:
        plan = plan_of(decoded_df.filter("status = 'ok' AND gid > '5'"))
    assert (
        count_plan_operators(plan, "InMemoryTableScan"),
        count_plan_operators(plan, "Python"),
    ) == (1, 0)
    assert "Generate" not in plan.partition("InMemoryTableScan")[0]
    parsing_steps = re.findall(r"^Arguments: inline.*", plan, re.MULTILINE)
    assert {step.count("parseJson") for step in parsing_steps} == {1}


def test_rejected_lines_are_counted_in_parsing_stage(spark):
    sc, job_tag = spark.sparkContext, "parsing lines"
    lines_df = spark.range(100).selectExpr(
        "id line_id", "'f' file_name", "string(id) json_text"
    )
    sc.addJobTag(job_tag)
    with decoded_lines(lines_df):
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    assert [
        len(sc.statusTracker().getJobInfo(job_id).stageIds) for job_id in job_ids
    ] == [1]


def test_load_exports_aggregates_each_batch_once(
    spark, data, catalog, written_plans, tmp_path
):
    daily_table = keyed_daily_table(spark, str(tmp_path / "daily"))
    quarantine = quarantine_table(spark, str(tmp_path / "aside"))
    for batch_name in ("into an empty table", "into stored days"):
        load_exports(
            data.report_lines(), catalog, daily_table, quarantine, BatchId(batch_name)
        )
        plan = written_plans.pop("daily")
        assert (
            count_plan_operators(plan, "HashAggregate"),
            count_plan_operators(plan, "InMemoryTableScan"),
        ) == (2, 1)


def test_ledger_aggregates_each_batch_once(spark, data, written_plans, tmp_path):
    job = ExportIngest(spark, str(tmp_path))
    for batch_number in range(2):
        job.apply(data.report_lines(), BatchId("stream", batch_number))
        assert count_plan_operators(written_plans.pop("ledger"), "HashAggregate") == 2


def test_report_deduplication_scans_and_shuffles_once(data, plan_of):
    plan = plan_of(duplicates.distinct_reports(data.reports()))
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 1)


def test_skewed_deduplication_plan_returns_same_rows(spark, awkward_data):
    reports_df = Dataset(spark, awkward_data).reports()
    standard_df, skew_handled_df = (
        duplicates.distinct_reports(reports_df, threshold) for threshold in (10_000, 2)
    )
    assert_same_rows(records(skew_handled_df), records(standard_df))


def test_driver_calendar_scans_once(data, plan_of):
    assert count_plan_operators(plan_of(driver_calendar(data.history())), "Scan") == 1


def test_version_intervals_sort_once_per_window(data, plan_of):
    plan = plan_of(servers.build_version_intervals(data.reports()))
    assert count_plan_operators(plan, "Sort") == 2


def test_top_groups_applies_partial_limit_before_shuffle_by_driver(data, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(traffic.top_groups(data.history()))
    )
