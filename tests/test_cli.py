"""End-to-end tests for the CLI commands, from argument parsing to stored output."""

import json

import pytest

from rollcall.cli import main
from rollcall.plans.loads import daily_table
from rollcall.registry import TABLE_REPORTS
from rollcall.streaming.monitors import NewVersions
from tests.builders import entry, make_history_df, report, make_reports_df, stored
from tests.comparison import collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


def test_table_lifecycle_from_import_to_export(spark, run, tmp_path, capsys):
    make_history_df(spark, stored("2024-01-01", c=9)).write.parquet(
        str(tmp_path / "old")
    )
    reports_df = make_reports_df(
        spark, *(report(f"2024-01-0{day}") for day in (1, 2, 3))
    )
    reports_df.write.parquet(str(tmp_path / "raw"))
    table = daily_table(spark, str(tmp_path / "daily"))

    run("adopt --history ~/old --table ~/daily")
    run("load --reports ~/raw --table ~/daily --today 20240103")
    assert collect_sorted(table.read(), "day", "c") == [(1, 9), (2, 1)]

    backfill_command = (
        "backfill --reports ~/raw --table ~/daily --start 20240101 --end 20240102"
    )
    run(f"{backfill_command} --append")
    assert collect_sorted(table.read(), "day", "c") == [(1, 1), (1, 9), (2, 1)]
    run(f"{backfill_command} --journal ~/journal")
    assert collect_sorted(table.read(), "day", "c") == [(1, 1), (2, 1)]

    run("reparse --table ~/daily")
    assert "rewrote 0 days" in capsys.readouterr().out
    run("status --table ~/daily --today 20240110")
    assert "|2024-01-03  |2024-01-10|7 " in capsys.readouterr().out
    run("export --table ~/daily --output ~/documents")
    assert (
        collect_sorted(spark.read.json(str(tmp_path / "documents")), "lver")
        == [("20.1.0",)] * 2
    )


def test_backfill_from_json_lines(spark, run, tmp_path):
    payload = {"rt": "2024-01-01T10:00:00Z", "entries": [entry(count=4)]}
    (tmp_path / "raw.jsonl").write_text(json.dumps(payload))
    run(
        "backfill --reports ~/raw.jsonl --format json --table ~/t --start 20240101 --end 20240102"
    )
    assert collect_sorted(daily_table(spark, str(tmp_path / "t")).read(), "d", "c") == [
        ("nodejs", 4)
    ]


def test_backfill_fails_on_invalid_json_lines_unless_quarantined(spark, run, tmp_path):
    def write_export(*timestamps):
        lines = (
            json.dumps({"rt": rt, "entries": [entry(count=4)]}) for rt in timestamps
        )
        (tmp_path / "raw.txt").write_text("\n".join(lines))

    backfill_command = "backfill --reports ~/raw.txt --format json --table ~/t --start 20240101 --end 20240102"
    table = daily_table(spark, str(tmp_path / "t"))
    write_export("2024-01-01T10:00:00Z", "2024-01-01T11:00:00Z")
    run(backfill_command)
    write_export("2024-01-01T10:00:00Z", "01/01/2024 11:00")
    with pytest.raises(ValueError, match="bad_time"):
        run(backfill_command)
    assert collect_sorted(table.read(), "c") == [(8,)]

    run(f"{backfill_command} --quarantine ~/bad")
    assert collect_sorted(table.read(), "c") == [(4,)]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "bad")), "status") == [
        ("bad_time",)
    ]


def test_export_prunes_partitions_outside_date_range(spark, run, tmp_path):
    rows = (stored(f"2024-01-0{day}") for day in (1, 2, 3))
    make_history_df(spark, *rows).write.parquet(str(tmp_path / "old"))
    run("adopt --history ~/old --table ~/daily")
    # Corrupt the out-of-range partitions so the export fails if it reads them.
    for file in tmp_path.glob("daily/dt=2024-01-0[13]/*.parquet"):
        file.write_text("no longer Parquet")
    run("export --table ~/daily --output ~/documents --start 20240102 --end 20240103")
    assert collect_sorted(spark.read.json(str(tmp_path / "documents")), "day") == [(2,)]


def test_loads_from_archive_write_feed_and_audit_log(spark, run, tmp_path):
    reports_df = make_reports_df(spark, report("2024-01-01"), report("2024-01-02"))
    reports_df.write.parquet(str(tmp_path / "raw"))
    run("archive --reports ~/raw --archive ~/lake")
    run("load --reports ~/lake --table ~/daily --today 20240102 --feed ~/feed")
    assert collect_sorted(spark.read.json(str(tmp_path / "feed")), "day") == [(1,)]
    run("expire --archive ~/lake --table ~/daily --before 20240110")
    run(
        "backfill --reports ~/lake --table ~/daily --start 20240101 --end 20240103 --audit-log ~/a"
    )
    write_audit_df = spark.read.parquet(str(tmp_path / "a")).filter("kind = 'written'")
    assert collect_sorted(write_audit_df, "load_no", "n_rows") == [(1, 1)]


def test_stream_detects_versions_missing_from_daily_table(
    spark, catalog, run, tmp_path
):
    make_reports_df(spark, report("2024-01-01")).write.parquet(str(tmp_path / "inbox"))
    make_history_df(spark, stored("2023-12-01", dv="3.0")).write.parquet(
        str(tmp_path / "old")
    )
    run("adopt --history ~/old --table ~/daily")
    run("stream new-versions --inbox ~/inbox --folder ~/job --table ~/daily")
    job = NewVersions(spark, str(tmp_path / "job"), catalog, make_history_df(spark))
    assert collect_sorted(job.result(), "d", "dv") == [("nodejs", "4.1.0")]


def test_load_reads_ingest_stream_output(spark, run, tmp_path):
    load_command = "load --reports ~/ingest --format ingested --table ~/daily"
    with pytest.raises(SystemExit, match="no table"):
        run(load_command)
    (tmp_path / "inbox").mkdir()
    payloads = [
        {"rt": rt, "entries": [entry(count=4)]} for rt in ("2024-01-01T10:00:00Z", None)
    ]
    (tmp_path / "inbox" / "a.jsonl").write_text("\n".join(map(json.dumps, payloads)))
    run("stream ingest --inbox ~/inbox --folder ~/ingest")
    run(load_command)
    assert collect_sorted(
        daily_table(spark, str(tmp_path / "daily")).read(), "d", "c"
    ) == [("nodejs", 4)]


def test_every_report_runs_on_a_loaded_table(spark, run, tmp_path, capsys):
    reports = (report(f"2024-01-0{day}", entry(dv=f"4.{day}")) for day in (1, 3))
    make_reports_df(spark, *reports).write.parquet(str(tmp_path / "raw"))
    run("load --reports ~/raw --table ~/daily")
    outputs = {}
    for name in TABLE_REPORTS:
        run(f"report {name} --table ~/daily")
        outputs[name] = capsys.readouterr().out
    assert all(outputs.values())
    assert "20240102" in outputs["missing-days"]
    assert "20.1.0" in outputs["language-versions"]


def test_lists_and_runs_queries(spark, run, small_data, tmp_path, capsys):
    run("list")
    assert "rollup_gaps" in capsys.readouterr().out
    main(
        [
            "query",
            "rollup_gaps",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "gaps"),
        ],
        spark,
    )
    assert "gap_start" in spark.read.parquet(str(tmp_path / "gaps")).columns


@pytest.mark.parametrize(
    "dates", ["--start 20240101", "--start 2024-01-01 --end 20240102"]
)
def test_invalid_date_arguments_exit_before_writing(run, tmp_path, dates):
    with pytest.raises(SystemExit):
        run(f"backfill --reports ~/raw --table ~/daily {dates}")
    assert list(tmp_path.iterdir()) == []
