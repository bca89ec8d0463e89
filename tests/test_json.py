"""Tests for parsing raw JSON lines and for writing and reading daily documents."""

import json
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.functions.json_fallback import parse_object
from rollcall.operators.enrichment import enrich
from rollcall.plans.loads import keyed_daily_table, load_exports
from rollcall.quality.fields import profile_json_fields
from rollcall.sources import documents
from rollcall.sources.dataset import Dataset
from rollcall.sources.exports import (
    decoded_lines,
    quarantine_table,
    read_export_lines,
    with_entry_totals,
)
from rollcall.sources.table import BatchId
from tests.builders import at, jan, make_lines_df
from tests.comparison import assert_same_rows, records, collect_sorted

# Synthetic lines keyed by expected status. Most are intentionally malformed.
LINES_BY_STATUS = {
    "ok": [
        "{}",
        ' \t{"rt": null, "entries": [null, {}, {"raw": {"os": null}}]}\n',
        '{"RT": 1, "Gid": 2, "end": "x", "extra": {"gid": 3, "count": "many"}}',
        '{"rt": "2024-02-29T23:59:59.123456789+05:30"}',
        '{"entries": [{"count": -9223372036854775808}, {"count": 9223372036854775807}]}',
    ],
    "not_json": [
        None,
        "",
        "null",
        '"{}"',
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        '{},{"end":0}] x',
        '{"gid": "a",}',
        "{'gid': 'a'}",
        '{"x": NaN}',
        '{"gid": "a\tb"}',
    ],
    "bad_time": [
        '{"rt": 1704464295, "mv": 7}',
        '{"rt": "2023-02-29T00:00:00Z"}',
        '{"rt": "2024-01-01T24:00:00Z"}',
        '{"rt": "2024-01-01T10:00:00"}',
        '{"rt": "2024-01-01 10:00:00Z"}',
        '{"rt": "2024-01-01T10:00:00Z\\n"}',
        '{"rt": {}}',
    ],
    "bad_type": [
        '{"m\\u0076": 7.0}',
        '{"gid": ["a"]}',
        '{"entries": {}}',
        '{"entries": "[]"}',
        '{"entries": [{}, 1]}',
        '{"entries": [[]]}',
        '{"entries": [{"count": 1}, {"count": "1"}]}',
        '{"entries": [{"count": 1}, {"count": 1.5}]}',
        '{"entries": [{"count": 9223372036854775808}]}',
        '{"entries": [{"raw": {"os": "linux"}}]}',
        '{"entries": [{"raw": {"driver": {"name": true}}}]}',
    ],
}


def decode(spark, lines, *columns):
    with decoded_lines(make_lines_df(spark, *lines)) as decoded_df:
        return collect_sorted(with_entry_totals(decoded_df), *columns)


@pytest.mark.parametrize("status", LINES_BY_STATUS)
def test_line_status(spark, status):
    statuses = decode(spark, LINES_BY_STATUS[status], "json_text", "status")
    assert Counter(statuses) == Counter(
        (line, status) for line in LINES_BY_STATUS[status]
    )


# Extra fields that are valid JSON but are rejected by Spark's parser.
REJECTED_EXTRA_FIELDS = [
    r'"x": "\"{", "x": {"y": 1, "y": 2}',
    '"deep": ' + "[" * 1500 + "]" * 1500,
    f'"{"k" * 60_000}": null',
    f'"number": {"9" * 5000}',
]


def test_valid_extra_fields_do_not_affect_connection_counts(spark):
    lines = [
        f'{{"gid": "g", {extra}, "entries": [{{"count": 3}}]}}'
        for extra in REJECTED_EXTRA_FIELDS
    ]
    assert decode(spark, lines, "status", "gid", "connections") == [
        ("ok", "g", 3)
    ] * len(lines)


def test_duplicate_key_uses_last_value(spark):
    lines = [
        '{"gid": 1, "gid": "a"}',
        '{"gid": "a", "gid": [1]}',
        '{"gid": 1, "gid": "a"} {}',
    ]
    assert decode(spark, lines, "line_id", "status", "gid") == [
        (0, "ok", "a"),
        (1, "bad_type", None),
        (2, "not_json", None),
    ]


def test_field_profile_counts_lines_rejected_by_spark(spark):
    profile_df = profile_json_fields(
        make_lines_df(
            spark, *(f'{{"a": 1, {extra}}}' for extra in REJECTED_EXTRA_FIELDS)
        )
    )
    line_counts = dict(collect_sorted(profile_df, "path", "n_lines"))
    assert (line_counts["a"], line_counts["x.y"], line_counts["k" * 60_000]) == (
        4,
        1,
        1,
    )
    assert "deep" + "[]" * 1499 in line_counts


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-99, 99) | st.text('a"\\\n', max_size=2),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("ab", max_size=1), children),
)


@settings(max_examples=500, deadline=None)
@given(
    JSON_VALUES,
    st.integers(0, 40),
    st.integers(0, 2),
    st.sampled_from(["", *'{}[]:,"0 ']),
)
def test_fallback_parser_matches_stdlib_json(value, offset, n_removed, inserted):
    valid_json = json.dumps({"a": value})
    mutated_json = valid_json[:offset] + inserted + valid_json[offset + n_removed :]
    try:
        expected = json.loads(mutated_json)
    except json.JSONDecodeError:
        expected = None
    assert parse_object(mutated_json) == (
        expected if isinstance(expected, dict) else None
    )


def test_load_exports_is_idempotent_and_tolerates_type_mismatches(
    spark, catalog, tmp_path
):
    def make_line(entries, rt="2024-01-01T23:30:00-01:00"):
        return json.dumps({"rt": rt, "mv": 7, "entries": entries})

    raw = {"driver": {"name": "mgo", "version": 1.5}, "os": "linux"}
    int_entry = {"count": 2, "raw": raw}
    str_entry = {"count": "40", "raw": raw}
    (tmp_path / "in" / "day").mkdir(parents=True)
    lines = [
        make_line(int_entry),
        make_line([int_entry, str_entry, 5]),
        make_line([int_entry], rt="soon"),
        "cut off",
    ]
    (tmp_path / "in" / "day" / "a.jsonl").write_text("\n".join(lines))

    table = keyed_daily_table(spark, str(tmp_path / "daily"))
    quarantine = quarantine_table(spark, str(tmp_path / "aside"))
    for _ in range(2):
        lines_df = read_export_lines(spark, str(tmp_path / "in"))
        load_exports(lines_df, catalog, table, quarantine, BatchId("monday"))
    assert collect_sorted(table.read(), "ts", "d", "dv", "sv", "os", "c") == [
        (datetime(2024, 1, 2, 0, 30), "mgo", None, None, None, 4)
    ]
    assert collect_sorted(quarantine.read(), "file_name", "status") == [
        ("a.jsonl", "bad_time"),
        ("a.jsonl", "not_json"),
    ]


def test_batches_accumulate_on_null_keys_and_rewrite_only_affected_partitions(
    spark, catalog, tmp_path
):
    def make_line(day, count, driver="mgo", hour=10, **fields):
        entries = [{"count": count, "raw": {"driver": {"name": driver}}}, None]
        return json.dumps(
            {"rt": f"{jan(day)}T{hour}:00:00Z", "entries": entries} | fields
        )

    table = keyed_daily_table(spark, str(tmp_path / "daily"))
    quarantine = quarantine_table(spark, str(tmp_path / "aside"))

    def load_with_duplicates(batch_name, *lines):
        lines_df = make_lines_df(spark, *lines)
        return load_exports(
            lines_df.union(lines_df), catalog, table, quarantine, BatchId(batch_name)
        )

    # Synthetic input. The null, blank and missing-timestamp lines are intentional.
    assert load_with_duplicates("nothing yet") == []
    first_batch = (
        make_line(1, 1),
        make_line(2, 2, hour=12),
        make_line(2, None, gid="g"),
        None,
        "",
    )
    assert load_with_duplicates("first", *first_batch) == ["2024-01-01", "2024-01-02"]
    files_before = table.read([jan(1)]).inputFiles()
    second_batch = (
        make_line(1, 9, "unknown"),
        make_line(2, 3),
        make_line(2, None, gid="g"),
        make_line(3, -1),
        "{}",
    )
    assert load_with_duplicates("second", *second_batch) == ["2024-01-02", "2024-01-03"]
    assert load_with_duplicates("nothing more") == []

    assert collect_sorted(table.read(), "ts", "gid", "c") == [
        (datetime(2024, 1, 1, 10), None, 2),
        (datetime(2024, 1, 2, 10), "g", 0),
        (datetime(2024, 1, 2, 12), None, 10),
        (datetime(2024, 1, 3, 10), None, -2),
    ]
    assert table.read([jan(1)]).inputFiles() == files_before
    assert Counter(collect_sorted(quarantine.read(), "json_text")) == {
        (None,): 2,
        ("",): 2,
        ("{}",): 2,
    }


def test_load_does_not_cache_raw_text_of_valid_lines(
    spark, catalog, tmp_path, monkeypatch
):
    def get_cached_bytes():
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return sum(info.memSize() + info.diskSize() for info in rdd_infos)

    table = keyed_daily_table(spark, str(tmp_path / "daily"))
    quarantine = quarantine_table(spark, str(tmp_path / "aside"))
    original_upsert = table.upsert
    cache_sizes = [get_cached_bytes()]

    def measure_and_upsert(*args, **kwargs):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        cache_sizes.append(get_cached_bytes())
        return original_upsert(*args, **kwargs)

    monkeypatch.setattr(table, "upsert", measure_and_upsert)
    entries = [{"count": 2, "raw": {"driver": {"name": "mgo"}}}]
    line = json.dumps(
        {"rt": "2024-01-01T00:00:00Z", "entries": entries, "extra": "x" * 1_000_000}
    )
    load_exports(
        make_lines_df(spark, line), catalog, table, quarantine, BatchId("monday")
    )
    assert collect_sorted(table.read(), "c") == [(2,)]
    assert cache_sizes[1] - cache_sizes[0] < len(line) / 10


def test_field_profile_ignores_json_syntax_inside_strings(spark):
    line = r'{"k1\"-2" : "\":{[1e5", "a": [-1.5E+3, 2, "\\", false], "a.b": null}'
    profile_df = profile_json_fields(make_lines_df(spark, line, line, "[1]"))
    assert collect_sorted(profile_df, "path", "json_type", "n_values", "n_lines") == [
        ("a", "array", 2, 2),
        ("a.b", "null", 2, 2),
        ("a[]", "boolean", 2, 2),
        ("a[]", "number", 4, 2),
        ("a[]", "string", 2, 2),
        ('k1"-2', "string", 2, 2),
    ]


def test_field_profile_handles_deep_nesting_and_long_strings(spark):
    nested_json = '{"a":' * 300 + json.dumps('x"' * 100_000) + "}" * 300
    profile_rows = collect_sorted(
        profile_json_fields(make_lines_df(spark, nested_json)), "path", "json_type"
    )
    assert len(profile_rows) == 300
    assert profile_rows[-1] == (".".join("a" * 300), "string")


def expected_document(row):
    passthrough_columns = (
        "_id",
        "d",
        "dv",
        "gid",
        "os",
        "osa",
        "p",
        "sv",
        "day",
        "month",
        "year",
        "c",
    )
    document = {key: row[key] for key in (*passthrough_columns, "lver", "fr")} | {
        "ts": at(row["ts"])
    }
    if (row["family"], row["parse_status"]) == ("scala", "parsed"):
        document["lver"] = {"java": row["lver_java"], "scala": row["lver_scala"]}
    if (row["family"], row["parse_status"]) == ("dotnet", "parsed"):
        document["fr"] = {"fname": row["fr_name"], "fv": row["fr_version"]}
    return {key: value for key, value in document.items() if value is not None}


def test_documents_match_expected_structure_and_round_trip(
    spark, catalog, awkward_data, tmp_path
):
    enriched_df = enrich(Dataset(spark, awkward_data).history(), catalog)
    output_dir = str(tmp_path / "documents")
    documents.write_documents(enriched_df, output_dir)

    expected = {row["_id"]: expected_document(row) for row in records(enriched_df)}
    kind_by_type = {str: "string", dict: "object", type(None): "absent"}
    for record in records(documents.describe_documents(spark, output_dir)):
        document = json.loads(record["document"])
        document["ts"] = datetime.fromisoformat(document["ts"])
        assert document == expected.pop(record["_id"])
        assert record["field_names"] == ",".join(sorted(document))
        assert record["lver_kind"] == kind_by_type[type(document.get("lver"))]
        assert record["fr_kind"] == kind_by_type[type(document.get("fr"))]
    assert not expected

    table = documents.imported_table(spark, str(tmp_path / "typed"))
    for _ in range(2):
        documents.load_documents(output_dir, table)
    assert_same_rows(
        records(table.read()), records(enriched_df.drop("family", "parse_status"))
    )


def test_json_encoded_string_is_not_parsed_as_object(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps({"_id": "1", "lver": '{"java": "8"}', "fr": ""})
    )
    documents_df = documents.read_documents(spark, str(tmp_path))
    assert collect_sorted(documents_df, "lver", "lver_java", "fr") == [
        ('{"java": "8"}', None, "")
    ]


def test_import_fails_on_malformed_document(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"_id": "1", "c": "many"}')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        records(documents.read_documents(spark, str(tmp_path)))
