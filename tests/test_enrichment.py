"""Tests for the platform string parsing rules."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.catalog import DriverCatalog
from rollcall.functions.platform_rules import (
    PARSED_COLUMNS,
    PLATFORM_RULES,
    PlatformRule,
)
from rollcall.operators.enrichment import enrich
from rollcall.session import literal_frame
from rollcall.sources.dataset import Dataset
from tests.comparison import assert_same_rows, records

PYTHON = "PyMongo|Motor"
NODE = "nodejs"
GO = "mongo-go-driver"
JAVA = "mongo-java-driver"
SCALA = "mongo-java-driver|mongo-scala-driver"
RUBY = "mongo-ruby-driver"
PERL = "MongoDB Perl Driver"
DOTNET = "mongo-csharp-driver"

# (driver, platform string, expected parsed columns or the status if not parsed)
ENRICHMENT_CASES = [
    (PYTHON, "CPython 3.7.3.final.0", {"lver": "CPython3.7.3"}),
    (
        PYTHON,
        "CPython 3.6.8.candidate.1|Gale 5.1",
        {"lver": "CPython3.6.8", "fr": "Gale5.1"},
    ),
    (PYTHON, "CPython 3.8.0.beta.2", {"lver": "CPython3.8.0.beta.2"}),
    (PYTHON, "PyPy 7.1.final.0 (Python 3.6.final.0)", {"lver": "PyPy7.1(Python3.6)"}),
    (
        PYTHON,
        "CPython 3.7.3.final.10|asyncio|extra",
        {"lver": "CPython3.7.30", "fr": "asyncio"},
    ),
    (PYTHON, "CPython\t3.7 .final.٣|", {"lver": "CPython\t3.7 ", "fr": ""}),
    (PYTHON, "|", {"lver": "", "fr": ""}),
    (NODE, "Node.js v18.1.3, LE, core: 4.2", {"lver": "18.1.3"}),
    (NODE, " Nodexjs v1 Node.js v2", {"lver": " Nodexjs v1 2"}),
    (NODE, "", {"lver": ""}),
    (NODE, None, "no_platform"),
    (GO, "go1.12 gccgo", {"lver": "1.12 gcc"}),
    (GO, "ggoo1.18", {"lver": "go1.18"}),
    (JAVA, "Java/Acme/11.0.2+9|Java/Acme/11", {"lver": "11.0.2+9|Java"}),
    (JAVA, "Java/Acme/", {"lver": ""}),
    (JAVA, "//", {"lver": ""}),
    (JAVA, "Java/11", "error"),
    (JAVA, "", "error"),
    (
        SCALA,
        "Java/Acme/1.8.0_2|Scala/2.13.1/x",
        {"lver_java": "1.8.0_2", "lver_scala": "2.13.1"},
    ),
    (SCALA, "||||", {"lver_java": "", "lver_scala": ""}),
    (SCALA, "Java/Acme/1.8.0_2|Scala", "error"),
    (
        RUBY,
        "mongoid-8.0.0, 3.2.1, x86_64-linux",
        {"lver": " 3.2.1", "fr": "mongoid-8.0.0"},
    ),
    (RUBY, "3.1.4, x86_64-linux", {"lver": "3.1.4"}),
    (RUBY, "2.6.3, mongoid-7.0.4", {"lver": " mongoid-7.0.4", "fr": "2.6.3"}),
    (RUBY, "Mongoid-7", {"lver": "Mongoid-7"}),
    (RUBY, "mongoid-7", "error"),
    (PERL, "Perl v5.31.1-dev x", {"lver": "5.31.1-de"}),
    (PERL, "Perl  v5.36.0", {"lver": ""}),
    (PERL, "Perl\tv5.36.0", "error"),
    (DOTNET, ".NET Core 3.1.32", {"fr_name": ".NET Core", "fr_version": "3.1.32"}),
    (DOTNET, "Mono 6.1 Stable Build (x)", {"fr_name": "Mono", "fr_version": "6.1(x)"}),
    (DOTNET, "\U0001f600Mono ", {"fr_name": "\U0001f600Mono", "fr_version": ""}),
    (DOTNET, "\nNET 8", {"fr_name": "NET", "fr_version": "\n8"}),
    (DOTNET, "\rNET 8", {"fr_name": "\rNET", "fr_version": "8"}),
    (DOTNET, "4.6.1", "error"),
    ("mgo", "go1.12", "no_rule"),
    ("mgo", None, "no_platform"),
    ("NodeJS", "Node.js v18", "no_rule"),
]


def parse(spark, catalog, driver_platforms, rules=PLATFORM_RULES):
    rows = [(index, *pair) for index, pair in enumerate(driver_platforms)]
    enriched_df = enrich(
        literal_frame(spark, rows, "n INT, d STRING, p STRING"), catalog, rules
    )
    results = []
    for row in records(enriched_df.orderBy("n")):
        parsed_values = {
            column: row[column] for column in PARSED_COLUMNS if row[column] is not None
        }
        assert bool(parsed_values) == (row["parse_status"] == "parsed")
        results.append(parsed_values or row["parse_status"])
    return results


def test_parses_known_platform_strings(spark, catalog):
    results = parse(spark, catalog, [case[:2] for case in ENRICHMENT_CASES])
    assert [
        (*case[:2], result)
        for case, result in zip(ENRICHMENT_CASES, results, strict=True)
    ] == ENRICHMENT_CASES


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aZ  .1\né\U0001f600", max_size=14), min_size=60, max_size=60))
def test_linear_time_dotnet_rule_matches_reference_regex(spark, catalog, platforms):
    reference_regex = re.compile(r"[^\n]?(?:[a-zA-Z]+ )+")
    expected = [
        (
            {
                "fr_name": matches[0][:-1],
                "fr_version": "".join(reference_regex.split(platform)).partition(" ")[
                    0
                ],
            }
            if (matches := reference_regex.findall(platform))
            else "error"
        )
        for platform in platforms
    ]
    assert (
        parse(spark, catalog, [(DOTNET, platform) for platform in platforms])
        == expected
    )


def test_long_platform_strings_parse_without_stack_overflow_or_timeout(spark, catalog):
    words = "word " * 200_000
    letters = "x" * 1_000_000
    start_time = time.monotonic()
    results = parse(
        spark, catalog, [(DOTNET, f"{words}6.0"), (DOTNET, f"Mono 6{letters}")]
    )
    assert time.monotonic() - start_time < 60
    assert results == [
        {"fr_name": words[:-1], "fr_version": "6.0"},
        {"fr_name": "Mono", "fr_version": f"6{letters}"},
    ]


def test_supports_custom_drivers_and_rules(spark):
    driver_name = "it's \\ ${a} rüst"
    custom_catalog = DriverCatalog.of(spark, {driver_name: "rust", NODE: "none"})
    rules = {**PLATFORM_RULES, "rust": PlatformRule(lver="substr(p, 7)")}
    driver_platforms = [(driver_name, "rustc 1.70"), (NODE, "Node.js v18")]
    assert parse(spark, custom_catalog, driver_platforms, rules) == [
        {"lver": "1.70"},
        "no_rule",
    ]


@pytest.mark.parametrize("families", [(), ("python", "go")])
def test_large_catalog_join_matches_inline_lookup(
    spark, catalog, awkward_data, families
):
    history_df = Dataset(spark, awkward_data).history()
    joined_catalog = DriverCatalog(catalog.table, 3)
    assert_same_rows(
        records(enrich(history_df, joined_catalog)),
        records(enrich(history_df, catalog)),
    )
    assert_same_rows(
        records(joined_catalog.keep_known(history_df, *families)),
        records(catalog.keep_known(history_df, *families)),
    )


def test_built_in_catalog_matches_stored_catalog(spark, catalog, small_data):
    assert_same_rows(
        records(catalog.table), records(Dataset(spark, small_data).catalog().table)
    )
