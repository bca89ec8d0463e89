"""Tests for allow/block list rules against hand-written cases, and mined rules against brute force.

All hosts and labels are synthetic test data.
"""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.url_filter import RuleMiner, classify_urls, extract_url_tokens
from rollcall.session import literal_frame
from tests.llm.samples import collect_multiset, with_conflicting_columns

URL_LIST_SCHEMA = "host string, path string, verdict string"
MINED_RULES_SCHEMA = "key string, tokens array<string>, support long, confidence double"
EXAMPLES_SCHEMA = "url string, blocked boolean"

# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://Example.COM/en/a?q#f",
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/es/\n://com/", "net", "/es/\n://com/", "net/es/", "block"),
    (
        "://É.net/fr/" + "a/" * 50_000,
        "É.net",
        "/fr/" + "a/" * 50_000,
        "net/fr/",
        "block",
    ),
    ("http://a.net/fr", "a.net", "/fr", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def examples(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        site, topic = map(
            rng.choice, (["free", "news", "shop"], ["bets", "art", "toys"])
        )
        is_blocked = (site, topic) == ("free", "bets") or rng.random() < 0.03
        yield f"http://{site}.{rng.choice('abc')}.example/{topic}/{i}", is_blocked


@pytest.mark.usefixtures("either_join")
def test_longest_matching_listed_rule_takes_precedence(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("com", None, "block"),
        ("com", "/en", "maybe"),
    ]
    listed_rules = literal_frame(
        spark, [*queries.LISTED_URL_RULES * 2, *invalid_rules], URL_LIST_SCHEMA
    )
    pages = literal_frame(spark, [case[:1] for case in CASES * 2], "url string")
    pages = with_conflicting_columns(pages).withColumn("verdict", F.lit("replaced"))
    classified_df = classify_urls(
        pages, listed_rules, literal_frame(spark, [], MINED_RULES_SCHEMA)
    )
    actual = collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "tokens"
    )
    assert actual == Counter((*case, "mine") for case in CASES * 2)


@pytest.mark.usefixtures("either_join")
def test_mines_minimal_rules_meeting_support_and_confidence(spark):
    labelled_df = literal_frame(spark, examples(0, 400), EXAMPLES_SCHEMA)
    totals, support = Counter(), Counter()
    for tokens, is_blocked in labelled_df.select(
        F.sort_array(extract_url_tokens()), "blocked"
    ).collect():
        itemsets = [
            itemset for size in range(1, 4) for itemset in combinations(tokens, size)
        ]
        totals.update(itemsets)
        support.update(itemsets * is_blocked)
    candidates = [
        rule
        for rule, count in support.items()
        if count >= 5 and count / totals[rule] >= 0.38
    ]
    minimal_rules = [
        rule
        for rule in candidates
        if not any(set(other) < set(rule) for other in candidates)
    ]

    invalid_df = literal_frame(
        spark, [(None, True), ("http://free.example/bets", None)], EXAMPLES_SCHEMA
    )
    mined_rules = (
        RuleMiner(min_confidence=0.38)
        .mine(labelled_df.union(labelled_df).union(invalid_df))
        .collect()
    )
    assert len(minimal_rules) > 1
    assert {
        tuple(rule.tokens): (rule.support, rule.confidence) for rule in mined_rules
    } == {rule: (support[rule], support[rule] / totals[rule]) for rule in minimal_rules}


def test_mined_rules_classify_unseen_urls_unless_listed_rule_matches(spark):
    mined_rules = RuleMiner().mine(
        literal_frame(spark, examples(0, 400), EXAMPLES_SCHEMA)
    )
    listed_rules = literal_frame(spark, [("a.example", "/", "allow")], URL_LIST_SCHEMA)
    unseen_df = literal_frame(spark, examples(1, 200), EXAMPLES_SCHEMA)
    for page in classify_urls(unseen_df, listed_rules, mined_rules).collect():
        assert (page.verdict == "block") == bool(
            re.search(r"free\.[bc].*bets", page.url)
        )


def test_co_occurring_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"w{n}" for n in range(60))
    blocked_rows = [(f"http://{n}.example/{path}", True) for n in range(9)]
    labelled_df = literal_frame(spark, blocked_rows, EXAMPLES_SCHEMA)
    assert [len(rule.tokens) for rule in RuleMiner().mine(labelled_df).collect()] == [
        1
    ] * 61


def test_mines_rule_regardless_of_token_position_in_long_url(spark):
    def make_url(host_id, omitted):
        return f"http://{host_id}.example/" + "/".join(
            f"w{n:02}" for n in range(30) if n != omitted
        )

    rows = [
        (make_url(i, omitted), omitted is None)
        for omitted in (None, 0, 14, 29)
        for i in range(5)
    ]
    mined_rules = (
        RuleMiner().mine(literal_frame(spark, rows, EXAMPLES_SCHEMA)).collect()
    )
    assert [rule.tokens for rule in mined_rules] == [
        ["path:w00", "path:w14", "path:w29"]
    ]


def test_sample_pages_are_classified_without_python_udfs(spark, corpus, capsys):
    verdicts = queries.url_verdicts(spark, corpus.folder)
    verdicts.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert collect_multiset(verdicts, "page_id") == collect_multiset(
        corpus.table("pages"), "page_id"
    )


def test_empty_input_returns_no_verdicts(spark):
    pages = literal_frame(spark, [], EXAMPLES_SCHEMA)
    assert classify_urls(
        pages, literal_frame(spark, [], URL_LIST_SCHEMA), RuleMiner().mine(pages)
    ).isEmpty()
