"""Filter URLs with allow/block lists and association rules mined from labels, in pure Spark.

FP-growth finds the frequent token itemsets among blocked URLs. Those with enough support and
confidence become rules. Each rule is indexed by its rarest token, so a URL is only compared with
the rules indexed by one of its own tokens.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import broadcast_if_small
from rollcall.session import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_URL_PARTS = ("host", "path", "query")
_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CHUNK_TOKENS = 3
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule")


def extract_url_part(name: str) -> Column:
    """Extract ``host``, ``path`` or ``query`` from ``url``; empty if it is null or lacks ``://``."""
    part = F.regexp_extract(
        F.coalesce("url", F.lit("")), _URL_PATTERN, _URL_PARTS.index(name) + 1
    )
    return (_lower_ascii(part) if name == "host" else part).alias(name)


def extract_url_tokens() -> Column:
    """Extract the distinct tokens of ``url``, prefixed with their part, e.g. ``host:example``."""

    def tokenize_part(name: str) -> Column:
        tokens = F.regexp_extract_all(
            _lower_ascii(extract_url_part(name)), F.lit(_TOKEN_PATTERN), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{name}:"), token))

    return F.array_distinct(F.concat(*map(tokenize_part, _URL_PARTS)))


def match_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the longest matching ``(host, path, verdict)`` rule, if any, per distinct ``url``.

    A rule matches its host and all subdomains, by path prefix. Ties go to the longer host, then to
    ``block``. Rules with a null field or an unknown verdict are ignored.
    """
    rules = (
        listed_rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            _lower_ascii(F.col("host")).alias("site"),
            F.col("path").alias("prefix"),
            "verdict",
        )
        .dropna()
    )
    # Look up only the distinct prefix lengths to avoid join fan-out on sites with many rules.
    sites = rules.groupBy("site").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_depth = sites.agg(F.max(_host_depth("site"))).first()[0] or 1
    depths = F.sequence(F.lit(1), F.least(_host_depth("host"), F.lit(max_depth)))
    rule = F.concat("site", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("site"), "verdict", rule.alias("rule")
    )
    return (
        pages.select("url", extract_url_part("host"), extract_url_part("path"))
        .withColumn("depth", F.explode(depths))
        .withColumn("site", F.expr("substring_index(host, '.', -depth)"))
        .join(broadcast_if_small(sites), "site")
        .withColumn("length", F.explode("lengths"))
        .withColumn("prefix", F.left("path", "length"))
        .join(broadcast_if_small(rules), ["site", "prefix"])
        .groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add the ``host``, ``path`` and allow/block ``verdict`` for each row's ``url``.

    The longest matching listed ``rule`` takes precedence. Otherwise a URL is blocked if it contains
    all tokens of a mined rule; ``mined_rule`` is the match with the highest confidence. Null or
    malformed URLs match nothing and are allowed, and long URLs are not truncated. Duplicate rows
    and other columns are preserved, but the five output columns overwrite any of the same name.
    With no rules, every URL is allowed. Empty input returns no rows.
    """
    baskets = pages.select("url", extract_url_tokens().alias("basket"))
    best_rule = F.max(
        F.struct("confidence", "support", F.array_join("tokens", " ").alias("name"))
    )
    mined_matches = (
        _match_rules(baskets, mined_rules)
        .groupBy("url")
        .agg(best_rule["name"].alias("mined_rule"))
    )
    verdicts = materialize(
        match_listed_rules(pages, listed_rules).join(mined_matches, "url", "full"),
        "verdicts",
    )
    fallback_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return (
        pages.drop(*_ADDED_COLUMNS)
        .select("*", extract_url_part("host"), extract_url_part("path"))
        .join(broadcast_if_small(verdicts), "url", "left")
        .withColumn("verdict", F.coalesce("verdict", fallback_verdict))
    )


@dataclass(frozen=True)
class RuleMiner:
    """Mines association rules that predict blocking from URL tokens.

    A rule has up to ``rule_tokens`` tokens. It must match a ``min_support`` fraction of the blocked
    examples, and at least ``min_urls`` of them. At least a ``min_confidence`` fraction of the
    examples it matches must be blocked. The search is exhaustive over all tokens of all examples.
    """

    min_support: float = 0.01
    min_urls: int = 5
    min_confidence: float = 0.9
    rule_tokens: int = 3

    def mine(self, examples: DataFrame) -> DataFrame:
        """Mine rules from ``(url, blocked)`` examples, dropping those subsumed by a shorter rule.

        Returns each rule's ``tokens``, its index ``key`` token, its ``support`` as a URL count and
        its ``confidence``. Examples with nulls are ignored and duplicates count once.
        """
        labelled = examples.select("url", "blocked").dropna().distinct()
        labelled = materialize(
            labelled.withColumn("basket", extract_url_tokens()), "url-examples"
        )
        min_count = max(
            math.ceil(self.min_support * labelled.filter("blocked").count()),
            self.min_urls,
        )
        example_id = F.sha2("url", 256).alias("example")
        example_tokens = labelled.select(
            example_id, "blocked", F.explode("basket").alias("token")
        )
        token_stats = example_tokens.groupBy("token").agg(
            *_support_and_confidence(F.lit(1))
        )
        frequent_tokens = materialize(
            token_stats.filter(F.col("support") >= min_count), "frequent-tokens"
        )
        frequent_tokens = broadcast_if_small(frequent_tokens)
        baskets = materialize(
            _build_baskets(example_tokens, frequent_tokens), "baskets"
        )

        candidates = self._frequent_sets(baskets.filter("blocked"), min_count)
        candidates = materialize(
            _with_index_key(candidates, frequent_tokens), "proposed-rules"
        )
        strong_rules = (
            _match_rules(baskets.groupBy("basket", "blocked").count(), candidates)
            .groupBy("key", "tokens")
            .agg(*_support_and_confidence(F.col("count")))
            .filter(
                (F.col("support") >= min_count)
                & (F.col("confidence") >= self.min_confidence)
            )
        )
        return materialize(
            _filter_minimal_rules(materialize(strong_rules, "sound-rules")),
            "mined-rules",
        )

    def _frequent_sets(self, baskets: DataFrame, min_count: int) -> DataFrame:
        """Return a superset of the ``tokens`` itemsets found in at least ``min_count`` baskets.

        FP-growth enumerates every subset of a frequent itemset, which is intractable for long
        baskets. Each basket is therefore split into chunks, and each combination of
        ``rule_tokens`` chunks becomes one transaction. This may add a few false positives.
        """
        n_chunks = F.greatest(
            F.ceil(F.size("basket") / _CHUNK_TOKENS), F.lit(self.rule_tokens)
        )
        combinations = baskets.selectExpr(
            "basket", "slice(basket, 1, 0) AS items", "-1L AS chunk"
        )
        for remaining in range(self.rule_tokens, 0, -1):
            next_chunk = F.explode(F.sequence(F.col("chunk") + 1, n_chunks - remaining))
            tokens = F.slice(
                "basket", F.col("chunk") * _CHUNK_TOKENS + 1, _CHUNK_TOKENS
            )
            combinations = combinations.withColumn("chunk", next_chunk)
            combinations = combinations.withColumn("items", F.concat("items", tokens))
        transactions = combinations.select("items")
        support_threshold = (min_count - 0.5) / max(transactions.count(), min_count)
        itemsets = FPGrowth(minSupport=support_threshold).fit(transactions).freqItemsets
        candidates = itemsets.filter(F.size("items") <= self.rule_tokens)
        return candidates.select(F.sort_array("items").alias("tokens"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_depth(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))


def _support_and_confidence(url_count: Column) -> list[Column]:
    support = F.sum(F.when(F.col("blocked"), url_count).otherwise(0))
    return [support.alias("support"), (support / F.sum(url_count)).alias("confidence")]


def _build_baskets(example_tokens: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Collect each example's frequent tokens. Infrequent tokens cannot appear in a rule."""
    by_example = example_tokens.join(frequent_tokens, "token").groupBy(
        "example", "blocked"
    )
    return by_example.agg(F.sort_array(F.collect_list("token")).alias("basket")).drop(
        "example"
    )


def _with_index_key(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add each rule's index ``key``: its token that occurs in the fewest examples."""
    rarest = F.min(F.struct(F.col("support") / F.col("confidence"), "token"))
    token_stats = rules.withColumn("token", F.explode("tokens")).join(
        frequent_tokens, "token"
    )
    return token_stats.groupBy("tokens").agg(rarest["token"].alias("key"))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are all in its ``basket``, via the inverted index."""
    return (
        baskets.withColumn("key", F.explode("basket"))
        .join(broadcast_if_small(rules), "key")
        .filter(F.size(F.array_except("tokens", "basket")) == 0)
    )


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a proper superset of another rule's."""
    masks = rules.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, size(tokens)) - 2)) mask"
    )
    subsets = masks.selectExpr(
        "tokens", "filter(tokens, (_, i) -> getbit(mask, i) = 1) AS part"
    )
    redundant = subsets.join(rules.selectExpr("tokens AS part"), "part", "left_semi")
    return rules.join(redundant, "tokens", "left_anti").select(rules.columns)
