"""Learn extraction rules for platform strings that no hand-written rule can parse.

Each version in a string yields a candidate pattern anchored on the preceding word. The first
version also yields one anchored on the string's leading word. The string then votes for the
candidate shared by the most groups, so a stable product name wins over a changing vendor name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.functions.dates import utc_day
from rollcall.functions.measures import total
from rollcall.operators.enrichment import enrich
from rollcall.operators.timeline import last_day
from rollcall.session import materialize

_WORD = "[A-Za-z]++"
_WORD_START_PATTERN = "(?<![A-Za-z0-9_])"
_SEPARATOR_PATTERN = r"[\s/|:-]{0,2}v?"
_VERSION_PATTERN = r"([0-9]++(?:\.[0-9]++)*+)(?![A-Za-z])"

# The regex (prefix, suffix) around a learned pattern's label, in order of preference.
_LEADING_WORD_PATTERN_PARTS = (r"^\W*+", rf"(?![A-Za-z=])[^0-9]*+{_VERSION_PATTERN}")
_LABEL_PATTERN_PARTS = (_WORD_START_PATTERN, f"{_SEPARATOR_PATTERN}{_VERSION_PATTERN}")

_LABELED_VERSION_PATTERN = f"{_WORD_START_PATTERN}({_WORD}){_SEPARATOR_PATTERN}(?=[0-9]++\\.[0-9]){_VERSION_PATTERN}"

_RULE_KEYS = ["d", "field", "pattern"]


def induce_rules(
    daily: DataFrame,
    catalog: DriverCatalog,
    holdout_days: int = 28,
    min_groups: int = 2,
) -> DataFrame:
    """Return one row per learned rule: a regex that captures the version for a ``field``.

    The field is ``lver``, ``fr``, or ``build`` for a tool that the driver was compiled with. Rules
    are learned from all days and need support from at least ``min_groups`` groups. ``coverage`` is
    the fraction of the driver's unparsed rows that a rule matches. ``holdout_coverage`` is that
    fraction in the last ``holdout_days``, and null unless the earlier days yield the same rule.
    """
    is_holdout = F.datediff(last_day(daily), utc_day("ts")) < holdout_days
    usage = (
        daily.filter("p IS NOT NULL")
        .withColumn("held_out", is_holdout)
        .groupBy("d", "p", "gid", "held_out")
        .agg(F.count("*").alias("n_rows"))
    )
    enriched = materialize(enrich(usage, catalog), "platforms")
    unparsed = enriched.filter("parse_status != 'parsed'")
    training_sets = F.expr(
        "explode(if(held_out, array('all'), array('all', 'earlier')))"
    )
    learned_rules = materialize(
        _learn_rules(enriched.withColumn("fit", training_sets), min_groups), "rules"
    )
    rules = learned_rules.filter("fit = 'all'").drop("fit")
    pre_holdout_rules = learned_rules.filter("fit = 'earlier'").select(
        *_RULE_KEYS, F.lit(True).alias("foreseen")
    )

    count_aggs = total("n_rows"), total("n_rows", "held_out")
    platforms = unparsed.groupBy("d", "p", "held_out").agg(
        F.sum("n_rows").alias("n_rows")
    )
    match_counts = apply_rules(platforms, rules).groupBy(*_RULE_KEYS).agg(*count_aggs)
    return (
        rules.join(match_counts.toDF(*_RULE_KEYS, "found", "found_lately"), _RULE_KEYS)
        .join(pre_holdout_rules, _RULE_KEYS, "left")
        .join(
            unparsed.groupBy("d").agg(*count_aggs).toDF("d", "sent", "sent_lately"), "d"
        )
        .selectExpr(
            *rules.columns,
            "found / sent AS coverage",
            "if(foreseen, try_divide(found_lately, sent_lately), NULL) AS holdout_coverage",
        )
    )


def apply_rules(platforms: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the extracted ``value`` for each platform string and matching rule of its driver.

    A rule is only evaluated on strings that contain its label as a word.
    """
    words = F.array_union(
        F.regexp_extract_all("p", F.lit(_WORD), 0), F.array(F.lit(""))
    )
    return (
        platforms.withColumn("label", F.explode(words))
        .join(rules.select("d", "label", "field", "pattern"), ["d", "label"])
        .withColumn("value", F.expr("regexp_extract(p, pattern, 1)"))
        .filter("value != ''")
    )


def _learn_rules(enriched: DataFrame, min_groups: int) -> DataFrame:
    """Learn rules separately for each training set, identified by ``fit``."""
    candidates = _generate_candidate_patterns(
        enriched.filter("parse_status != 'parsed'").select("fit", "d", "p", "gid")
    )
    candidate_keys = ["fit", "d", "place", "pattern"]
    support = candidates.groupBy(*candidate_keys).agg(
        F.count_distinct("gid").alias("n")
    )
    votes = (
        candidates.join(support, candidate_keys)
        .groupBy("fit", "d", "p", "gid", "place")
        .agg(
            F.max(
                F.struct("n", "is_leading", "label", "pattern", "among_settings")
            ).alias("best")
        )
        .select("fit", "d", "p", "gid", "place", "best.*")
    )
    rules = (
        votes.groupBy("fit", "d", "label", "pattern")
        .agg(
            (F.avg((F.col("place") > 0).cast("int")) > 0.5).alias("is_later"),
            (F.avg(F.col("among_settings").cast("int")) > 0.5).alias("among_settings"),
            F.count_distinct("gid").alias("n_groups"),
            F.count_distinct("p").alias("n_platforms"),
            F.min("p").alias("example"),
        )
        .filter(F.col("n_groups") >= min_groups)
    )
    return _with_target_field(rules, enriched).selectExpr(
        *(
            "fit",
            "d",
            "field",
            "label",
            "pattern",
            "n_groups",
            "n_platforms",
            "example",
        ),
        "regexp_extract(example, pattern, 1) AS example_value",
    )


def _with_target_field(rules: DataFrame, enriched: DataFrame) -> DataFrame:
    """Add the target ``field`` for the version that each rule extracts.

    A label is a build tool if it follows ``key=value`` settings for any driver that uses it.
    Otherwise the first version is the language version, unless the driver's existing rule parses
    its label as a framework. Later versions are framework versions.
    """
    framework = F.regexp_substr(F.coalesce("fr", "fr_name"), F.lit(_WORD))
    frameworks = enriched.select(
        "fit", "d", framework.alias("label"), F.lit(True).alias("known")
    )
    is_build_tool = F.some("among_settings").over(Window.partitionBy("fit", "label"))
    field = F.when(is_build_tool, "build").when(
        F.col("is_later") | F.col("known"), "fr"
    )
    flagged_rules = rules.join(frameworks.distinct(), ["fit", "d", "label"], "left")
    return flagged_rules.withColumn("field", field.otherwise("lver"))


def _generate_candidate_patterns(platforms: DataFrame) -> DataFrame:
    """Generate candidate patterns for each version in a string; ``place`` is its 0-based position.

    A pattern matches the first occurrence of its label, so later occurrences yield no candidates.
    """
    leading_labels = F.regexp_extract_all(
        "p", F.lit("([A-Za-z]*+)".join(_LEADING_WORD_PATTERN_PARTS)), 1
    )
    labels, labels_before_settings = (
        F.array_distinct(F.regexp_extract_all(text, F.lit(_LABELED_VERSION_PATTERN), 1))
        for text in (F.col("p"), F.substring_index("p", "=", 1))
    )
    leading_pattern, label_pattern = (
        F.concat(F.lit(prefix), "label", F.lit(suffix))
        for prefix, suffix in (_LEADING_WORD_PATTERN_PARTS, _LABEL_PATTERN_PARTS)
    )
    label_cols = {
        "leading": leading_labels,
        "labels": labels,
        "n_plain": F.size(labels_before_settings),
    }
    return (
        platforms.withColumns(label_cols)
        .selectExpr(
            "*", "stack(2, true, leading, false, labels) AS (is_leading, choices)"
        )
        .selectExpr(
            *platforms.columns,
            "n_plain",
            "is_leading",
            "posexplode(choices) (place, label)",
        )
        .withColumn("among_settings", F.expr("NOT is_leading AND place >= n_plain"))
        .withColumn(
            "pattern",
            F.when(F.col("is_leading"), leading_pattern).otherwise(label_pattern),
        )
    )
