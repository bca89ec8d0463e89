"""Enrich rows with the language version and framework parsed from the platform string."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.catalog import DriverCatalog
from rollcall.functions.platform_rules import (
    PARSED_COLUMNS,
    PLATFORM_RULES,
    PlatformRule,
)

Rules = Mapping[str, PlatformRule]

PARSE_STATUSES = ("parsed", "error", "no_rule", "no_platform")


def _rule_sql_by_family(rules: Rules, field_name: str) -> str:
    """Build SQL that evaluates a rule field for the row's family, or null if it is undefined."""
    branches = [
        f"WHEN '{family}' THEN {expression}"
        for family, rule in rules.items()
        if (expression := getattr(rule, field_name))
    ]
    return f"CASE family {' '.join(branches)} END" if branches else "NULL"


def _parse_status(rules: Rules) -> Column:
    return F.expr(f"""
        if(p IS NULL, 'no_platform', CASE {_rule_sql_by_family(rules, "fails_when")}
            WHEN false THEN 'parsed' WHEN true THEN 'error' ELSE 'no_rule' END)
    """)


def enrich(
    df: DataFrame, catalog: DriverCatalog, rules: Rules = PLATFORM_RULES
) -> DataFrame:
    """Add ``family``, the six parsed columns and ``parse_status`` to rows with ``d`` and ``p``.

    The status is ``no_platform``, ``no_rule``, ``error`` or ``parsed``, and the parsed columns are
    null unless it is ``parsed``. The row count is preserved, and malformed text cannot fail the job.
    """
    parsed_exprs = {
        column: F.expr(
            f"if(parse_status = 'parsed', string({_rule_sql_by_family(rules, column)}), NULL)"
        )
        for column in PARSED_COLUMNS
    }
    base_df = df.drop("family", "parse_status", *PARSED_COLUMNS)
    return (
        catalog.with_family(base_df)
        .withColumn("parse_status", _parse_status(rules))
        .withColumns(parsed_exprs)
        .select(*base_df.columns, "family", *PARSED_COLUMNS, "parse_status")
    )


def enrich_family(daily: DataFrame, catalog: DriverCatalog, family: str) -> DataFrame:
    """Enrich one family's daily rows with only the parsed columns that its rule defines."""
    rule = PLATFORM_RULES[family]
    columns = [column for column in PARSED_COLUMNS if getattr(rule, column)]
    enriched = enrich(catalog.keep_known(daily, family), catalog, {family: rule})
    return enriched.select("_id", "d", "p", *columns, "parse_status")
