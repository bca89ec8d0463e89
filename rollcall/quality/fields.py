"""Detect schema drift in the schemaless JSON feed by profiling field paths and their types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.json_fallback import looks_like_object, extract_typed_paths
from rollcall.functions.json_values import json_type, bind_json_object
from rollcall.functions.measures import sum_columns
from rollcall.session import on_all_cores

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")'
)
_NEXT_NUMBER_PATTERN = (
    rf'\G(?<before>(?:"{_STRING_BODY_PATTERN}"|[^"0-9-]++)*+)[0-9.eE+-]++'
)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return value counts, line counts and the first and last file per field path and JSON type.

    Lines are grouped by outline (the JSON with strings and numbers masked), so each distinct
    outline is traversed once. For duplicate keys, the last value is used.
    """
    file_aggs = F.min("first_file").alias("first_file"), F.max("last_file").alias(
        "last_file"
    )
    is_accepted = F.explode(
        F.array(F.expr(bind_json_object("json_text", "line", "true")))
    )
    outline = F.when(F.col("accepted"), _mask_json_values("json_text"))
    fallback_json = F.when(
        F.isnull("accepted") & looks_like_object("json_text"), F.col("json_text")
    )
    outlines = (
        on_all_cores(lines)
        .withColumn("accepted", is_accepted)
        .groupBy(outline.alias("outline"), fallback_json.alias("refused"), "file_name")
        .count()
        .selectExpr("*", "file_name AS first_file", "file_name AS last_file")
        # Outlines are small but slow to traverse, so data size must not determine parallelism.
        .repartition(
            lines.sparkSession.sparkContext.defaultParallelism, "outline", "refused"
        )
        .groupBy("outline", "refused")
        .agg(*sum_columns("count"), *file_aggs)
    )
    counts_sql = "stack(2, seen, count, 0L, array_distinct(seen), 0L, count)"
    type_and_path = F.split("field", " ", 2)
    typed_paths = F.coalesce(
        _extract_typed_paths("outline"), extract_typed_paths(F.col("refused"))
    )
    return (
        outlines.withColumn("seen", typed_paths)
        .selectExpr(
            "first_file", "last_file", f"{counts_sql} AS (fields, n_values, n_lines)"
        )
        .withColumn("field", F.explode("fields"))
        .groupBy(type_and_path[1].alias("path"), type_and_path[0].alias("json_type"))
        .agg(*sum_columns("n_values", "n_lines"), *file_aggs)
    )


def _mask_json_values(json_col: str) -> Column:
    """Replace string values in valid JSON with empty strings and numbers with 0, keeping keys."""
    return F.regexp_replace(
        F.regexp_replace(json_col, _KEY_OR_STRING_PATTERN, "$1$2$3"),
        _NEXT_NUMBER_PATTERN,
        "${before}0",
    )


def _extract_typed_paths(json_col: str) -> Column:
    """Return a ``<type> <path>`` string for each value below the root of a JSON object.

    Traversal is breadth-first, using the number of opening brackets as an upper bound on depth.
    """
    top_level = _children("NULL", f"parse_json({json_col})")
    level_paths = f"transform(walk.level, node -> concat({json_type('node.value')}, ' ', node.path))"
    next_level = f"flatten(transform(walk.level, node -> {_children('node.path', 'node.value')}))"
    return F.expr(rf"""aggregate(
        array_repeat(0, regexp_count({json_col}, r'[\[{{]')),
        struct({top_level} AS level, CAST(array() AS ARRAY<STRING>) AS seen),
        (walk, _) -> if(size(walk.level) = 0, walk,
            struct({next_level} AS level, concat(walk.seen, {level_paths}) AS seen)),
        walk -> walk.seen)""")


def _children(path: str, value: str) -> str:
    """Build SQL that returns the path and value of each object member or array element."""
    return f"""coalesce(
        transform(map_entries(try_cast({value} AS MAP<STRING, VARIANT>)),
            member -> struct(concat_ws('.', {path}, member.key) AS path, member.value AS value)),
        transform(try_cast({value} AS ARRAY<VARIANT>),
            element -> struct(concat({path}, '[]') AS path, element AS value)),
        array())"""
