"""Fallback parser for valid JSON objects that Spark's parser rejects.

These have duplicate keys, over 1,000 levels of nesting, or an oversized key, number or string. Only
rejected lines that look like an object are parsed here. For duplicate keys, the last value wins.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = " \t\n\r"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = re.compile(
    rf"""[{_WHITESPACE}]*+(?:
        (?P<mark>[][{{}}:,])
        | (?P<scalar>{_STRING_PATTERN} | true | false | null)
        | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
        | (?P<stray>.))""",
    re.VERBOSE | re.DOTALL,
)
_CLOSING_BRACKETS = {dict: "}", list: "]"}
_MAX_INTEGER_LENGTH = 40
# Placeholder for numbers that do not fit any integer column.
_NUMBER_PLACEHOLDER = math.pi


def looks_like_object(text: str) -> Column:
    """Check for enclosing, balanced braces, which rules out nearly all malformed lines."""
    trimmed = F.btrim(text, F.lit(_WHITESPACE))
    without_strings = F.regexp_replace(text, _STRING_PATTERN, "")
    open_count, close_count = (
        F.regexp_count(without_strings, F.lit(f"[{brace}]")) for brace in "{}"
    )
    return trimmed.startswith("{") & trimmed.endswith("}") & (open_count == close_count)


def extract_declared_fields(text: Column, schema: StructType) -> Column:
    """Extract the schema's fields as Spark-readable JSON, or null if the text is not an object."""
    return _parse_json_objects(
        text, lambda value: json.dumps(_prune_to_schema(value, schema)), "string"
    )


def extract_typed_paths(text: Column) -> Column:
    """List ``<type> <path>`` for each nested value, or return null if the text is not an object."""
    return _parse_json_objects(text, _collect_typed_paths, "array<string>")


def _parse_json_objects(
    text: Column, transform: Callable[[dict], object], return_type: str
) -> Column:
    arrow_type = pa.string() if return_type == "string" else pa.list_(pa.string())

    def parse_batch(batch: pa.Array) -> pa.Array:
        objects = (line and parse_object(line) for line in batch.to_pylist())
        return pa.array(
            [None if obj is None else transform(obj) for obj in objects], arrow_type
        )

    return F.arrow_udf(parse_batch, return_type)(text)


def parse_object(text: str) -> dict | None:
    """Parse exactly one JSON object, or return None. Unlike ``json.loads``, depth is unlimited."""
    root: list = []
    stack, key, expected = [root], None, "value"
    for token in _TOKEN_PATTERN.finditer(text.rstrip(_WHITESPACE)):
        delimiter, container = token["mark"], stack[-1]
        is_nested = container is not root
        if (
            delimiter == _CLOSING_BRACKETS[type(container)]
            and is_nested
            and (expected == "," or not container)
        ):
            stack.pop()
            expected = ","
        elif delimiter == expected and is_nested:
            expected = (
                "key" if delimiter == "," and isinstance(container, dict) else "value"
            )
        elif expected in ",:" or (value := _parse_value_token(token)) is NotImplemented:
            return None
        elif expected == "key":
            if not isinstance(value, str):
                return None
            key, container[value], expected = value, None, ":"
        else:
            if isinstance(container, dict):
                container[key] = value
            else:
                container.append(value)
            if delimiter:
                stack.append(value)
            expected = {"{": "key", "[": "value", None: ","}[delimiter]
    is_single_object = len(stack) == 1 and root and isinstance(root[0], dict)
    return root[0] if is_single_object else None


def _parse_value_token(token: re.Match) -> object:
    """Return a scalar or empty container, or ``NotImplemented`` if the token starts no value."""
    if number := token["number"]:
        is_integer = len(number) <= _MAX_INTEGER_LENGTH and number.lstrip("-").isdigit()
        return int(number) if is_integer else _NUMBER_PLACEHOLDER
    try:
        return json.loads(
            token["scalar"] or {"{": "{}", "[": "[]"}.get(token["mark"], "")
        )
    except json.JSONDecodeError:
        return NotImplemented


def _prune_to_schema(value: object, schema: DataType) -> object:
    """Drop fields not in the schema. Mismatched containers are emptied but keep their type."""
    if isinstance(value, dict) and isinstance(schema, StructType):
        present_fields = (field for field in schema if field.name in value)
        return {
            field.name: _prune_to_schema(value[field.name], field.dataType)
            for field in present_fields
        }
    if isinstance(value, list) and isinstance(schema, ArrayType):
        return [_prune_to_schema(item, schema.elementType) for item in value]
    if isinstance(value, dict) and isinstance(schema, ArrayType):
        return _prune_to_schema(value, schema.elementType)
    return type(value)() if isinstance(value, dict | list) else value


def _collect_typed_paths(root: dict) -> list[str]:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    typed_paths, stack = [], list(root.items())
    while stack:
        path, value = stack.pop()
        typed_paths.append(
            f"{type_names.get(type(value), 'number')} {path}".encode(
                errors="replace"
            ).decode()
        )
        if isinstance(value, dict):
            stack += ((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)
    return typed_paths
