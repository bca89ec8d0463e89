"""Type checks and typed decoding of JSON, built on Spark's VARIANT.

Spark's JSON reader coerces numbers and objects to strings where the schema declares a string. A
variant preserves each value's JSON type, so type mismatches can be detected.

The functions take and return SQL expressions, because they nest to the depth of a schema.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

_LOCAL_TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"

# Path of the parsed object within the variant bound by :func:`bind_json_object`.
ROOT_PATH = "$[0]"


def bind_json_object(text: str, name: str, body: str) -> str:
    """Build SQL that evaluates to ``body`` if the text is exactly one JSON object, else null.

    Within ``body``, the variant ``name`` holds the object at ``ROOT_PATH``.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, which is the second element only if there is none.
    The parser also rejects some valid objects; ``json_fallback`` handles those.
    """
    wrapped = (
        f"""try_parse_json(concat('[', {text}, ',{{"end":', xxhash64({text}), '}}]'))"""
    )
    is_single_object = f"{_variant_get_sql(name, '$[1].end', 'BIGINT')} = xxhash64({text}) AND {is_object(name, ROOT_PATH)}"
    return f"transform(array({wrapped}), {name} -> if({is_single_object}, {body}, NULL))[0]"


def _variant_get_sql(variant: str, path: str, target_type: str) -> str:
    return f"try_variant_get({variant}, '{path}', '{target_type}')"


def is_object(variant: str, path: str = "$") -> str:
    """Check whether the variant holds an object at ``path``."""
    return f"({_variant_get_sql(variant, path, 'STRUCT<>')} IS NOT NULL)"


def json_type(variant: str) -> str:
    """Return the variant's JSON type: object, array, string, number, boolean or null."""
    return f"""if({is_object(variant)}, 'object',
        CASE substring_index(schema_of_variant({variant}), '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null' ELSE 'number' END)"""


def decode(variant: str, schema: DataType, path: str = "$") -> str:
    """Decode the value at ``path`` according to ``schema``.

    A type mismatch becomes null without affecting sibling values, except that a single object is
    accepted as a one-element array. Timestamps must be ISO 8601 strings with seconds and an offset.
    """
    if isinstance(schema, StructType):
        fields = ", ".join(
            f"'{field.name}', {decode(variant, field.dataType, f'{path}.{field.name}')}"
            for field in schema
        )
        return f"if({is_object(variant, path)}, named_struct({fields}), NULL)"
    if isinstance(schema, ArrayType):
        singleton_sql = f"array({_variant_get_sql(variant, path, 'VARIANT')})"
        array_sql = _variant_get_sql(variant, path, "ARRAY<VARIANT>")
        items = f"if({is_object(variant, path)}, {singleton_sql}, {array_sql})"
        return f"transform({items}, item -> {decode('item', schema.elementType)})"
    if isinstance(schema, TimestampType):
        text = _variant_get_sql(variant, path, "STRING")
        return rf"try_cast(regexp_extract({text}, r'\A{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z', 0) AS TIMESTAMP)"
    expected_type = schema.simpleString().upper()
    actual_type = f"schema_of_variant({_variant_get_sql(variant, path, 'VARIANT')})"
    return f"if({actual_type} = '{expected_type}', {_variant_get_sql(variant, path, expected_type)}, NULL)"


def conforms_to_schema(variant: str, schema: DataType, path: str = "$") -> str:
    """Check that every schema field at and below ``path`` is absent, null or correctly typed."""
    is_absent = f"({_variant_get_sql(variant, path, 'STRING')} IS NULL)"
    if isinstance(schema, StructType):
        field_checks = (
            conforms_to_schema(variant, field.dataType, f"{path}.{field.name}")
            for field in schema
        )
        return (
            f"if({is_object(variant, path)}, {' AND '.join(field_checks)}, {is_absent})"
        )
    if isinstance(schema, ArrayType):
        items = _variant_get_sql(variant, path, "ARRAY<VARIANT>")
        item_conforms = conforms_to_schema("item", schema.elementType)
        return f"coalesce(forall({items}, item -> {item_conforms}), {is_absent})"
    return f"({decode(variant, schema, path)} IS NOT NULL OR {is_absent})"


def conforms_fast_path(variant: str, schema: StructType) -> str:
    """Build a cheap check that implies :func:`conforms_to_schema`.

    It passes if no key named in the schema has a different type anywhere in the variant, which must
    be an object or an array of objects. If it passes, :func:`cast` is equivalent to :func:`decode`.
    """
    mismatch_pattern = "|".join(dict.fromkeys(_type_mismatch_patterns(schema)))
    return rf"(NOT schema_of_variant({variant}) RLIKE r'[< ](?:{mismatch_pattern})')"


def _type_mismatch_patterns(schema: DataType) -> Iterator[str]:
    if isinstance(schema, ArrayType):
        yield from _type_mismatch_patterns(schema.elementType)
    elif isinstance(schema, StructType):
        for field in schema:
            yield f"{field.name}: (?!{_type_pattern(field.dataType)})"
            yield from _type_mismatch_patterns(field.dataType)


def _type_pattern(schema: DataType) -> str:
    if isinstance(schema, ArrayType):
        return f"VOID|ARRAY<(?:{_type_pattern(schema.elementType)})"
    if isinstance(schema, StructType):
        return "VOID|OBJECT"
    return f"VOID|{schema.simpleString().upper()}"


def cast(variant: str, schema: DataType, path: str = "$") -> str:
    """Coerce the value at ``path`` to ``schema`` in a single step."""
    return _variant_get_sql(variant, path, schema.simpleString())
