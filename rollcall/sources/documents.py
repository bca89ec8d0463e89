"""Export and import the daily table as JSON documents, for document stores and their consumers.

In a document, ``lver`` and ``fr`` are optional union fields: either a string or an object. The
table stores each representation in separate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rollcall import schemas
from rollcall.functions.json_values import decode, json_type
from rollcall.sources.table import BatchId, Table

# For each field that can be an object, maps its JSON keys to table columns.
OBJECT_FIELDS = {
    "lver": {"java": "lver_java", "scala": "lver_scala"},
    "fr": {"fname": "fr_name", "fv": "fr_version"},
}

DOCUMENTS_SCHEMA = f"{schemas.HISTORY_SCHEMA}, lver VARIANT, fr VARIANT"

_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _string_or_object(field: str) -> Column:
    columns = OBJECT_FIELDS[field]
    struct = F.struct(*(F.col(column).alias(key) for key, column in columns.items()))
    is_object = F.coalesce(*columns.values()).isNotNull()
    return F.when(is_object, F.to_variant_object(struct)).otherwise(
        F.col(field).cast("variant")
    )


def write_documents(enriched_df: DataFrame, folder: str) -> None:
    """Write one JSON line per enriched daily row to a new folder. Null fields are omitted."""
    documents_df = enriched_df.withColumns(
        {field: _string_or_object(field) for field in OBJECT_FIELDS}
    )
    documents_df.select(*StructType.fromDDL(DOCUMENTS_SCHEMA).names).write.options(
        **_WRITE_OPTIONS
    ).json(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as flat typed rows. Fail on malformed input to avoid undercounting."""
    documents_df = (
        spark.read.schema(DOCUMENTS_SCHEMA).options(**_READ_OPTIONS).json(folder)
    )
    return documents_df.selectExpr(*_flat_columns())


def parse_documents(lines_df: DataFrame) -> DataFrame:
    """Parse the JSON ``document`` column and add its fields as flat typed columns."""
    fields = F.inline(F.array(F.from_json("document", DOCUMENTS_SCHEMA, _READ_OPTIONS)))
    return lines_df.select("*", fields).selectExpr(*lines_df.columns, *_flat_columns())


def _flat_columns() -> list[str]:
    exprs = StructType.fromDDL(schemas.HISTORY_SCHEMA).fieldNames()
    for field, columns in OBJECT_FIELDS.items():
        paths = {field: "$"} | {column: f"$.{key}" for key, column in columns.items()}
        exprs += [
            f"{decode(field, StringType(), path)} AS {name}"
            for name, path in paths.items()
        ]
    return exprs


def imported_table(spark: SparkSession, path: str) -> Table:
    """Return the table of typed daily rows imported from documents."""
    return Table(spark, path, f"{schemas.HISTORY_SCHEMA}, {schemas.PARSED_SCHEMA}")


def load_documents(folder: str, table: Table) -> None:
    """Append a folder of documents to a table, unless that folder was already loaded."""
    table.append(read_documents(table.spark, folder), BatchId(folder))


def describe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its ID, its field names and the JSON types of both union fields."""
    type_exprs = []
    for field in OBJECT_FIELDS:
        value = f"members['{field}']"
        type_exprs.append(
            f"if({value} IS NULL, 'absent', {json_type(value)}) AS {field}_kind"
        )
    return (
        spark.read.text(folder)
        .withColumn("members", F.parse_json("value").cast("map<string, variant>"))
        .selectExpr(
            "string(members['_id']) AS _id",
            "value AS document",
            "array_join(sort_array(map_keys(members)), ',') AS field_names",
            *type_exprs,
        )
    )
