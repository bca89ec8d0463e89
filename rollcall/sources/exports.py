"""Read, validate and ingest raw reports from JSON Lines export files."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rollcall import schemas
from rollcall.functions.dates import utc_day
from rollcall.functions.json_fallback import extract_declared_fields, looks_like_object
from rollcall.functions.json_values import (
    ROOT_PATH,
    cast,
    conforms_to_schema,
    decode,
    conforms_fast_path,
    bind_json_object,
)
from rollcall.session import cached, materialize, on_all_cores
from rollcall.sources.table import BatchId, Table

log = logging.getLogger(__name__)

INGESTED_SCHEMA = (
    f"line_id BIGINT, file_name STRING, {schemas.EXPORTED_REPORTS_SCHEMA}, dt DATE"
)
QUARANTINE_SCHEMA = f"{schemas.REPORT_LINES_SCHEMA}, status STRING"

# Spark returns the file name URI-encoded. Escape plus signs so they are not decoded as spaces.
SOURCE_FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines of all export files in a folder."""
    return as_report_lines(spark.read.text(folder, recursiveFileLookup=True))


def as_report_lines(
    text_df: DataFrame, file_name: str = SOURCE_FILE_NAME_SQL
) -> DataFrame:
    """Project a batch or streaming text source to the report lines schema, with null line IDs."""
    return text_df.selectExpr(
        "bigint(NULL) line_id", f"{file_name} file_name", "value json_text"
    )


@contextmanager
def decoded_lines(lines: DataFrame, *, all_texts: bool = True) -> Iterator[DataFrame]:
    """Yield the lines with all parseable report fields and a validation ``status``.

    The status is the first match among ``not_json`` (not exactly one JSON object), ``bad_time``
    (``rt`` is not a valid timestamp), ``bad_type`` (a declared field has the wrong JSON type) and
    ``ok``. Extra fields are ignored, and duplicate keys resolve to the last value.

    Lines are parsed once and cached until the context exits. Only lines that Spark's parser
    rejects but that look like an object go through the Python fallback parser, also once.

    Keeping the raw text doubles the cache size. If ``all_texts`` is false, it is set to null for
    ``ok`` lines with a timestamp, since no load quarantines those.
    """
    with cached(_decode(on_all_cores(lines), "json_text", all_texts)) as decoded_df:
        needs_fallback = F.when(
            F.col("status") == "not_json", looks_like_object("json_text")
        )
        unparsed_df = decoded_df.filter(needs_fallback).select(lines.columns)
        # count() would populate the cache and then scan it. This counts while populating it.
        observation = Observation()
        unparsed_df.observe(observation, F.count("*").alias("n")).write.format(
            "noop"
        ).mode("append").save()
        if observation.get["n"] == 0:
            yield decoded_df
            return
        pruned_json = extract_declared_fields(
            F.col("json_text"), StructType.fromDDL(schemas.EXPORTED_REPORTS_SCHEMA)
        )
        reparsed_df = _decode(
            unparsed_df.withColumn("pruned", pruned_json), "pruned", all_texts
        )
        with cached(reparsed_df.drop("pruned")) as fallback_df:
            yield decoded_df.filter(~needs_fallback.eqNullSafe(True)).union(fallback_df)


def _decode(lines: DataFrame, json_col: str, all_texts: bool) -> DataFrame:
    status = """CASE
        WHEN content IS NULL THEN 'not_json'
        WHEN NOT time.fits THEN 'bad_time'
        WHEN NOT content.fits THEN 'bad_type'
        ELSE 'ok' END AS status"""
    # The generator blocks predicate pushdown, so downstream filters do not parse a line again.
    parsed_df = lines.selectExpr("*", f"inline(array({_parse_report(json_col)}))")
    decoded_df = parsed_df.selectExpr(
        *lines.columns, status, "time.value AS rt", "content.value.*"
    )
    text_if_invalid = F.expr("if(status != 'ok' OR rt IS NULL, json_text, NULL)")
    return (
        decoded_df if all_texts else decoded_df.withColumn("json_text", text_if_invalid)
    )


def parse_valid_reports(lines: DataFrame, quarantine: Table | None = None) -> DataFrame:
    """Parse the lines once and return the reports with status ``ok``, ready to load.

    Invalid lines are appended to ``quarantine``. If none is given, they raise ``ValueError`` so
    that a load never overwrites a day with partial data from a corrupt export.
    """
    text_if_rejected = F.when(F.col("status") != "ok", F.col("json_text"))
    with decoded_lines(lines) as parsed_df:
        decoded_df = materialize(
            parsed_df.withColumn("json_text", text_if_rejected), "decoded"
        )
    rejected_df = decoded_df.filter("status != 'ok'")
    if counts := dict(sorted(rejected_df.groupBy("status").count().collect())):
        if quarantine is None:
            raise ValueError(
                f"some lines cannot be loaded, and there is no quarantine: {counts}"
            )
        quarantine.append(rejected_df)
        log.warning("set lines aside in %s: %s", quarantine.path, counts)
    return decoded_df.filter("status = 'ok'")


def _parse_report(json_col: str) -> str:
    """Build SQL that parses ``time`` and ``content``, each to a ``value`` and a validity flag."""
    schema = StructType.fromDDL(schemas.EXPORTED_REPORTS_SCHEMA)
    content_type = StructType([field for field in schema if field.name != "rt"])

    def decode_and_validate(data_type: DataType, path: str) -> str:
        value = decode("report", data_type, path)
        is_valid = conforms_to_schema("report", data_type, path)
        return f"struct({value} AS value, {is_valid} AS fits)"

    # Nearly all lines take the fast path. Only the rest are validated field by field.
    content_sql = f"""if({conforms_fast_path("report", content_type)},
        struct({cast("report", content_type, ROOT_PATH)} AS value, true AS fits),
        {decode_and_validate(content_type, ROOT_PATH)})"""
    time_sql = decode_and_validate(schema["rt"].dataType, f"{ROOT_PATH}.rt")
    return bind_json_object(
        json_col, "report", f"struct({time_sql} AS time, {content_sql} AS content)"
    )


def with_entry_totals(reports_df: DataFrame) -> DataFrame:
    """Add each report's ``n_entries`` and ``connections``, without filtering by driver."""
    counts = "coalesce(entries.count, array())"
    return reports_df.selectExpr(
        "*",
        f"size({counts}) AS n_entries",
        f"aggregate({counts}, 0L, (sum, n) -> try_add(sum, coalesce(n, 0))) AS connections",
    )


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected lines, with their source file, raw text and status."""
    return Table(spark, path, QUARANTINE_SCHEMA)


@dataclass(frozen=True)
class IngestTables:
    """Ingestion targets: a typed table of nested reports and a quarantine for invalid lines."""

    reports: Table
    quarantine: Table

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> IngestTables:
        """Return both tables in ``folder``. Reports are partitioned by day to allow pruning."""
        return cls(
            Table(spark, f"{folder}/reports", INGESTED_SCHEMA, partition_by="dt"),
            quarantine_table(spark, f"{folder}/quarantine"),
        )

    def store(self, decoded_df: DataFrame, batch: BatchId | None = None) -> None:
        """Append valid lines to the reports table and the rest to the quarantine table."""
        is_valid = F.col("status") == "ok"
        self.reports.accumulate(
            decoded_df.filter(is_valid).withColumn("dt", utc_day("rt")), batch
        )
        self.quarantine.accumulate(decoded_df.filter(~is_valid), batch)


def ingest_lines(
    lines: DataFrame, tables: IngestTables, batch: BatchId | None = None
) -> None:
    """Store lines that match the schema and quarantine the rest to avoid silent data loss."""
    with decoded_lines(lines) as decoded_df:
        tables.store(decoded_df, batch)
