"""Explicit schemas for the inputs and the daily table. Schema inference is never used."""

REPORTS_SCHEMA = """
    report_id BIGINT, rt TIMESTAMP, gid STRING, mv STRING,
    entries ARRAY<STRUCT<
        count: BIGINT,
        raw: STRUCT<
            driver: STRUCT<name: STRING, version: STRING>,
            os: STRUCT<type: STRING, name: STRING, architecture: STRING, version: STRING>,
            platform: STRING,
            application: STRUCT<name: STRING>>>>,
    landed_at TIMESTAMP
"""

# The report fields that loads read. JSON exports are validated against this schema.
EXPORTED_REPORTS_SCHEMA = """
    rt TIMESTAMP, gid STRING, mv STRING,
    entries ARRAY<STRUCT<
        count: BIGINT,
        raw: STRUCT<
            driver: STRUCT<name: STRING, version: STRING>,
            os: STRUCT<name: STRING, architecture: STRING, version: STRING>,
            platform: STRING>>>
"""

REPORT_LINES_SCHEMA = "line_id BIGINT, file_name STRING, json_text STRING"

CATALOG_SCHEMA = "d STRING, family STRING"

LOAD_REQUESTS_SCHEMA = """
    request_id BIGINT, requested_at TIMESTAMP, default_dates BOOLEAN,
    start_date STRING, end_date STRING
"""

# Daily rows written by a legacy loader: no parsed columns and no partition column.
HISTORY_SCHEMA = """
    _id STRING, d STRING, dv STRING, gid STRING, os STRING, osa STRING, p STRING, sv STRING,
    day INT, month INT, year INT, ts TIMESTAMP, c BIGINT
"""

PARSED_SCHEMA = """
    lver STRING, lver_java STRING, lver_scala STRING, fr STRING, fr_name STRING, fr_version STRING
"""

DAILY_SCHEMA = f"{HISTORY_SCHEMA}, {PARSED_SCHEMA}, parse_status STRING, dt DATE"

# Daily rows with the parsed columns computed at load time.
PARSED_HISTORY_SCHEMA = f"{HISTORY_SCHEMA.replace('_id STRING', 'row_id BIGINT')}, {PARSED_SCHEMA}, parse_status STRING"

OS_ALIASES_SCHEMA = "alias_id BIGINT, field STRING, spelling STRING, name STRING"

# Daily totals with the full grouping key. Upsert targets need the OS version in the merge key.
TOTALS_SCHEMA = """
    dt DATE, d STRING, dv STRING, gid STRING, os STRING, osa STRING, osv STRING, p STRING,
    sv STRING, ts TIMESTAMP, c BIGINT
"""

KEYED_DAILY_SCHEMA = f"{TOTALS_SCHEMA}, {PARSED_SCHEMA}, parse_status STRING"
