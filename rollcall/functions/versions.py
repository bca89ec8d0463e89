"""Release lines: the ``major.minor`` part of a version string, ordered numerically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_PATTERN = "[0-9]{1,4}[.][0-9]{1,4}"
_MINORS_PER_MAJOR = 10_000


def has_release_line(version: str) -> Column:
    """Check whether the version string contains a release line."""
    return F.col(version).rlike(_LINE_PATTERN)


def release_line(version: str) -> Column:
    """Encode the first ``major.minor`` as an integer, so 3.10 sorts above 3.9; null if absent."""
    line_sql = f"regexp_extract({version}, '{_LINE_PATTERN}', 0)"
    major, minor = (
        f"try_cast(substring_index({line_sql}, '.', {index}) AS INT)"
        for index in (1, -1)
    )
    return F.expr(f"{major} * {_MINORS_PER_MAJOR} + {minor}")


def format_release_line(line: str) -> Column:
    """Format a :func:`release_line` integer as a string such as ``3.10``."""
    return F.expr(
        f"concat({line} div {_MINORS_PER_MAJOR}, '.', {line} % {_MINORS_PER_MAJOR})"
    )
