"""Per-family rules for parsing the language version and framework from a platform string.

A rule is a set of Spark SQL expressions over the column ``p``. Values are only trimmed or
normalized where a rule specifies it, so that new rows stay comparable with existing ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSED_COLUMNS = ("lver", "lver_java", "lver_scala", "fr", "fr_name", "fr_version")


@dataclass(frozen=True)
class PlatformRule:
    """SQL expressions for a family's parsed columns, plus a predicate for parse failures."""

    fails_when: str = "false"
    lver: str | None = None
    lver_java: str | None = None
    lver_scala: str | None = None
    fr: str | None = None
    fr_name: str | None = None
    fr_version: str | None = None


def _split_part_sql(position: int, separator: str, text: str = "p") -> str:
    # Unlike ``split`` and ``split_part``, this avoids compiling a regex for each row.
    return f"substring_index(substring_index({text}, '{separator}', {position}), '{separator}', -1)"


def _is_part_missing_sql(position: int, separator: str, text: str = "p") -> str:
    return f"substring_index({text}, '{separator}', {position - 1}) = {text}"


_RELEASE_LEVEL_PATTERN = r"\.(final|candidate)\.\p{Nd}"
_PIPES_TO_SLASHES_SQL = "replace(p, '|', '/')"
_HAS_MONGOID_SQL = "contains(p, 'mongoid')"

# Match one optional character, then words of ASCII letters that each end in a space. The leading
# lookaround prevents a match from starting mid-word. Together with the possessive quantifiers, it
# keeps matching time linear and stack usage constant on pathological input.
_WORD_SEQUENCE_PATTERN = r"(?!(?<=[a-zA-Z])[a-zA-Z])[^\n]?(?:[a-zA-Z]++ )++"

PLATFORM_RULES = {
    # CPython 3.11.4.final.0|asyncio
    "python": PlatformRule(
        lver=f"replace(regexp_replace({_split_part_sql(1, '|')}, r'{_RELEASE_LEVEL_PATTERN}', ''), ' ')",
        fr=f"if({_is_part_missing_sql(2, '|')}, NULL, replace({_split_part_sql(2, '|')}, ' '))",
    ),
    # Node.js v20.5.1, LE
    "node": PlatformRule(lver=_split_part_sql(1, ",", "replace(p, 'Node.js v')")),
    # go1.21.3
    "go": PlatformRule(lver="replace(p, 'go')"),
    # Java/Private Build/17.0.8+7
    "java": PlatformRule(
        fails_when=_is_part_missing_sql(3, "/"), lver=_split_part_sql(3, "/")
    ),
    # Java/Private Build/17.0.8+7|Scala/2.13.11
    "scala": PlatformRule(
        fails_when=_is_part_missing_sql(5, "/", _PIPES_TO_SLASHES_SQL),
        lver_java=_split_part_sql(3, "/", _PIPES_TO_SLASHES_SQL),
        lver_scala=_split_part_sql(5, "/", _PIPES_TO_SLASHES_SQL),
    ),
    # mongoid-8.0.2, 3.2.2, x86_64-linux; without Mongoid, the Ruby version comes first
    "ruby": PlatformRule(
        fails_when=f"{_HAS_MONGOID_SQL} AND {_is_part_missing_sql(2, ',')}",
        lver=f"if({_HAS_MONGOID_SQL}, {_split_part_sql(2, ',')}, {_split_part_sql(1, ',')})",
        fr=f"if({_HAS_MONGOID_SQL}, {_split_part_sql(1, ',')}, NULL)",
    ),
    # Perl v5.36.0 aarch64-linux
    "perl": PlatformRule(
        fails_when=_is_part_missing_sql(2, " "),
        lver=f"replace({_split_part_sql(2, ' ')}, 'v')",
    ),
    # .NET Framework 4.8.1
    "dotnet": PlatformRule(
        fails_when="NOT p RLIKE '[a-zA-Z] '",
        fr_name=f"rtrim(regexp_extract(p, r'{_WORD_SEQUENCE_PATTERN}', 0))",
        fr_version=_split_part_sql(
            1, " ", f"regexp_replace(p, r'{_WORD_SEQUENCE_PATTERN}', '')"
        ),
    ),
}


def platform_template(platform: str) -> Column:
    """Replace each hexadecimal or decimal number in the platform string with ``#``."""
    return F.regexp_replace(platform, "0x[0-9a-f]+|[0-9]+", "#")
