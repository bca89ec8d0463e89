"""Catalog of supported client drivers and the families that select their platform parsing rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.session import literal_frame

# Driver names exactly as clients send them in the handshake, mapped to their platform family.
DEFAULT_FAMILIES = {
    "mgo": "none",
    "mongo-csharp-driver": "dotnet",
    "mongo-go-driver": "go",
    "mongo-java-driver": "java",
    "mongo-java-driver|mongo-java-driver-reactivestreams": "java",
    "mongo-java-driver|mongo-java-driver-rx": "java",
    "mongo-java-driver|mongo-scala-driver": "scala",
    "mongo-ruby-driver": "ruby",
    "mongo-rust-driver-prototype": "none",
    "mongoc": "none",
    "mongoc / ext-mongodb:HHVM": "none",
    "mongoc / ext-mongodb:PHP": "none",
    "mongoc / mongocxx": "none",
    "mongoc / MongoSwift": "none",
    "MongoDB Perl Driver": "perl",
    "MongoKitten": "none",
    "nodejs": "node",
    "nodejs-core": "node",
    "PyMongo": "python",
    "PyMongo|Motor": "python",
}

MAX_INLINE_NAMES = 1000


class DriverCatalog:
    """Lookup table from unique driver name ``d`` to ``family``, for filtering and enriching rows.

    A few drivers account for most traffic, so shuffling by name is heavily skewed. A catalog of up
    to ``max_inline`` names is therefore inlined as literals in the plan. A larger one is joined.
    """

    def __init__(self, table: DataFrame, max_inline: int = MAX_INLINE_NAMES):
        self.table = table.select("d", "family")
        head_rows = self.table.take(max_inline + 1)
        self._inline = len(head_rows) <= max_inline
        self._names: dict[str, list[str]] = defaultdict(list)
        for name, family in head_rows:
            self._names[family].append(name)

    @classmethod
    def of(
        cls, spark: SparkSession, families: Mapping[str, str] = DEFAULT_FAMILIES
    ) -> DriverCatalog:
        """Build a catalog from a mapping of driver names to families."""
        return cls(literal_frame(spark, families.items(), schemas.CATALOG_SCHEMA))

    def keep_known(self, df: DataFrame, *families: str) -> DataFrame:
        """Filter to rows whose driver is in the catalog, restricted to ``families`` if given."""
        if not self._inline:
            drivers = (
                self.table.filter(F.col("family").isin(*families))
                if families
                else self.table
            )
            return df.join(drivers, "d", "left_semi").select(*df.columns)
        names = [
            name
            for family in families or self._names
            for name in self._names.get(family, ())
        ]
        return df.filter(_build_name_predicate(names))

    def with_family(self, df: DataFrame) -> DataFrame:
        """Add a ``family`` column, which is null for drivers not in the catalog."""
        if not self._inline:
            return df.join(self.table, "d", "left").select(*df.columns, "family")
        when_clauses = " ".join(
            f"WHEN {_build_name_predicate(names)} THEN {_sql_string_literal(family)}"
            for family, names in self._names.items()
        )
        family_sql = f"CASE WHEN d IS NULL THEN string(NULL) {when_clauses} END"
        # As a plain column, the lookup would be inlined into every branch of a downstream filter
        # on a parsed value. The generator acts as an optimizer barrier.
        return df.withColumn("family", F.expr(f"explode(array({family_sql}))"))


def _sql_string_literal(value: str) -> str:
    """Build a hex-encoded string literal so that names from the feed cannot inject SQL."""
    return f"string(X'{value.encode().hex()}')"


def _build_name_predicate(names: list[str]) -> str:
    return f"d IN ({', '.join(map(_sql_string_literal, names))})" if names else "false"
