"""Extend the catalog with wrapper libraries, which append their name to the base driver name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.catalog import DriverCatalog
from rollcall.day_range import DayRange
from rollcall.operators.handshakes import explode_entries
from rollcall.operators.rollup import roll_up
from rollcall.plans.loads import id_salt
from rollcall.session import materialize
from rollcall.sources.table import BatchId, Table

EXTENDED_CATALOG_SCHEMA = f"{schemas.CATALOG_SCHEMA}, base_name STRING"


def catalog_table(spark: SparkSession, path: str) -> Table:
    """Return the catalog table. ``base_name`` is a wrapper's base driver, and null otherwise."""
    return Table(spark, path, EXTENDED_CATALOG_SCHEMA)


def store_catalog(catalog: DriverCatalog, stored_catalog: Table) -> None:
    """Initialize the stored catalog from ``catalog``, overwriting any existing rows."""
    stored_catalog.replace(
        catalog.table.withColumn("base_name", F.lit(None).cast("string"))
    )


def find_wrappers(reports: DataFrame, known_drivers: DataFrame) -> DataFrame:
    """Find unknown driver names that start with a known name followed by ``|`` or `` / ``.

    The longest matching prefix determines ``base_name`` and ``family``. Prefixes are generated
    only at the lengths of known names and are matched with an equi-join.
    """
    name_lengths = known_drivers.agg(F.collect_set(F.length("d"))).scalar()
    prefix_lengths = (
        "filter(lengths, n -> substr(d, n + 1, 1) = '|' OR substr(d, n + 1, 3) = ' / ')"
    )
    return (
        explode_entries(reports, "d")
        .select("d")
        .distinct()
        .join(known_drivers, "d", "left_anti")
        .withColumn("lengths", name_lengths)
        .selectExpr("d", f"explode({prefix_lengths}) AS cut")
        .withColumn("base_name", F.left("d", "cut"))
        .join(known_drivers.selectExpr("d AS base_name", "family"), "base_name")
        .groupBy("d")
        .agg(
            *(
                F.max_by(column, "cut").alias(column)
                for column in ("family", "base_name")
            )
        )
    )


def load_wrappers(
    reports: DataFrame, stored_catalog: Table, table: Table, window: DayRange
) -> None:
    """Add wrappers found in the reports to the catalog and append their rollup for the window.

    Rows for previously known drivers are left untouched. The catalog is updated last, so an
    interrupted job can be rerun without duplicating rows.
    """
    wrappers = materialize(find_wrappers(reports, stored_catalog.read()), "wrappers")
    rows = roll_up(reports, DriverCatalog(wrappers), window, id_salt(table, window))
    table.append(
        rows,
        BatchId(stored_catalog.path, stored_catalog.read().count()),
        clustered=True,
    )
    stored_catalog.append(wrappers)
