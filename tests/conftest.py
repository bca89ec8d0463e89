"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rollcall.catalog import DriverCatalog
from rollcall.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_dataset

# Test jobs are too short to benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def catalog(spark):
    return DriverCatalog.of(spark)


@pytest.fixture(scope="session")
def sample_data():
    """Return a function that maps a scale factor to its sample dataset path."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], f"sf{scale}"))


@pytest.fixture(scope="session")
def small_data(sample_data):
    return sample_data("0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    """Write a dataset with a driver catalog and load requests but no telemetry."""
    tables = {
        name: generate_edge_case_tables()[name]
        for name in ("driver_catalog", "load_requests")
    }
    return write_dataset(tmp_path_factory.mktemp("empty"), **tables)
