"""Shared fixtures for the Spark session and the test input directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.awkward import write_edge_case_inputs
from tests.support import write_inputs
from tradeloom.operators.reshape import literal_table
from tradeloom.session import build_session
from tradeloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir}",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return a function that maps a scale factor to its sample data directory."""
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample(data_dir):
    """Directory of the sample tables at the smallest scale factor."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Directory of small input tables covering edge cases and malformed data."""
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Directory of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows.

    A non-tuple value is treated as a single-column row.
    """

    def create_df(schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return literal_table(spark, rows, StructType.fromDDL(schema))

    return create_df
