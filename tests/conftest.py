import os
from pathlib import Path

import pytest

from shelflife import Warehouse, build_session
from tests.builders import write_warehouse
from tests.odd_rows import generate_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a time zone far from UTC to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the metadata of a sample warehouse with 700 tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write a small warehouse with many nulls, duplicates, ties and edge-case names."""
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_warehouse(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Write a warehouse whose inputs are all empty."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory that builds a ``Warehouse`` from lists of rows keyed by input name."""

    def make_warehouse(**inputs: list[dict]) -> Warehouse:
        return Warehouse(
            spark, write_warehouse(tmp_path_factory.mktemp("inputs"), **inputs)
        )

    return make_warehouse
