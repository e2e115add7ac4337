import os
from pathlib import Path

import pytest

from tests import odd_rows
from tests.support import SAVED_MODEL_TABLES, read_rows, write_rows
from wardline.session import build_session


def _input_data_dir(scale_factor: str) -> str:
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(root_dir, scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Deliberately far from UTC to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The tables are so small that the JVM's optimizing compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _input_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Dataset large enough to train a network and for sketches to return approximate results."""
    return _input_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """Sample tables split across two files each, plus a third file of edge-case rows."""
    dataset_dir = tmp_path_factory.mktemp("odd")
    for table, edge_case_rows in odd_rows.ROWS_BY_TABLE.items():
        rows = read_rows(sample_dir, table)
        for part in (rows[1::2], rows[::2], edge_case_rows):
            write_rows(dataset_dir, table, part)
    for table in SAVED_MODEL_TABLES:
        write_rows(dataset_dir, table, read_rows(sample_dir, table)[::-1])
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    """Dataset in which all tables are empty except those of the saved model."""
    dataset_dir = tmp_path_factory.mktemp("empty")
    for table in odd_rows.ROWS_BY_TABLE:
        write_rows(dataset_dir, table, [])
    for table in SAVED_MODEL_TABLES:
        write_rows(dataset_dir, table, read_rows(sample_dir, table))
    return str(dataset_dir)


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Temporary directory for input tables written by the test."""
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
