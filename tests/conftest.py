"""Shared fixtures for the Spark session and the input and output directories."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_rows import edge_case_tables
from tests.support import append_input_tables, sample_data_dir
from tripcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving time. Results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables, each extended with edge-case rows."""
    data_dir = tmp_path_factory.mktemp("sample")
    for name, edge_case_rows in edge_case_tables().items():
        rows = (
            pq.read_table(
                Path(sample_data_dir("sf0.001"), f"{name}.parquet")
            ).to_pylist()
            + edge_case_rows
        )
        for part in range(3):
            append_input_tables(data_dir, **{name: rows[part::3]})
    return str(data_dir)


@pytest.fixture
def inputs(tmp_path) -> Path:
    """Return an unused directory path for a test's own input tables."""
    return tmp_path / "inputs"


@pytest.fixture
def output(tmp_path) -> str:
    """Return an unused output path."""
    return str(tmp_path / "output")
