"""Shared pytest fixtures for the Spark session and input tables."""

import itertools
import os

import pytest

from hoopline.session import build_session
from tests.builders import changed_settings, write_inputs


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test runs are too short to benefit from the JVM's optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture
def inputs(tmp_path):
    """Write input tables, given by name as lists of dicts, to a new folder and return its path."""
    counter = itertools.count()
    return lambda **tables: write_inputs(tmp_path / f"inputs-{next(counter)}", tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that tiny shuffles use several partitions, as on large data."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings):
        yield
