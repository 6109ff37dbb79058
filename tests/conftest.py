"""Fixtures shared by all tests."""

import os
import threading
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfscope.session import build_session
from tests.support import awkward
from tests.support.inputs import write_inputs

SECONDS_BETWEEN_LOSSES = 0.4
MAX_LOSSES = 30


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a local non-UTC session to catch results that depend on the session time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a realistic input directory with a few thousand rows per large table."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small input directory in which nearly every row is an edge case."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input directory with exchange rates and otherwise empty tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_inputs(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes or overwrites input tables from rows keyed by table name."""
    return lambda **tables: write_inputs(tmp_path / "inputs", **tables)


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate shuffle data loss by periodically unregistering all map outputs during the test."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_map_outputs():
        for _ in range(MAX_LOSSES):
            if stop_event.wait(SECONDS_BETWEEN_LOSSES):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_map_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
