"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tallymill.session import build_session
from tests import awkward_data
from tests.helpers import DATA_SETS, STRESS_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallymill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def strained(spark):
    with settings(spark, STRESS_CONF):
        yield


@pytest.fixture(params=DATA_SETS)
def data_dir(request, spark):
    """Yield each dataset's directory with its Spark config applied."""
    with settings(spark, DATA_SETS[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")
