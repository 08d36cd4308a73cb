import os
import tempfile

import pytest

from ebbflow.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ebbflow-tests-")
    session = build_session(
        "local[4]",
        "ebbflow-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="ebbflow-run-")


@pytest.fixture(scope="session")
def odd():
    """Small tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder
