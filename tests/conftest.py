import os
import tempfile

import pytest

from dataward.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A fresh shared folder per test run; tests are the one place that sets it.
    shared = tempfile.mkdtemp(prefix="dataward-tests-", dir="/tmp")
    session = build_session(
        "dataward-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": shared,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    """The smallest scale (about 6,000 lineitem rows)."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return f"{data_root}/odd"
