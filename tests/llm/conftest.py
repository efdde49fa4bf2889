import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="strata-tests", shuffle_partitions=8, extra_conf={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="strata-tests-", dir="/tmp"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return os.path.join(root, "sf0.001")
