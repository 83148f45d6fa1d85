from __future__ import annotations

import os
import tempfile

import pytest

from millrace.session import get_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = get_session("millrace-tests", master="local[*]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's written tables."""
    return str(tmp_path)


def pytest_report_header(config):
    return f"TEST_DATA_DIR={os.environ.get('TEST_DATA_DIR')}"
