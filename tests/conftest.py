import os
import tempfile

import pytest

from aircast.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a local scratch folder stands in for the shared one.
    scratch = tempfile.mkdtemp(prefix="aircast-test-", dir="/tmp")
    session = build_session("local[8]", "aircast-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    # Use the configured shared folder; only a session without one gets the scratch folder.
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
