import tempfile

import pytest

from compare import data_root
from storeline.session import get_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = get_session(
        master="local[8]",
        app="storeline-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")
