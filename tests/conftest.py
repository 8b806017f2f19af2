import os
import tempfile

import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    from tests.oracle import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from tests.oracle import data_dir

    return data_dir("odd")
