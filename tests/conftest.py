import os
import tempfile
import uuid

import pytest

from vatledger.session import build_session, work_root


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 ledgers (required setting)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="vatledger-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vatledger-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small ledger with nulls, repeated rows and repeated keys, beside the scale folders."""
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


@pytest.fixture()
def work_dir(spark) -> str:
    """A fresh folder for one test's stream state, below the shared checkpoint folder."""
    return os.path.join(work_root(spark), "tests", uuid.uuid4().hex)
