import os
import tempfile

import pytest

from squall.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="squall-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=scratch + "/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
