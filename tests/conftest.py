import os
import tempfile

import pytest

from starforge.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="starforge-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="starforge-test-")


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]
