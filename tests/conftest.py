import os
import tempfile

import pytest

from termsim.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app_name="termsim-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termsim-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    folder = os.environ["TEST_DATA_DIR"]
    return folder


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="termsim-test-")
