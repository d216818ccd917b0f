import os
import tempfile

import pytest

from chainframe.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="chainframe-tests-")
    session = local_session(cores=8, shuffle_partitions=8, app="chainframe-tests", checkpoint_dir=work)
    yield session
    session.stop()


@pytest.fixture()
def run_dir(tmp_path) -> str:
    return str(tmp_path)
