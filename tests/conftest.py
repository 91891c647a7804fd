import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(sf: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, below $TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from kvarn.session import local_session

    session = local_session(8, shuffle_partitions=8, app="kvarn-tests")
    yield session


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")
