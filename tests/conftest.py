import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from corpdesk.session import build_session

    session = build_session(master="local[8]", shuffle_partitions=8, app="corpdesk-tests")
    yield session
    session.stop()
