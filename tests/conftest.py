import os
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, HERE)
sys.path.insert(0, os.path.dirname(HERE))

from spark_session import make_session


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()
