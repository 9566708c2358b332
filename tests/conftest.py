import os

import pytest

from tickstream.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app_name="tickstream-tests")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
