import os

import pytest


@pytest.fixture(scope="session")
def data_root_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
