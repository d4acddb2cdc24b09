import os

import pytest


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
