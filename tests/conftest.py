import os

import pytest
from pyspark.sql import SparkSession

from tests import markets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_market() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_market() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def damaged_market() -> str:
    """Path to a copy of the larger market dataset with nulls, duplicate rows and duplicate keys."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is not there")
    return data_dir


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    return markets.write_market(
        tmp_path_factory.mktemp("odd"), **markets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    return markets.write_market(tmp_path_factory.mktemp("empty"))
