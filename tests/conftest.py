import os

import pytest

from shoplens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "shoplens-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"})
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.01")
