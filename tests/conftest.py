import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bookmart.sources.warehouse import Warehouse
from tests.helpers import settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse whose path needs URI escaping and contains glob metacharacters."""
    return Warehouse(spark, str(tmp_path / "ware house [1] 5%+"))


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable partition coalescing and auto-broadcast joins to mimic a cluster on small inputs."""
    cluster_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, cluster_conf):
        yield
