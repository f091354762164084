import os
from pathlib import Path

import pytest

from marketmart.runtime import build_session
from marketmart.sources.warehouse import Warehouse
from tests.odd_data import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session", params=["odd", "sample"])
def data_dir(request, odd_dir, sample_data) -> str:
    """Parametrize a test over the edge-case tables and a realistic sample dataset."""
    return odd_dir if request.param == "odd" else str(sample_data / "sf0.01")
