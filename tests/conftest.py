import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from peerlens.session import build_session
from peerlens.storage.store import Store
from tests.support.awkward import write_edge_case_datasets
from tests.support.results import connect


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which queries are checked",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", settings | {"spark.driver.memory": "3g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_dir(pytestconfig: pytest.Config) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--dataset")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(getattr(request, "param", "given_dir"))


@pytest.fixture(scope="module")
def duck(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with connect(data_dir) as connection:
        yield connection


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
