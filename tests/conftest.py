"""Shared test fixtures. `TEST_DATA_DIR` points to the parent directory of the sample datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cartwake.session import build_session
from cartwake.sources.lake import Lake
from tests.awkward import awkward_tables
from tests.building import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # `count_shuffled_rows` looks up every stage of a job, but Spark retains only 1,000 stages by default.
        "spark.ui.retainedStages": "50000",
        "spark.log.level": "ERROR",
        # Dates must be in UTC regardless of the session time zone, so use a non-UTC zone to expose any dependence on it.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    with build_session("local[*, 2]", spark_conf) as session:
        yield session


@pytest.fixture(scope="session")
def samples() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples: str) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(samples: str) -> str:
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
