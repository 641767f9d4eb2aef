import os
from pathlib import Path

import pytest

from clickloom.session import build_session
from clickloom.sources.store import Store
from clickloom.sources.stored_topics import ParquetSink
from clickloom.streaming.runs import StreamConfig
from tests import awkward
from tests.support import FakeTopic, write_dataset


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with a non-UTC time zone to expose time zone bugs. Failed tasks are retried once."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*,2]", {**spark_conf, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data set sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def feed(tmp_path):
    return FakeTopic(tmp_path / "topic")


@pytest.fixture
def sink(tmp_path):
    return ParquetSink(str(tmp_path / "sink"))


@pytest.fixture
def run(spark, tmp_path):
    return StreamConfig(spark, str(tmp_path / "progress"))
