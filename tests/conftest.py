import os

import pytest

from tagloom.session import build_session
from tests import building, odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Retain every action's query plan, in simple format, for tests that inspect plans.
        "spark.sql.ui.retainedExecutions": "4000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("tagloom-tests", "local[*]", settings)
    yield session
    session.stop()


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return building.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return building.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    """Return a temporary output path for a job."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces large-data code paths: no broadcasts, low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.tagloom.broadcastBytes", "0")
    session.conf.set("spark.tagloom.minHotRows", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
