import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tripcarbon.session import build_session
from tripcarbon.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # On small inputs, the JVM's optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def small_batches(settings):
    """Reduce the Arrow batch size so that tasks send multiple batches to Python, as large tasks do."""
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "25")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
