import os

import pytest

from tests.awkward_shop import write_edge_case_dataset
from tests.building import LARGE_SCALE_CONF, write_table
from tillmark.session import build_session, session_settings
from tillmark.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    # The suite runs thousands of jobs, so limit the Spark UI history retained on the heap.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.tillmark.statePartitions": "4",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward-shop")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-shop")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def shop(spark, tmp_path_factory):
    """Return a factory that writes tables, given as lists of dicts, and returns their directory."""

    def write_tables(**tables: list[dict]) -> str:
        data_dir = tmp_path_factory.mktemp("shop")
        for name, rows in tables.items():
            write_table(data_dir, name, rows)
        return str(data_dir)

    return write_tables
