"""Shared SparkSession and dataset fixtures."""

import os
from contextlib import contextmanager

import pytest

from nearshelf.session import (
    MAX_BROADCAST_BYTES,
    MAX_TASK_ROWS,
    MAX_TILE_ROWS,
    start_session,
)
from nearshelf.sources.tables import LIST_CENTROIDS, SAVED_QUERIES
from tests.awkward_tables import ALL_TABLES, write_edge_case_tables
from tests.support import read_rows, write_rows


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone. The edge-case tables use an hour in this zone's DST gap.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the test tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir():
    """Return the dataset with extra nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    if not os.path.isdir(get_test_data_dir("odd")):
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return get_test_data_dir("odd")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    """Create a dataset in which all tables are empty except the saved queries and centroids."""
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for table in ALL_TABLES:
        write_rows(
            output_dir,
            table,
            (
                read_rows(small_dir, table)
                if table in (SAVED_QUERIES, LIST_CENTROIDS)
                else []
            ),
        )
    return output_dir


@pytest.fixture(scope="session")
def limits(spark):
    """Return a context manager that overrides size limits so small tables exercise the large-table code paths."""

    @contextmanager
    def override_limits(
        broadcast_bytes=MAX_BROADCAST_BYTES.default,
        task_rows=MAX_TASK_ROWS.default,
        tile_rows=MAX_TILE_ROWS.default,
    ):
        overrides = {
            MAX_BROADCAST_BYTES: broadcast_bytes,
            MAX_TASK_ROWS: task_rows,
            MAX_TILE_ROWS: tile_rows,
        }
        for limit, value in overrides.items():
            spark.conf.set(limit.setting, value)
        try:
            yield
        finally:
            for limit in overrides:
                spark.conf.unset(limit.setting)

    return override_limits
