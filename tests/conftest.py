import os
from pathlib import Path

import pytest

from equilake.operators.skew import MAX_GROUP_ROWS, TASK_ROWS
from equilake.session import build_session, default_settings
from equilake.sources.feeds import Feeds
from equilake.sources.warehouse import Warehouse
from tests.builders import write_feeds
from tests.damage import write_corrupted_copy


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def damaged_dir(sample_dir, tmp_path_factory) -> str:
    """Copy the sample feeds, adding many more dirty records and heavy skew on one security."""
    return write_corrupted_copy(sample_dir, tmp_path_factory.mktemp("damaged"))


@pytest.fixture
def land(spark, tmp_path_factory):
    """Return a factory that writes rows to a new feed directory, leaving omitted feeds empty."""
    return lambda **rows: Feeds(
        spark, write_feeds(tmp_path_factory.mktemp("feeds"), **rows)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def group_limit(spark):
    """Return a context manager factory that sets the maximum group size for a single task."""
    return lambda max_rows: default_settings(spark, {MAX_GROUP_ROWS: str(max_rows)})


@pytest.fixture
def task_limit(spark):
    """Return a context manager factory that sets the approximate number of rows per task."""
    return lambda target_rows: default_settings(spark, {TASK_ROWS: str(target_rows)})
