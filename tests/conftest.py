from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logloom.plans.logs import Logs
from logloom.session import build_session
from logloom.storage.tables import Warehouse
from tests.builders import write_landing

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use an unusual UTC offset to verify that no result depends on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Allow one retry per task, so failed tasks are retried as they would be on a cluster.
    session = build_session("local[*,2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    """Return the path to a sample dataset with one week of logs."""
    return str(data_root / "sf0.01")


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> Callable[..., Logs]:
    """Return a factory that builds a landing folder from lists of rows. Omitted tables are empty."""
    folder_ids = count()
    return lambda **tables: Logs(
        spark, write_landing(tmp_path / f"landing{next(folder_ids)}", tables)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session config for the duration of a test."""
    with ExitStack() as cleanup:

        def set_conf(name: str, value: str) -> None:
            if (previous_value := spark.conf.get(name, None)) is None:
                cleanup.callback(spark.conf.unset, name)
            else:
                cleanup.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)

        yield set_conf
