"""Shared fixtures for the Spark session, input tables, and forcing large-data code paths."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pyarrow as pa
import pytest

from namesake.queries.intake_sql import CELL_DATE, HEADER_PROMOTE
from namesake.schemas import REGISTRY_FIELDS
from namesake.session import build_session

# Fixed partition counts keep test behavior independent of the number of cores.
TEST_SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "4g",
    # Disable the C2 JIT compiler, whose overhead outweighs its benefit for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps use the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session("local[*]", TEST_SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")
