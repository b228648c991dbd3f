"""Shared Spark session and estate dataset fixtures."""

import os
from pathlib import Path

import pytest

from changewarden.session import build_session
from changewarden.storage.folders import Location
from tests.awkward_estate import generate_edge_case_tables
from tests.estates import write_estate
from tests.stopping import create_or_stop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a half-hour UTC offset with DST: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_session(spark):
    """Return a session that distributes even small inputs across tasks to simulate a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create", create_or_stop)
        yield


@pytest.fixture(scope="module")
def shared_folder(tmp_path_factory) -> Path:
    """Return a directory in which concurrent test cases create their own subdirectories."""
    return tmp_path_factory.mktemp("cases")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_estate(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_estate(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def estate(spark, tmp_path):
    """Return a function that appends rows to a per-test estate dataset and returns its path."""
    return lambda **tables: write_estate(tmp_path / "estate", **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
