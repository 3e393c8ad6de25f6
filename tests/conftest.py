"""Shared fixtures for Spark sessions, test data directories and small DataFrames."""

from __future__ import annotations

import os
import uuid
from functools import partial

import pytest

from tallyloom.frames import small_table
from tallyloom.session import get_session
from tests.awkward_tables import make_edge_case_tables, write_tables

# The tests run thousands of tiny jobs, so task startup and code compilation dominate the runtime.
SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}
# Thresholds low enough that a few dozen rows exercise the code paths for skewed keys and very large groups.
TINY_LIMITS = {
    "sliceRows": 7,
    "cellRows": 8,
    "shardRows": 10,
    "tileRows": 12,
    "broadcastRows": 2,
}


def get_data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Create a second session with low row thresholds and a time zone that observes DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    for name, value in TINY_LIMITS.items():
        session.conf.set(f"spark.tallyloom.{name}", value)
    return session


@pytest.fixture(params=["spark", "cramped"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def mount(spark):
    """Return a function that mounts a local directory at a ViewFS URI that only Hadoop file systems can open."""

    def mount_directory(local_dir) -> str:
        mount_table = f"test{uuid.uuid4().hex}"
        spark._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.{mount_table}.link./mounted", f"file://{local_dir}"
        )
        return f"viewfs://{mount_table}/mounted"

    return mount_directory


@pytest.fixture(scope="session")
def tiny_data():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    (data_dir / "pages.csv").write_text("page_id,url,html\n")
    return write_tables(data_dir, dict.fromkeys(make_edge_case_tables(), []))
