import os

import pytest
from pyspark.sql import SparkSession

from linkloom.session import (
    BROADCAST_BYTES,
    CODE_BITS,
    HOT_KEY_ROWS,
    HUB_LINKS,
    LONG_COLUMN_CELLS,
    LOOKUP_BYTES,
    build_session,
)
from tests import samples

# The tests run thousands of tiny jobs, so tune for low per-job overhead.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    with build_session("linkloom tests", "local[*]", TEST_SPARK_CONF) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session with low thresholds, so small inputs exercise the code paths for large and skewed data."""
    session = spark.newSession()
    settings = {
        HOT_KEY_ROWS: 6,
        BROADCAST_BYTES: 0,
        LONG_COLUMN_CELLS: 30,
        HUB_LINKS: 4,
        CODE_BITS: 7,
    }
    for name, value in {
        **settings,
        LOOKUP_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def in_blocks(spark, monkeypatch) -> SparkSession:
    """A session that partitions a few thousand links into several blocks and treats nodes with a few hundred as hubs."""
    monkeypatch.setattr("linkloom.session.MIN_TASK_ROWS", 1000)
    session = spark.newSession()
    for name, value in {
        HOT_KEY_ROWS: 200,
        BROADCAST_BYTES: 0,
        LONG_COLUMN_CELLS: 1000,
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})
