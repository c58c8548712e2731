"""Fixtures shared by all tests."""

import pytest

from tastescope.session import build_session
from tastescope.sources.schemas import TABLES
from tests.odd_tables import EDGE_CASE_ROWS, write_tables

# The tests run thousands of tiny jobs, so compilation time dominates execution time.
FAST_COMPILATION_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a daylight saving time zone to expose time-zone-dependent results."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[*]", conf | FAST_COMPILATION_CONF) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a data directory whose tables contain a few edge-case rows."""
    return write_tables(spark, tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a data directory of empty tables."""
    return write_tables(
        spark, tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, [])
    )
