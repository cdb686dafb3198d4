import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests import naive
from tests.support import SMALL_LIMITS, configured
from tests.town import build_sample_tables, write_tables
from tripgrid.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            # Fail any test that runs an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The synthetic town has trips in this time zone's DST gap; results must not be affected.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Set Spark options or library settings for one test."""
    with ExitStack() as stack:
        yield lambda options: stack.enter_context(configured(spark, options))


@pytest.fixture
def cut_small(configure):
    configure(SMALL_LIMITS)


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def town_rows():
    return build_sample_tables()


@pytest.fixture(scope="session")
def town(town_rows, tmp_path_factory):
    """Write the synthetic town tables and return their data directory."""
    return write_tables(tmp_path_factory.mktemp("town"), **town_rows)


@pytest.fixture(scope="session")
def town_trips(town_rows):
    return naive.trips(town_rows["gps_fixes"])
