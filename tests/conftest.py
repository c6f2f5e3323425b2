import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tallyhouse.session import get_session
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_TABLE_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one with DST and a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the path to the realistic sample tables."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir):
    """Return the path to a dataset 10x the sample size, for measurements that need more rows."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Generate small edge-case tables with many nulls, ties and duplicates, and one skewed key."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_TABLE_CONF)
