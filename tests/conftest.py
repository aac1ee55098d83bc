import os
from pathlib import Path

import pytest

from courtcast.operators.slices import MIN_SLICE_ROWS_SETTING
from courtcast.session import get_or_create_session
from tests import made_up
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture
def thin_slices(spark):
    """Lower the skew threshold so that keys with more than a few dozen rows count as hot keys."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "12"}):
        yield
