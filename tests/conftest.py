import os

import pytest

from logtally.operators.spreading import BROADCAST_LIMIT_SETTING
from logtally.session import CHECKPOINT_DIR_KEY, build_session
from logtally.sources.tables import MAX_BATCH_BYTES_KEY, SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.support import LogFixture, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("logtally tests", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that simulates large inputs: no broadcast joins and one batch per file.

    It uses a time zone with a fractional offset and DST, since results must not depend on the zone.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set(MAX_BATCH_BYTES_KEY, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    return session


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture
def folder(tmp_path):
    """Return a path that does not exist yet, for a job's checkpoint and tables."""
    return str(tmp_path / "job")


@pytest.fixture
def inbox(spark, tmp_path):
    return LogFixture(spark, tmp_path / "inbox")
