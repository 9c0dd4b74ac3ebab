from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import messy
from tests.support import read_table, write_dataset
from tripweave.operators.skew import MAX_GROUP_ROWS_SETTING
from tripweave.schemas import SCHEMAS
from tripweave.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session", autouse=True)
def no_retry_delay():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tripweave.plans.weekly.sleep", lambda seconds: None)
        yield


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """A session that simulates large inputs: broadcasts are off and most groups count as skewed."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "6")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """A session that plans shuffle joins, as if the dimension tables were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample datasets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def mixed(data_dir, tmp_path_factory) -> str:
    """The smallest dataset combined with edge-case rows."""
    edge_case_tables = messy.tables()
    tables = {
        name: read_table(data_dir / "sf0.001", name) + edge_case_tables[name]
        for name in SCHEMAS
    }
    return write_dataset(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def odd_only(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd_only"), **messy.tables())
