from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import HOT_KEY_ROWS, write_edge_case_shop
from tests.support import write_tables
from touchledger.operators.skew import HOT_KEY_ROWS_SETTING
from touchledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Reduce per-job overhead, since the suite runs thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.buffer.pageSize": "1m",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("touchledger tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_shop() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_keys_are_hot(spark):
    spark.conf.set(HOT_KEY_ROWS_SETTING, HOT_KEY_ROWS)
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture(params=["small_shop", "awkward_shop"])
def shop(request) -> str:
    """Parametrize over the sample dataset and the edge-case dataset with hot keys."""
    if request.param == "awkward_shop":
        request.getfixturevalue("small_keys_are_hot")
    return request.getfixturevalue(request.param)
