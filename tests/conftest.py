"""Shared Spark session and input dataset fixtures."""

import os

import pytest

from hearthstat.runtime import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from hearthstat.session import build_session
from tests.support import InputDataset, write_corrupted_copy, session_with


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Session with group size and broadcast limits low enough for a few rows to exceed them."""
    return session_with(spark, {MAX_GROUP_ROWS: 3, MAX_BROADCAST_BYTES: 0})


@pytest.fixture(scope="session", params=["spark", "cramped"])
def either(request):
    """Parametrize over both sessions to cover the small-group and large-group code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def regular(spark, tmp_path_factory):
    """Unmodified input tables at scale factor 0.01."""
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return InputDataset(
        spark, input_dir, str(tmp_path_factory.mktemp("regular-output"))
    )


@pytest.fixture(scope="session")
def rough(spark, small_dir, tmp_path_factory):
    """Small tables with nulls, duplicates and household skew, in a session that splits groups."""
    input_dir = write_corrupted_copy(small_dir, tmp_path_factory.mktemp("rough-input"))
    settings = {
        MAX_GROUP_ROWS: 15,
        MAX_BROADCAST_BYTES: 8000,
        "spark.sql.session.timeZone": "NZ",
    }
    output_dir = str(tmp_path_factory.mktemp("rough-output"))
    return InputDataset(session_with(spark, settings), input_dir, output_dir)


@pytest.fixture(scope="session", params=["regular", "rough"])
def inputs(request):
    return request.getfixturevalue(request.param)
