"""Shared fixtures: a single Spark session and the test data directories."""

import os

import pytest

from hitsieve.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import copy_tables, tiny_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.driver.memory": "6g",
            # Some tests lose shuffle output far more often than a real cluster would.
            "spark.stage.maxConsecutiveAttempts": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a half-hour UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    empty_tables = {
        f"{split}_{kind}": []
        for split in ("train", "test", "live")
        for kind in ("posts", "vectors")
    }
    return copy_tables(
        tiny_dir, tmp_path_factory.mktemp("empty"), tagged_lines=[], **empty_tables
    )


@pytest.fixture
def as_if_large(spark):
    with tiny_limits(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
