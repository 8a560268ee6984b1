"""Shared test fixtures: a Spark session and two sets of input tables."""

import os
from pathlib import Path

import pytest

from statloom.plans import joins, ordering
from statloom.session import build_session
from tests.support.odd_rows import copy_with_edge_cases
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder (below TEST_DATA_DIR unless absolute)",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "3g",
        # The suite runs thousands of tiny jobs, so JIT optimisation does not pay off and TCP latency adds up.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("statloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(spark, data_root, tmp_path_factory, request):
    """The smallest tables with edge-case rows added, for tests that check exact results."""
    if tables_dir := request.config.getoption("--tables", None):
        return Tables(spark, data_root / tables_dir)
    return Tables(
        spark,
        copy_with_edge_cases(data_root / "sf0.001", tmp_path_factory.mktemp("tables")),
    )


@pytest.fixture(scope="session")
def larger_tables(spark, data_root):
    """Tables with enough rows to test holdout accuracy and random sampling."""
    return Tables(spark, data_root / "sf0.01")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-scale query plans on small inputs: many range partitions, no broadcasts and salted joins."""
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
