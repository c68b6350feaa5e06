from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskglass.session import build_session
from riskglass.sources.book import CreditBook
from riskglass.sources.folders import Folder
from tests import books


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return books.write_dataset(
        tmp_path_factory.mktemp("odd"), books.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def small(spark, small_dir) -> CreditBook:
    return CreditBook(spark, small_dir)


@pytest.fixture(scope="session")
def medium(spark, medium_dir) -> CreditBook:
    return CreditBook(spark, medium_dir)


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> CreditBook:
    return CreditBook(spark, odd_dir)


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic cluster plans."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
