from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tierhouse.operators.joins import BROADCAST_BYTES_SETTING
from tierhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tierhouse.session import build_session
from tierhouse.sources.large_files import LARGE_FILE_BYTES_SETTING
from tierhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session that forces large-data code paths on small inputs, in a time zone far from UTC."""
    session = spark.newSession()
    for name, value in {
        HOT_KEY_ROWS_SETTING: 10,
        BROADCAST_BYTES_SETTING: 0,
        LARGE_FILE_BYTES_SETTING: 1_000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }.items():
        session.conf.set(name, str(value))
    return session


@pytest.fixture(scope="session", params=["spark", "strained"])
def any_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
