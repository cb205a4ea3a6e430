"""Shared fixtures for Spark sessions and data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_market import write_edge_case_market
from wickline import settings
from wickline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "wickline-tests",
        {
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.default.parallelism": 2,
            "spark.driver.memory": "6g",
            # Results must not depend on the JVM's charset or locale.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII -Duser.language=de -Duser.country=DE",
            "spark.sql.shuffle.partitions": 8,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.enabled": False,
            "spark.ui.showConsoleProgress": False,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that splits even short series into blocks and short feeds into batches."""
    session = spark.newSession()
    session.conf.set(settings.MIN_BLOCK_ROWS_KEY, 16)
    session.conf.set(settings.REPLAY_FILE_RECORDS_KEY, 200)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def either_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(
    params=[("spark", "data_dir"), ("splitting_spark", "odd_dir")],
    ids=["market", "odd_market_in_pieces"],
)
def market(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """Return the (session, data directory) arguments for a query."""
    session_fixture, dir_fixture = request.param
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        dir_fixture
    )
