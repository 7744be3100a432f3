"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linkflow.operators.sizes import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from linkflow.session import build_session
from tests.odd_data import write_edge_case_data

# On small inputs, code generation and adaptive re-planning take far longer than query execution.
SMALL_DATA_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.leafNodeDefaultParallelism": "2",
}


@pytest.fixture(scope="session")
def tuned_spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with production query planning and code generation settings."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # The C1 JIT compiler and a small young generation work best for many short jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
                " -XX:+UseParallelGC -XX:-UseAdaptiveSizePolicy -Xms1g -Xmn300m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The data spans a DST transition in this time zone, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/London",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def with_task_rows(tuned_spark: SparkSession) -> Callable[[int], SparkSession]:
    """Return a factory for sessions that treat groups above a row limit as too large for one task."""

    def create_session(max_task_rows: int) -> SparkSession:
        session = tuned_spark.newSession()
        for name, value in {
            **SMALL_DATA_CONF,
            TASK_ROWS_SETTING: max_task_rows,
        }.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def spark(with_task_rows: Callable[[int], SparkSession]) -> SparkSession:
    return with_task_rows(DEFAULT_TASK_ROWS)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_data(folder)
    return str(folder)
