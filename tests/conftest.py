from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from haunts.session import ROWS_PER_TASK_SETTING, build_session, overriding
from haunts.sources.scratch import scratch_scope
from tests import networks
from tests.support import write_network


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "haunts tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Full JIT, codegen, large pages and call-site capture only add overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.wholeStage": "false",
            "spark.buffer.pageSize": "1m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold to a few dozen rows so that small inputs exercise skew handling."""
    with overriding(
        spark, {ROWS_PER_TASK_SETTING: 24, "spark.sql.shuffle.partitions": 2}
    ):
        yield


@pytest.fixture(scope="session")
def five_users(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_network(tmp_path_factory.mktemp("five_users"), **networks.five_users())


@pytest.fixture(scope="session")
def messy_town(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_network(tmp_path_factory.mktemp("messy_town"), **networks.messy_town())
