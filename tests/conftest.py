"""Shared fixtures, including one small Spark session for all tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from noticemill.session import build_session
from noticemill.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SMALL_INPUT_BYTES
from tests.odd_tables import make_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            # Allow one retry per task, since a cluster also retries failed tasks.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a zone with daylight saving time to expose time-zone-dependent behavior.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-data plans on tiny inputs: lower the hot-key threshold and disable broadcasts."""
    with settings(
        spark,
        {
            HOT_KEY_ROWS.key: 4,
            BROADCAST_BYTES.key: 0,
            SMALL_INPUT_BYTES.key: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the plans for small data and once with those for skewed, large data."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
