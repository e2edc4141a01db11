import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from raisebook.session import build_session
from tests.awkward import build_edge_case_tables
from tests.support import write_landing_tables, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Limit how many past query plans Spark retains in memory during a long test run.
        "spark.sql.ui.retainedExecutions": "10",
        # On tiny inputs, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample landing folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(data_root: Path) -> dict[str, list[dict]]:
    """Return the smallest sample plus edge-case rows, as lists of rows keyed by table name."""
    return build_edge_case_tables(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(awkward: dict, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_landing_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-data code paths on small inputs: many partitions and salts, no broadcasts."""
    monkeypatch.setattr("raisebook.scaling.joins.BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr("raisebook.scaling.joins.SMALLEST_LANE_ROWS", 10)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
