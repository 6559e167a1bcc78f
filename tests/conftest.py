import os
from pathlib import Path

import pytest

from hiringlake.operators.dictionary import MAX_INLINE_ALIASES_KEY
from hiringlake.operators.joins import BROADCAST_BYTES_KEY
from hiringlake.session import create_session, scoped_settings
from hiringlake.sources.folder import Folder
from hiringlake.sources.lake import Lake

# Treat every table as too large to broadcast or inline in a query plan.
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_KEY: "-1",
    MAX_INLINE_ALIASES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# The tests only read query plans from the event log.
UNUSED_EVENTS = (
    *(f"SparkListener{name}" for name in ("TaskStart", "TaskEnd", "JobStart")),
    *(f"SparkListenerStage{name}" for name in ("Submitted", "Completed")),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def event_log(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_log):
    settings = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": event_log.as_uri(),
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNUSED_EVENTS),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("hiringlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def nothing_fits(spark):
    with scoped_settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request):
    """Run a test on both the broadcast (small table) and shuffle (large table) code paths."""
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits")
