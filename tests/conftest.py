"""Shared fixtures for the Spark session and input table directories."""

import os
import sys

import pytest

from rowtide.session import (
    MAX_BROADCAST_ROWS,
    MIN_ROWS_PER_SLICE,
    build_session,
    settings,
)
from tests.hostile import write_empty_tables, write_edge_case_tables
from tests.support import EventLog

JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process for each local file it creates.
    JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=VFORK")
CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# Tests only inspect task-end events, and these would otherwise make up most of the event log.
UNLOGGED_EVENTS = [
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A time zone with a fractional-hour offset exposes date arithmetic that is not done in UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs do not benefit from the optimising JIT compiler or a class loader per stream.
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": CHECKPOINT_MANAGER,
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def event_log(spark):
    return EventLog(spark)


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_data):
    return os.path.join(sample_data, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_data):
    return os.path.join(sample_data, "sf0.01")


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Lower the hot-key and broadcast thresholds so small inputs produce the query plans used at scale."""
    with settings(spark, {MIN_ROWS_PER_SLICE.name: "2", MAX_BROADCAST_ROWS.name: "0"}):
        yield
