"""Shared Spark session and data directory fixtures."""

import os
import sys

import pytest
from pyspark.sql import SparkSession

from reprobe.operators.histories import ROWS_PER_TASK
from reprobe.sources.workspace import BROADCAST_BYTES
from tests import logs

# Compilation dominates on small inputs, so use the cheapest JIT tier and cache compiled code.
# Hadoop spawns a process for each local file it creates, so write fewer files and use vfork.
_JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    _JAVA_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"
_SPARK_OPTIONS = {
    "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.maxMetadataStringLength": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the session time zone, so use one with an unusual UTC offset.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark():
    with SparkSession.builder.master("local[4]").config(
        map=_SPARK_OPTIONS
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session that forces large-table code paths (slicing, shuffle joins) on small data."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "400")
    session.conf.set(BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Create a data directory with a small log containing ties, nulls, duplicates and shared serials."""
    log = logs.generate_dirty_log()
    folder = tmp_path_factory.mktemp("messy")
    return logs.write_tables(
        folder, inspections=log, late_uploads=logs.generate_dirty_uploads(log)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory with an empty log."""
    return logs.write_tables(tmp_path_factory.mktemp("empty"))
