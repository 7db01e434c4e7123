"""Helpers for creating the CLI's SparkSession and sharing a session across threads.

The inspection jobs use the session they are given and never modify its configuration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Each default applies only if neither the cluster nor the job configuration sets that key.
_DEFAULT_CONFIGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are per model and station; above this many, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def job_session(options: Mapping[str, Any]) -> Iterator[SparkSession]:
    """Yield a session for one job. The deployment sets master, resources and storage credentials.

    An active session, such as a notebook's, is reused unchanged and left running.
    """
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        yield active_session
        return
    with SparkSession.builder.appName("reprobe").config(
        map=dict(options)
    ).getOrCreate() as spark:
        for key, value in _DEFAULT_CONFIGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        yield spark


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]], max_workers: int = 3
) -> list:
    """Run independent chains of Spark jobs in a thread pool to improve core utilization.

    Returns results in submission order. An exception is raised only after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        wrapped_tasks = (inheritable_thread_target(spark)(task) for task in tasks)
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]
