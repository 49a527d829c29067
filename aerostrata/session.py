"""SparkSession configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    # Split partitions skewed by busy airports, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many query plans repeat the same stages. These two settings let them reuse cached, already optimised codegen classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "4m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = threading.Lock()


def build_session(
    name: str = "aerostrata", local_cores: int | None = None
) -> SparkSession:
    """Return a SparkSession tuned for the warehouse. These settings do not affect query results.

    Without ``local_cores``, the master and resource settings are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(name).config(map=_SETTINGS)
    if local_cores:
        local_conf = {**_LOCAL_SETTINGS, "spark.sql.shuffle.partitions": local_cores}
        builder = builder.master(f"local[{local_cores}]").config(map=local_conf)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def writing_unsorted(spark: SparkSession, num_partitions: int) -> Iterator[None]:
    """Enable concurrent file writers for ``num_partitions`` output partitions, so tasks avoid sorting and spilling.

    Spark only exposes this as a session-level setting. It is unset when the last active context exits, and a value
    configured by the caller is left unchanged. Any concurrent unsorted, partitioned write must also use this context
    manager, or the setting could be unset between its planning and execution.
    """
    with _unsorted_writes_lock:
        if (
            owns_setting := spark in _unsorted_writes
            or spark.conf.get(_MAX_WRITERS_KEY, None) is None
        ):
            spark.conf.set(_MAX_WRITERS_KEY, num_partitions + 1)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        with _unsorted_writes_lock:
            if owns_setting:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_MAX_WRITERS_KEY)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in input order.

    All actions finish before the first exception is re-raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
