"""Utilities for creating a Spark session and sharing it between concurrent jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this size, which the generated code for wide records exceeds.
WIDE_RECORD_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Concurrent writers let a task that writes to only a few output partitions avoid sorting and spilling.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
DEFAULT_SETTINGS = {
    **WIDE_RECORD_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
CONCURRENT_JOBS = 8

# Maps (session, setting) to the original value, followed by overrides from active ``session_settings`` blocks.
_OVERRIDES: dict[tuple[str, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wardline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings within a ``with`` block, affecting all threads that share the session.

    Blocks may overlap in any order, including across threads. The last to exit restores the original value.
    """
    session_id = spark._jsparkSession.sessionUUID()
    token = object()
    with _OVERRIDES_LOCK:
        for name, value in settings.items():
            _OVERRIDES.setdefault(
                (session_id, name), {None: spark.conf.get(name, None)}
            )[token] = value
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            for name in settings:
                values = _OVERRIDES[session_id, name]
                del values[token]
                *earlier_values, latest_value = values.values()
                if latest_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, latest_value)
                if not earlier_values:
                    del _OVERRIDES[session_id, name]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
