"""Spark session defaults, configurable size limits, and concurrent execution of actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Iterative and streaming jobs reuse more generated code than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and tokenizing are CPU-intensive, so even a small shuffle benefits from multiple cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state includes every post counted so far, so it outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BROADCAST_BYTES = "spark.facetwire.broadcastBytes"
ROWS_PER_TASK = "spark.facetwire.rowsPerTask"
INLINE_VALUES = "spark.facetwire.inlineValues"
TINY_BYTES = "spark.facetwire.tinyBytes"

LIMIT_DEFAULTS = {
    # Maximum measured size of a broadcast table.
    BROADCAST_BYTES: 32 * 1024 * 1024,
    # A key with more rows than this, or than the per-task average, is split across multiple tasks.
    ROWS_PER_TASK: 2_000_000,
    # Maximum number of tracked keywords or requested periods to inline in a query plan.
    INLINE_VALUES: 256,
    # Inputs whose stored size is below this fit in one task, so hot key detection is skipped.
    TINY_BYTES: 1024 * 1024,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying `SESSION_DEFAULTS` to any options the user has not set.

    Results do not depend on these defaults, so any other session can be used instead.
    """
    builder = SparkSession.builder.appName("facetwire").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return the session's value for a config key in `LIMIT_DEFAULTS`, or its default if unset."""
    return int(spark.conf.get(key, str(LIMIT_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in input order. Exceptions propagate only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
