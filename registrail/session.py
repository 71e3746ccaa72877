"""Spark session configuration required by the jobs, and Spark error formatting."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SETTINGS = {
    # Skewed joins have one row per key on one side, so adaptive execution can split the other.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Push top-N-per-key limits down to each input partition, regardless of N.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
    # Keep Arrow batches small: each one sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Treat JSON objects with duplicate keys as valid records.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let a load write accepted and rejected rows concurrently without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state is not bounded by a watermark, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static configs that only affect performance and must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get the active session, or create one with ``settings``, and configure it for the jobs."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SETTINGS`` without overriding values explicitly set on the session."""
    for name, value in SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def format_error(error: Exception) -> str:
    """Return the first line of the error, without Spark's query plan and stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
