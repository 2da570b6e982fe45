"""SparkSession setup for command-line jobs, and library-specific tuning settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a high-volume city, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A gold run or a micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Unlike the default encoding, this one has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

LOCAL_MODE_SETTINGS = {
    # Keeps small writes parallel. On a large cluster this would create thousands of small files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing a few months of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BROADCAST_BYTES = "spark.gustlake.broadcastBytes"
GROUP_ROWS = "spark.gustlake.groupRows"

# Maps (session, setting) to the number of active overrides and the original value.
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_overrides_lock = Lock()


def create_job_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Create a session with job defaults and ``settings``, leaving the rest to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**JOB_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local_mode(spark):
        for name, value in LOCAL_MODE_SETTINGS.items():
            spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def lowered(spark: SparkSession, setting: str, size: int) -> Iterator[None]:
    """Cap a size setting at ``size`` bytes for the duration of the ``with`` block.

    The override is session-wide, so only use it for settings that do not affect query results.
    """
    key = (spark, setting)
    with _conf_overrides_lock:
        current = spark.conf.get(setting, None)
        ref_count, original = _conf_overrides.get(key, (0, current))
        java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
        if current is None or java_utils.byteStringAsBytes(current) > size:
            spark.conf.set(setting, str(size))
        _conf_overrides[key] = (ref_count + 1, original)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, _ = _conf_overrides.pop(key)
            if ref_count > 1:
                _conf_overrides[key] = (ref_count - 1, original)
            elif original is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a group whose values one task may hold in memory."""
    return int(spark.conf.get(GROUP_ROWS, "250000"))
