"""SparkSession creation and configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap listing tasks: tables can have thousands of directories too small to justify a task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs repeatedly compile the same stages, and their explain output is unused.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "tagtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings while holding a lock, restoring the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def without_job_tags(spark: SparkSession) -> Iterator[None]:
    """Clear the current thread's job tags, restoring them on exit."""
    sc = spark.sparkContext
    tags = sc.getJobTags()
    sc.clearJobTags()
    try:
        yield
    finally:
        for tag in tags:
            sc.addJobTag(tag)
