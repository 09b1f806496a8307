"""Spark session configuration, and helpers for caching and running jobs concurrently."""

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SQL_DEFAULTS = {
    # Keep the last value of a duplicate JSON key instead of failing to parse the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Results do not depend on the session time zone; this only makes displayed timestamps match the log.
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, and the generated payload-flattening method is close to this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Audit logs are skewed towards a few callers, so split skewed join partitions at lower thresholds than the default.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}

# Static settings that must be applied at session startup. None of them affects results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each expression dominates the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default codegen cache holds, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Allow AQE to coalesce small partitions of a cached DataFrame.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_SETTINGS_LOCK = threading.Lock()
_configured_sessions: WeakSet[SparkSession] = WeakSet()


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` once per session, without overriding values that are already set."""
    if spark not in _configured_sessions:
        for key, value in SQL_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _configured_sessions.add(spark)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("auditloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def call_with_settings(
    spark: SparkSession, settings: Mapping[str, str], func: Callable[[], Result]
) -> Result:
    """Call ``func`` with temporarily overridden settings.

    A lock stops threads from restoring each other's values. It is held during the call, so ``func`` should be quick.
    """
    with _SETTINGS_LOCK, using_settings(spark, settings):
        return func()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk within a ``with`` block. A lost executor's partitions are recomputed."""
    call_with_settings(rows.sparkSession, _CACHE_SETTINGS, rows.persist)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently. Wait for all to finish before returning or raising the first failure."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
