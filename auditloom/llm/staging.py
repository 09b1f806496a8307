"""Scratch storage and Spark settings for the intermediate tables of multi-step operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from auditloom.llm.batches import MEGABYTE
from auditloom.operators.skew import MIN_HOT_ROWS_SETTING
from auditloom.session import using_settings
from auditloom.sources.workspace import Scratch

# These settings do not affect results.
SETTINGS = {
    # Each step is materialized to a table, so its shuffle files can be cleaned up afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # A single row can be several megabytes, so keep batches and row groups small.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(15 * MEGABYTE),
    "parquet.block.size": str(16 * MEGABYTE),
    "parquet.page.size.row.check.min": "1",
    # Joined rows hold only a few numbers each, so one task can handle many rows with the same join key.
    MIN_HOT_ROWS_SETTING: "500000",
}


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Yield a temporary directory on shared storage, applying any unset ``SETTINGS`` until the context exits."""
    missing_settings = {
        key: value
        for key, value in SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with using_settings(spark, missing_settings), Scratch(spark, purpose) as scratch:
        yield scratch
