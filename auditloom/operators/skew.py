"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import all_of
from auditloom.session import shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.auditloom.hotKey.minRows"
DEFAULT_MIN_HOT_ROWS = 10_000
BUCKETS_PER_TASK = 16
SALTS_PER_TASK = 8

# Assumed minimum row size, used to skip detection when a DataFrame is too small to contain a hot key.
MIN_BYTES_PER_ROW = 8

# Inputs in this size range are read by few tasks, but are worth repartitioning before expensive per-row work.
NARROW_INPUT_BYTES = range(2**20, 2**26)


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets with more than ``row_limit`` rows and the number of salts for each. Falsy if there are none.

    Keys that share a bucket with a hot key are also treated as hot. This adds minor overhead without affecting results.
    """

    buckets: int
    row_limit: float
    parts_by_bucket: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.parts_by_bucket)

    def includes(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching rows whose key hashes to a hot bucket."""
        return _hash_bucket(keys, self.buckets).isin(list(self.parts_by_bucket))

    def parts(self, keys: Sequence[str]) -> Column:
        """Return the number of salts for each row's key, or 1 if the key is not hot."""
        salt_counts = F.map_from_arrays(
            F.lit(list(self.parts_by_bucket)),
            F.lit(list(self.parts_by_bucket.values())),
        )
        return F.when(
            self.includes(keys), salt_counts[_hash_bucket(keys, self.buckets)]
        ).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys whose row count exceeds half the average number of rows per shuffle partition.

    Scans the key columns once. Rows are counted per hash bucket rather than per key, so the amount shuffled and
    collected depends on the partition count, not the data. The result only affects partitioning, so it can be
    computed from a cheaper DataFrame with a similar key distribution, such as a join input, and reused.
    """
    spark = df.sparkSession
    partitions = shuffle_partitions(spark)
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    num_buckets = partitions * BUCKETS_PER_TASK
    if estimated_bytes(df) < min_rows * MIN_BYTES_PER_ROW:
        return HotKeys(num_buckets, min_rows, {})
    bucket_sizes = dict(df.groupBy(_hash_bucket(keys, num_buckets)).count().collect())
    avg_rows = sum(bucket_sizes.values()) / partitions
    row_limit = max(avg_rows / 2, min_rows)
    hot = sorted(
        (bucket, size) for bucket, size in bucket_sizes.items() if size > row_limit
    )
    return HotKeys(
        num_buckets,
        row_limit,
        {bucket: math.ceil(SALTS_PER_TASK * size / avg_rows) for bucket, size in hot},
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the auto broadcast join threshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small input to increase parallelism. Tiny, large and streaming inputs are returned unchanged."""
    if df.isStreaming or estimated_bytes(df) not in NARROW_INPUT_BYTES:
        return df
    return df.repartition(
        min(df.sparkSession.sparkContext.defaultParallelism, 64), partition_key
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Spark broadcasts a side if it is small enough."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
    hot: HotKeys | DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left ``null_safe_join``, salting the keys that are skewed in ``left_df``.

    Each hot key's rows are spread across several salts, and its rows in ``right_df`` are replicated once per salt.
    This grows ``right_df`` by at most about 50%. Broadcast joins are unaffected by key skew, so hot key detection
    is skipped if ``right_df`` is broadcastable.

    Args:
        salt_by: columns that distinguish rows with the same key. Unlike a random salt, their hash sends a row to the
            same partition when a lost stage is recomputed.
        hot: precomputed hot keys of ``left_df``, or a cheaper DataFrame to detect them from.
    """
    if not isinstance(hot, HotKeys):
        hot = (
            None
            if is_broadcastable(right_df)
            else find_hot_keys(left_df if hot is None else hot, keys)
        )
    if not hot:
        return null_safe_join(left_df, right_df, keys, how)
    if left_df.select(*keys).dtypes != right_df.select(*keys).dtypes:
        raise TypeError(
            "both sides' keys must have the same types, or they would hash to different buckets"
        )
    salted_df = left_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_by), hot.parts(keys)).cast("int")
    )
    replicated_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.parts(keys) - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
