"""Approximate aggregations using mergeable sketches, for logs where exact results would shuffle too much data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.analyses.selection import filter_named_events
from auditloom.functions.columns import all_not_null
from auditloom.functions.measures import count_as
from auditloom.functions.times import seconds_between, utc_date
from auditloom.sources.tables import DATE_COLUMN

# 2^14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14

QUANTILES = {"p50_age": 0.5, "p90_age": 0.9, "p99_age": 0.99}
BUCKETS_PER_HEAVY_PAIR = 32


def approx_daily_cardinalities(
    events: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate distinct callers, requests and IP addresses per day, and distinct callers over a rolling 7-day window.

    A single scan builds daily HyperLogLog sketches, which are unioned for the 7-day estimate.
    """

    def hll_sketch(column: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(all_not_null(column), F.xxhash64(column)), precision
        )

    def current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("days_later") == 0, value))

    sketch_columns = {
        "callers": "identity_id",
        "requests": "request_id",
        "addresses": "source_ip",
    }
    return (
        events.groupBy(utc_date("event_time").alias("day"))
        .agg(
            count_as("calls"),
            *(
                hll_sketch(column).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "days_later").alias(DATE_COLUMN))
        .agg(
            current_day_value(F.col("calls")).alias("total_events"),
            *(
                current_day_value(F.hll_sketch_estimate(name)).alias(name)
                for name in sketch_columns
            ),
            F.hll_sketch_estimate(F.hll_union_agg("callers")).alias("callers_7d"),
        )
        .filter(all_not_null("total_events"))
    )


def approx_session_age_quantiles(
    events: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate per-role quantiles of session age at call time, in seconds, to help choose credential lifetimes."""
    age = seconds_between("session_creation_date", "event_time")
    quantiles = F.percentile_approx(
        age, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        events.filter(all_not_null("issuer_name", "session_creation_date"))
        .groupBy("issuer_name")
        .agg(
            count_as("calls"),
            F.max(age).alias("max_age"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_callers(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: (caller, operation) pairs that account for at least ``min_share`` of all calls.

    The first pass counts calls in a fixed number of hash buckets. If a pair meets the threshold, so does its bucket, so
    the second pass counts only the pairs in those buckets and avoids shuffling the long tail. There are no false
    negatives, and the counts are exact.
    """
    group_keys = ("identity_id", "event_name")
    bucket = F.pmod(
        F.xxhash64(*group_keys), F.lit(math.ceil(BUCKETS_PER_HEAVY_PAIR / min_share))
    )
    bucket_counts = dict(filter_named_events(events).groupBy(bucket).count().collect())
    total_calls = sum(bucket_counts.values())
    heavy_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count / total_calls >= min_share
    ]
    return (
        filter_named_events(events)
        .filter(bucket.isin(heavy_buckets))
        .groupBy(*group_keys)
        .agg(count_as("estimated_calls"))
        .filter(F.try_divide("estimated_calls", F.lit(total_calls)) >= min_share)
    )
