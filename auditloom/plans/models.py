"""Approximate aggregation and machine learning jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditloom.analyses import behavior, error_templates, estimates
from auditloom.plans.inputs import BASELINE_END, read_events


def approx_daily_cardinalities(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate distinct callers, requests and addresses per day, and callers per trailing week."""
    return estimates.approx_daily_cardinalities(read_events(spark, data_dir), **options)


def approx_session_age_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate quantiles of session age at call time for each role."""
    return estimates.approx_session_age_quantiles(
        read_events(spark, data_dir), **options
    )


def approx_heavy_callers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the most frequent caller-operation pairs (heavy hitters)."""
    return estimates.approx_heavy_callers(read_events(spark, data_dir), **options)


def unusual_call_scores(
    spark: SparkSession, data_dir: str, trained_before: datetime = BASELINE_END
) -> DataFrame:
    """Compute anomaly scores for recent calls against each actor's baseline."""
    return behavior.unusual_call_scores(read_events(spark, data_dir), trained_before)


def caller_behavior_clusters(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Cluster callers by behaviour."""
    return behavior.caller_behavior_clusters(read_events(spark, data_dir), **options)


def error_message_templates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group error messages into templates and count the occurrences of each."""
    return error_templates.error_message_templates(
        read_events(spark, data_dir), **options
    )
