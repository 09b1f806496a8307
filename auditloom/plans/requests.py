"""Reports on request parameters and failures."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.analyses import parameters, reliability
from auditloom.plans.inputs import read_events


def write_parameter_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank recurring parameter combinations in write calls."""
    return parameters.write_parameter_profile(read_events(spark, data_dir), **options)


def tag_usage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the combinations of operation and first tag."""
    return parameters.tag_usage(read_events(spark, data_dir), **options)


def parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the parameters of each operation and how often they are passed."""
    return parameters.parameter_catalog(read_events(spark, data_dir))


def pagination_usage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Show which callers use pagination."""
    return parameters.pagination_usage(read_events(spark, data_dir), **options)


def idempotency_tokens(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the idempotency tokens that were sent more than once."""
    return parameters.idempotency_tokens(read_events(spark, data_dir), **options)


def messaging_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the calls to the notification and queue services."""
    return parameters.messaging_profile(read_events(spark, data_dir), **options)


def transient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise retryable errors."""
    return reliability.transient_errors(read_events(spark, data_dir))


def error_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct occurrence of an error."""
    return reliability.error_catalog(read_events(spark, data_dir))


def create_then_not_found(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find buckets that returned a not-found error within a minute of creation."""
    return reliability.create_then_not_found(read_events(spark, data_dir), **options)


def polling_loops(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the services that repeat a call about once a minute."""
    return reliability.polling_loops(read_events(spark, data_dir), **options)


def cascade_failures(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the requests in which several calls failed."""
    return reliability.cascade_failures(read_events(spark, data_dir), **options)


def successful_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find throttled requests that succeeded on retry."""
    return reliability.successful_retries(read_events(spark, data_dir))


def config_drift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find function updates with no matching create event in the preceding day."""
    return reliability.config_drift(read_events(spark, data_dir), **options)
