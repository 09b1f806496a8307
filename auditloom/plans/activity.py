"""Reports on activity volume by time, service, operation and client."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from auditloom.analyses import overview, usage
from auditloom.plans.inputs import AS_OF, PERIOD_START, RUN_DATE, read_events


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the log's volume and time range."""
    return overview.coverage_summary(read_events(spark, data_dir))


def daily_pulse(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise each of the latest 14 days: volume, services, callers, requests, reads and writes."""
    return overview.daily_pulse(read_events(spark, data_dir), **options)


def daily_write_requests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count distinct write requests for each of the latest 7 days."""
    return overview.daily_write_requests(read_events(spark, data_dir), **options)


def autonomous_services(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the services called by non-human actors."""
    return overview.autonomous_services(read_events(spark, data_dir), **options)


def actor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down calls by actor type: human, application or service."""
    return overview.actor_share(read_events(spark, data_dir))


def calendar_activity(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Count calls and writes per hour over a date range, including hours with no activity."""
    return overview.calendar_activity(read_events(spark, data_dir), first_day, last_day)


def daily_volume_anomalies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag days on which a service's call volume was unusually high or low."""
    return overview.daily_volume_anomalies(read_events(spark, data_dir), **options)


def service_verbosity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank services by the number of distinct operations called."""
    return usage.service_verbosity(read_events(spark, data_dir), **options)


def top_operations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank operations by their share of all calls."""
    return usage.top_operations(read_events(spark, data_dir), **options)


def client_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify client tools from user agents."""
    return usage.client_fingerprints(read_events(spark, data_dir))


def operation_clients(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, **options
) -> DataFrame:
    """Show which clients made the latest calls to one operation."""
    return usage.operation_clients(read_events(spark, data_dir), as_of, **options)


def operation_mix(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Break one service's calls down by operation and purpose."""
    return usage.operation_mix(read_events(spark, data_dir), **options)


def region_share(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Show which regions serve calls to global services."""
    return usage.region_share(read_events(spark, data_dir), **options)


def sample_service_calls(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, **options
) -> DataFrame:
    """Return a reproducible random sample of recent calls made by services."""
    return usage.sample_service_calls(read_events(spark, data_dir), as_of, **options)


def service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's share of write, read and action calls, and its behaviour pattern."""
    return usage.service_profile(read_events(spark, data_dir))


def service_drilldown(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank one service's operations, split into reads and writes."""
    return usage.service_drilldown(read_events(spark, data_dir), **options)
