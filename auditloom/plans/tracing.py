"""Jobs that trace requests and resources through the audit log."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.analyses import spans, tracing
from auditloom.plans.inputs import read_events, read_resources


def request_chains(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the longest chains of calls that share a request ID."""
    return tracing.request_chains(read_events(spark, data_dir), **options)


def request_timelines(
    spark: SparkSession, data_dir: str, request_id: str | None = None
) -> DataFrame:
    """Build a step-by-step timeline for each request, or only for ``request_id`` if given."""
    return tracing.request_timelines(read_events(spark, data_dir), request_id)


def step_latencies(
    spark: SparkSession, data_dir: str, request_id: str | None = None
) -> DataFrame:
    """Compute step latencies for each request, or only for ``request_id`` if given."""
    return tracing.step_latencies(read_events(spark, data_dir), request_id)


def request_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-latency step of each request."""
    return tracing.request_bottlenecks(read_events(spark, data_dir))


def caller_context(
    spark: SparkSession, data_dir: str, request_id: str | None = None, **options
) -> DataFrame:
    """Show the caller's activity around the start of each failed request, or of ``request_id`` if given."""
    return tracing.caller_context(read_events(spark, data_dir), request_id, **options)


def control_loop_calls(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the most recent calls of the auto-scaling control loop."""
    return tracing.control_loop_calls(read_events(spark, data_dir), **options)


def failed_requests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the most recent traceable failures."""
    return tracing.failed_requests(read_events(spark, data_dir), **options)


def failed_request_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first failure in each failed request and whether its caller had succeeded before."""
    return tracing.failed_request_diagnosis(read_events(spark, data_dir))


def resource_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the events that reference each resource, in chronological order."""
    return tracing.resource_history(
        read_events(spark, data_dir), read_resources(spark, data_dir), **options
    )


def span_trace(
    spark: SparkSession, data_dir: str, request_id: str | None = None
) -> DataFrame:
    """Trace all account activity within the span of each gateway request, or of ``request_id`` if given."""
    return spans.span_trace(read_events(spark, data_dir), request_id)


def span_roles(
    spark: SparkSession, data_dir: str, request_id: str | None = None
) -> DataFrame:
    """List the roles active within the span of each gateway request, or of ``request_id`` if given."""
    return spans.span_roles(read_events(spark, data_dir), request_id)


def span_parameters(
    spark: SparkSession, data_dir: str, request_id: str | None = None
) -> DataFrame:
    """Show the parameters passed per layer within the span of each gateway request, or of ``request_id`` if given."""
    return spans.span_parameters(read_events(spark, data_dir), request_id)


def span_errors(
    spark: SparkSession, data_dir: str, request_id: str | None = None
) -> DataFrame:
    """List the account's errors within the span of each gateway request, or of ``request_id`` if given."""
    return spans.span_errors(read_events(spark, data_dir), request_id)
