"""API usage analyses by service, operation, region and client tool."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditloom.analyses.selection import (
    filter_named_events,
    get_latest_events,
    filter_recent_events,
)
from auditloom.analyses.views import service_classification
from auditloom.functions import classifiers
from auditloom.functions.columns import all_not_null
from auditloom.functions.measures import count_as, percent, ratio, first_last_seen
from auditloom.functions.text import contains_any, equals_any, is_service
from auditloom.operators.ranking import grand_total, top_n

# Services that are global rather than regional.
GLOBAL_SERVICES = ("iam", "cloudfront", "route53", "s3", "organizations")


def service_verbosity(events: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top services by number of distinct operations called."""
    operation_count = F.count_distinct("event_name").alias("operations")
    service_stats = (
        filter_named_events(events)
        .groupBy("event_source")
        .agg(operation_count, count_as("calls"))
    )
    top_services = top_n(service_stats, limit, "operations", "event_source")
    return top_services.withColumn("calls_per_operation", ratio("calls", "operations"))


def top_operations(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent operations, with their share of all calls."""
    group_keys = ("event_name", "event_source")
    counts = (
        filter_named_events(events)
        .groupBy(*group_keys)
        .agg(count_as("calls"), *first_last_seen())
    )
    share = percent(
        "calls", events.agg(F.count("event_name")).scalar(), decimals=2
    ).alias("pct")
    return top_n(counts, limit, "calls", *group_keys).select(
        *group_keys, "calls", share, "first_seen", "last_seen"
    )


def client_fingerprints(events: DataFrame) -> DataFrame:
    """Summarise calls, services and read percentage per client tool, aggregating user agents before classifying."""
    return (
        events.groupBy("user_agent", "event_source")
        .agg(count_as("calls"), F.count_if("read_only").alias("reads"))
        .groupBy(classifiers.client_class().alias("client_class"))
        .agg(
            F.sum("calls").alias("calls"),
            F.count_distinct("event_source").alias("services"),
            percent(F.sum("reads"), F.sum("calls")).alias("read_pct"),
        )
        .orderBy(F.desc("calls"), "client_class")
    )


def operation_clients(
    events: DataFrame,
    as_of: datetime,
    operation: str = "ListBuckets",
    hours: float = 2,
    limit: int = 10,
) -> DataFrame:
    """Return the latest calls to an operation within the lookback window, with the client that made each."""
    calls = filter_recent_events(events, as_of, hours).filter(
        equals_any("event_name", operation)
    )
    return get_latest_events(calls, limit).select(
        "event_id",
        "event_time",
        "event_name",
        "event_source",
        classifiers.interactive_client().alias("client_class"),
        "user_agent",
        "request_id",
    )


def operation_mix(events: DataFrame, service: str = "lambda") -> DataFrame:
    """Return the call count, share of calls and category for each operation of a service."""
    counts = (
        filter_named_events(events)
        .filter(is_service("event_source", service))
        .groupBy("event_name")
        .agg(count_as("calls"))
    )
    return (
        counts.withColumn("pct", percent("calls", grand_total(counts, "calls")))
        .withColumn("category", classifiers.operation_category())
        .orderBy(F.desc("calls"), "event_name")
    )


def region_share(
    events: DataFrame, services: Sequence[str] = GLOBAL_SERVICES
) -> DataFrame:
    """Compute the distribution of calls across regions for each of the given services."""
    return (
        events.filter(all_not_null("region") & is_service("event_source", *services))
        .groupBy("event_source", "region")
        .agg(count_as("calls"))
        .withColumn(
            "pct",
            percent("calls", F.sum("calls").over(Window.partitionBy("event_source"))),
        )
        .orderBy("event_source", F.desc("calls"), "region")
    )


def sample_service_calls(
    events: DataFrame, as_of: datetime, hours: float = 24, size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample recent service-initiated calls uniformly. Deterministic for a given seed, regardless of row order."""
    return (
        filter_named_events(filter_recent_events(events, as_of, hours))
        .filter(~classifiers.has_identity_type("IAMUser"))
        .filter(all_not_null("invoked_by") | contains_any("issuer_name", "Service"))
        .orderBy(
            F.xxhash64(F.lit(seed), "event_id", "event_time"), "event_id", "event_time"
        )
        .limit(size)
        .select(
            "event_id",
            "event_time",
            "event_name",
            "event_source",
            "identity_type",
            "user_name",
            "invoked_by",
            "issuer_name",
            "user_agent",
            "source_ip",
            "request_parameters",
        )
    )


def service_profile(events: DataFrame) -> DataFrame:
    """Compute write, read and action call shares per service. An operation may match several classes or none."""
    shares = {
        f"{call_type}_pct": percent(f"{call_type}_calls", "total_calls")
        for call_type in ("write", "read", "action")
    }
    profile = service_classification(events).drop("service_domain").withColumns(shares)
    return profile.orderBy(F.desc("total_calls"), "event_source")


def service_drilldown(
    events: DataFrame, service: str = "ec2", limit: int = 30
) -> DataFrame:
    """Return a service's most frequent operations, with read and write call counts."""
    operation_stats = (
        filter_named_events(events)
        .filter(is_service("event_source", service))
        .groupBy("event_name")
        .agg(
            count_as("calls"),
            F.count_if("read_only").alias("read_calls"),
            F.count_if(~F.col("read_only")).alias("write_calls"),
            F.count_distinct("identity_type").alias("identity_types"),
        )
    )
    return top_n(operation_stats, limit, "calls", "event_name")
