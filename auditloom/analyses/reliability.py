"""Reliability analyses: transient errors, eventual consistency, polling, cascading failures, retries and drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.analyses.selection import (
    filter_request_events,
    filter_requests_matching,
    filter_named_events,
)
from auditloom.functions.columns import all_not_null
from auditloom.functions.json_fields import json_string, may_contain_keys, with_json
from auditloom.functions.measures import count_as, event_order_struct, first_last_seen
from auditloom.functions.text import contains_any, concat_sorted, starts_with_any
from auditloom.functions.times import SECONDS_PER_HOUR, seconds_between
from auditloom.operators.intervals import join_band
from auditloom.operators.ranking import first_per_key
from auditloom.operators.skew import find_hot_keys
from auditloom.operators.timelines import RunningAggregate, with_running_aggregates

# Substrings of error codes and messages that indicate a retryable failure.
TRANSIENT_CODE_WORDS = ("NotYet", "NotFound", "Throttl", "Conflict", " propagat")
TRANSIENT_MESSAGE_WORDS = (
    "not yet",
    "not found",
    "still propagat",
    "eventual",
    "retry",
)


def transient_errors(events: DataFrame) -> DataFrame:
    """Summarise errors that suggest throttling or eventual consistency, most frequent first."""
    error_cols = ("event_name", "error_code", "error_message")
    has_transient_code = contains_any("error_code", *TRANSIENT_CODE_WORDS)
    has_transient_message = contains_any("error_message", *TRANSIENT_MESSAGE_WORDS)
    return (
        events.filter(
            all_not_null("event_name", "error_code")
            & (has_transient_code | has_transient_message)
        )
        .groupBy(*error_cols)
        .agg(count_as("failures"), *first_last_seen())
        .withColumn("span_seconds", seconds_between("first_seen", "last_seen"))
        .orderBy(F.desc("failures"), *error_cols)
    )


def error_catalog(events: DataFrame) -> DataFrame:
    """Return all distinct error occurrences."""
    failures = events.filter(all_not_null("event_name", "error_code"))
    return failures.select(
        "error_code", "error_message", "event_name", "event_source", "event_time"
    ).distinct()


def create_then_not_found(
    events: DataFrame,
    seconds: int = 60,
    parameter: str = "bucketName",
    name: str = "bucket_name",
) -> DataFrame:
    """Detect eventual consistency by joining successful creations to not-found errors less than ``seconds`` later.

    The request ``parameter`` identifies the resource and is returned as column ``name``. ``events`` may be a stream.
    """

    def with_resource(df: DataFrame) -> DataFrame:
        candidates = df.filter(may_contain_keys("request_parameters", parameter))
        return with_json(candidates, "request_parameters", **{name: parameter}).filter(
            all_not_null(name)
        )

    creations = with_resource(
        events.filter(F.isnull("error_code") & contains_any("event_name", "Create"))
    ).select(
        name,
        F.col("event_id").alias("create_event_id"),
        F.col("event_time").alias("created_at"),
    )
    failures = with_resource(
        filter_named_events(events).filter(
            contains_any("error_code", "NotFound", "NoSuch")
        )
    ).select(name, "event_id", "event_time", "error_code")
    return join_band(creations, failures, [name], "created_at", 1, seconds - 1).select(
        name,
        "create_event_id",
        "created_at",
        F.col("event_id").alias("failure_event_id"),
        F.col("event_time").alias("failed_at"),
        seconds_between("created_at", "event_time").alias("gap_seconds"),
        "error_code",
    )


def polling_loops(
    events: DataFrame, period: int = 60, tolerance: int = 5, min_gaps: int = 2
) -> DataFrame:
    """Detect polling loops, where a service repeats a call under the same identity about every ``period`` seconds."""
    group_cols = ["invoked_by", "identity_id", "event_name"]
    calls = with_running_aggregates(
        events.filter(all_not_null("invoked_by", "event_name")),
        group_cols,
        include_current=False,
        previous_time=RunningAggregate(F.max, F.col("event_time")),
    )
    is_regular = seconds_between("previous_time", "event_time").between(
        period - tolerance, period + tolerance
    )
    return (
        calls.groupBy(group_cols)
        .agg(
            count_as("calls"),
            F.count_if(is_regular).alias("regular_gaps"),
            *first_last_seen(),
        )
        .filter(F.col("regular_gaps") >= min_gaps)
    )


def cascade_failures(events: DataFrame, min_errors: int = 2) -> DataFrame:
    """Return requests with at least ``min_errors`` failed calls, with the services involved and the first error."""
    services = F.collect_set("event_source")
    return (
        events.filter(all_not_null("request_id", "error_code"))
        .groupBy("request_id")
        .agg(
            count_as("errors"),
            F.size(services).cast("long").alias("services"),
            concat_sorted(services, ",").alias("service_list"),
            *first_last_seen(),
            F.min(event_order_struct("error_code"))["error_code"].alias("first_error"),
        )
        .filter(F.col("errors") >= min_errors)
    )


def successful_retries(events: DataFrame) -> DataFrame:
    """Return requests that succeeded after throttling, with their throttled call count and wait time.

    Each throttled call is matched to its request's next success. Only the earliest such group per request is reported.
    """
    is_throttled = contains_any("error_code", "Throttl")
    is_success = F.isnull("error_code")
    hot_keys = find_hot_keys(filter_request_events(events), ["request_id"])
    attempts = with_running_aggregates(
        filter_requests_matching(
            events.filter(is_throttled | is_success), is_throttled, hot_keys
        ),
        ["request_id"],
        ties=[~is_success],
        backwards=True,
        hot=hot_keys,
        succeeded_at=RunningAggregate(F.min, F.when(is_success, F.col("event_time"))),
    )
    retry_groups = (
        attempts.filter(~is_success & all_not_null("succeeded_at"))
        .groupBy("request_id", "succeeded_at")
        .agg(F.min("event_time").alias("throttled_at"), count_as("throttled_calls"))
    )
    return first_per_key(retry_groups, ["request_id"], "succeeded_at").select(
        "request_id",
        "throttled_at",
        "succeeded_at",
        "throttled_calls",
        seconds_between("throttled_at", "succeeded_at").alias("wait_seconds"),
    )


def config_drift(
    events: DataFrame,
    hours: float = 24,
    parameter: str = "functionName",
    name: str = "function_name",
) -> DataFrame:
    """Detect changes outside a deployment: successful updates to resources not created in the preceding ``hours``.

    Resources are keyed by account and the request ``parameter``, which is returned as column ``name``.
    """
    changes = events.filter(
        F.isnull("error_code")
        & starts_with_any("event_name", "Create", "Update")
        & may_contain_keys("request_parameters", parameter)
    )
    is_update = starts_with_any("event_name", "Update")
    timeline = with_running_aggregates(
        with_json(
            changes, "request_parameters", **{name: json_string(parameter)}
        ).filter(all_not_null(name)),
        ["recipient_account_id", name],
        ties=[is_update],
        last_created_at=RunningAggregate(
            F.max, F.when(~is_update, F.col("event_time"))
        ),
    )
    age_seconds = seconds_between("last_created_at", "event_time")
    return timeline.filter(
        is_update & (age_seconds.isNull() | (age_seconds > hours * SECONDS_PER_HOUR))
    ).select(
        "event_id",
        "event_time",
        "recipient_account_id",
        name,
        "event_name",
        "identity_arn",
        "last_created_at",
    )
