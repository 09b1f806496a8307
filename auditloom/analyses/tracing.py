"""Request and resource tracing over the audit log.

A request's retries and downstream calls share its ``request_id``. Timestamps have one-second precision, so
``event_id`` is used as the tiebreaker when ordering events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.analyses.selection import (
    filter_request_time_range,
    order_request_trace,
    filter_request_events,
    filter_requests_matching,
    filter_named_events,
    get_latest_events,
)
from auditloom.functions import classifiers
from auditloom.functions.columns import all_not_null
from auditloom.functions.json_fields import with_json
from auditloom.functions.measures import count_as, event_order_struct, percent
from auditloom.functions.text import contains_any, is_service
from auditloom.functions.times import millis_between, seconds_between
from auditloom.operators.intervals import join_band
from auditloom.operators.ranking import top_n
from auditloom.operators.skew import find_hot_keys, salted_join
from auditloom.operators.timelines import (
    RunningAggregate,
    with_running_aggregates,
    running_row_number,
)
from auditloom.sources.tables import EVENT_KEY
from auditloom.sources.workspace import materialize


def request_chains(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top requests by call count, with their operations in order of first occurrence.

    Requests are ranked by count first, so operation names are only collected for the top ``limit`` requests.
    """
    steps = filter_request_events(filter_named_events(events))
    call_counts = (
        steps.groupBy("request_id").agg(count_as("calls")).filter(F.col("calls") > 1)
    )
    ordered_operations = F.sort_array(F.collect_list("first_use"))["event_name"]
    chains = (
        steps.join(top_n(call_counts, limit, "calls", "request_id"), "request_id")
        .groupBy("request_id", "calls", "event_source", "event_name")
        .agg(
            F.min(event_order_struct("event_name")).alias("first_use"),
            F.max("event_time").alias("last_use"),
        )
        .groupBy("request_id", "calls")
        .agg(
            F.size(F.collect_set("event_source")).cast("long").alias("services"),
            F.min("first_use.event_time").alias("first_seen"),
            F.max("last_use").alias("last_seen"),
            millis_between(F.min("first_use.event_time"), F.max("last_use")).alias(
                "duration_ms"
            ),
            F.array_join(F.array_distinct(ordered_operations), " → ").alias(
                "call_sequence"
            ),
        )
    )
    return top_n(chains, limit, "calls", "request_id")


def request_timelines(events: DataFrame, request_id: str | None = None) -> DataFrame:
    """Return each request's numbered steps with caller, role and outcome, optionally filtered to one request."""
    steps = filter_request_events(filter_named_events(events), request_id)
    numbered_steps = with_running_aggregates(
        steps, ["request_id"], ties=["event_id"], step=running_row_number()
    )
    return order_request_trace(numbered_steps, request_id).select(
        "event_id",
        "event_time",
        "request_id",
        "step",
        "event_source",
        "event_name",
        "identity_type",
        classifiers.outcome_code().alias("outcome"),
        F.when(F.col("read_only"), "read").otherwise("write").alias("access_kind"),
        "user_name",
        "issuer_name",
        "source_ip",
    )


def step_latencies(events: DataFrame, request_id: str | None = None) -> DataFrame:
    """Compute the latency between consecutive steps of each request, optionally filtered to one request."""
    steps = with_running_aggregates(
        filter_request_events(filter_named_events(events), request_id),
        ["request_id"],
        ties=["event_id"],
        include_current=False,
        previous_time=RunningAggregate(F.max, F.col("event_time")),
    )
    latency = millis_between("previous_time", "event_time")
    return order_request_trace(steps, request_id).select(
        "event_id",
        "event_time",
        "request_id",
        "event_source",
        "event_name",
        latency.alias("latency_ms"),
        classifiers.latency_class(latency).alias("latency_class"),
    )


def caller_context(
    events: DataFrame, request_id: str | None = None, seconds: int = 5
) -> DataFrame:
    """Return the caller's events around the start of the given request, or of every failed request by default."""
    request_events = (
        filter_requests_matching(events, all_not_null("error_code"))
        if request_id is None
        else filter_request_events(events, request_id)
    )
    anchors = (
        request_events.groupBy(F.col("request_id").alias("anchor_request_id"))
        .agg(F.min(event_order_struct("identity_id")).alias("first"))
        .select(
            "anchor_request_id",
            "first.identity_id",
            F.col("first.event_time").alias("anchor_time"),
        )
    )
    candidate_events = filter_named_events(
        filter_request_time_range(events, request_id, seconds)
    )
    context = join_band(
        materialize(anchors, "anchors"),
        candidate_events,
        ["identity_id"],
        "anchor_time",
        -seconds,
        seconds,
    )
    return order_request_trace(context, request_id).select(
        "anchor_request_id",
        "event_id",
        "event_time",
        seconds_between("anchor_time", "event_time").alias("offset_seconds"),
        "event_name",
        "event_source",
        classifiers.outcome_flag().alias("outcome"),
        "request_id",
    )


def control_loop_calls(
    events: DataFrame,
    service: str = "autoscaling",
    role: str = "AutoScaling",
    limit: int = 20,
) -> DataFrame:
    """Return the latest calls made by a control loop, matched by invoking service or role name substring."""
    calls = filter_named_events(events).filter(
        is_service("invoked_by", service) | contains_any("issuer_name", role)
    )
    return with_json(
        get_latest_events(calls, limit),
        "request_parameters",
        instance_id="instancesSet.items[0].instanceId",
        all_instances="includeAllInstances",
    ).select(
        "event_id",
        "event_time",
        "event_name",
        "event_source",
        "identity_type",
        "user_name",
        "issuer_name",
        "invoked_by",
        "instance_id",
        "all_instances",
        classifiers.outcome_flag().alias("outcome"),
    )


def failed_requests(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest failed calls that have a request ID for tracing."""
    return get_latest_events(
        events.filter(all_not_null("event_name", "error_code", "request_id")), limit
    ).select(
        "event_id",
        "event_time",
        "request_id",
        "event_name",
        "event_source",
        "error_code",
        "error_message",
        "identity_arn",
        "issuer_name",
    )


def failed_request_diagnosis(events: DataFrame) -> DataFrame:
    """Return one row per failed request with its first failure, error class and the caller's prior success count.

    No prior successes suggests invalid credentials, while many suggest that something changed.
    """
    detail_columns = (
        "event_name",
        "event_source",
        "error_code",
        "identity_arn",
        "issuer_name",
    )
    request_events = filter_request_events(events)
    failures = materialize(
        request_events.filter(all_not_null("error_code"))
        .groupBy("request_id")
        .agg(
            F.min(event_order_struct("identity_id", *detail_columns)).alias("first"),
            count_as("errors"),
        )
        .select("request_id", "first.*", "errors"),
        "failures",
    )
    last_failures = failures.groupBy("identity_id").agg(
        F.max("event_time").alias("last_failure")
    )
    successful_events = events.filter(F.isnull("error_code")).select(
        "identity_id", *EVENT_KEY
    )
    hot_keys = find_hot_keys(events, ["identity_id"])
    success_counts = (
        salted_join(
            successful_events,
            last_failures,
            ["identity_id"],
            salt_by=EVENT_KEY,
            hot=hot_keys,
        )
        .filter(F.col("event_time") < F.col("last_failure"))
        .groupBy("identity_id", "event_time")
        .agg(count_as("successes"))
    )
    timeline = with_running_aggregates(
        failures.unionByName(success_counts, allowMissingColumns=True),
        ["identity_id"],
        ties=[all_not_null("successes")],
        hot=hot_keys,
        prior_successes=RunningAggregate(F.sum, F.coalesce("successes", F.lit(0))),
    )
    failed_request_events = salted_join(
        request_events, failures.select("request_id"), ["request_id"], salt_by=EVENT_KEY
    )
    call_counts = failed_request_events.groupBy("request_id").agg(count_as("calls"))
    return timeline.join(call_counts, "request_id").select(
        "request_id",
        F.col("event_time").alias("failed_at"),
        *detail_columns,
        classifiers.error_class().alias("error_class"),
        "calls",
        "errors",
        "prior_successes",
    )


def resource_history(
    events: DataFrame, resources: DataFrame, resource_name: str | None = None
) -> DataFrame:
    """Return each resource's events, numbered chronologically and optionally filtered to one resource."""
    name_column = F.col("resource_name")
    resource_refs = resources.filter(
        name_column.isNotNull()
        if resource_name is None
        else name_column == resource_name
    )
    hot_event_keys = find_hot_keys(resource_refs, EVENT_KEY)
    hot_resource_keys = find_hot_keys(resource_refs, ["resource_name"])
    distinct_refs = resource_refs.select(name_column, *EVENT_KEY).distinct()
    resource_events = salted_join(
        distinct_refs, events, EVENT_KEY, salt_by=["resource_name"], hot=hot_event_keys
    )
    return with_running_aggregates(
        resource_events,
        ["resource_name"],
        ties=["event_id"],
        hot=hot_resource_keys,
        step=running_row_number(),
    ).select(
        "resource_name",
        "event_id",
        "event_time",
        "step",
        "event_name",
        "event_source",
        "identity_arn",
        "read_only",
        "error_code",
    )


def request_bottlenecks(events: DataFrame) -> DataFrame:
    """Return the highest-latency step of each request with a nonzero duration, choosing the earliest on ties."""
    sort_key = F.struct(
        -F.col("latency_ms"), "event_time", "event_id", "event_source", "event_name"
    )
    return (
        step_latencies(events)
        .filter(F.col("latency_ms") > 0)
        .groupBy("request_id")
        .agg(
            F.min(sort_key).alias("step"),
            F.max("latency_ms").alias("wait_ms"),
            F.sum("latency_ms").alias("duration_ms"),
        )
        .select(
            "request_id",
            "step.event_id",
            "step.event_time",
            "step.event_source",
            "step.event_name",
            "wait_ms",
            "duration_ms",
            percent("wait_ms", "duration_ms").alias("wait_pct"),
        )
    )
