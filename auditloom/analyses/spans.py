"""Span analyses that correlate events with requests by time range.

Services do not always propagate request IDs, so downstream calls are matched by time. A request's span contains its
own events and all other events in the accounts it touched, from its first event to its last.

By default, each analysis covers every request that entered through API Gateway. Given a ``request_id``, it covers only
that request, regardless of entry point.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditloom.analyses.selection import (
    filter_request_time_range,
    order_request_trace,
    filter_request_events,
    filter_requests_matching,
    filter_named_events,
)
from auditloom.functions.classifiers import (
    architecture_layer,
    is_gateway_call,
    outcome_code,
)
from auditloom.functions.columns import all_not_null
from auditloom.functions.json_fields import with_json
from auditloom.functions.times import millis_between
from auditloom.operators.intervals import join_intervals
from auditloom.operators.skew import salted_join
from auditloom.sources.tables import EVENT_KEY
from auditloom.sources.workspace import materialize

TARGET_PATHS = {"function_name": "functionName", "table_name": "tableName"}


def span_trace(events: DataFrame, request_id: str | None = None) -> DataFrame:
    """Return the calls in each span, with their offset from its first call and their target function, table and key."""
    detail_cols = (
        "event_source",
        "event_name",
        "identity_type",
        "issuer_name",
        "outcome",
        *TARGET_PATHS,
        "item_key",
    )
    spans = _build_spans(events, request_id)
    candidates = _get_candidate_events(events, request_id)
    calls = _join_span_events(spans, candidates)
    first_call_time = F.col("span_start")
    # Offsets start at the request's first event. If it is unnamed, and so excluded, use the span's first named event.
    unnamed_start_spans = spans.filter(
        ~F.col("first_named").eqNullSafe(first_call_time)
    )
    if not unnamed_start_spans.isEmpty():
        leading_intervals = unnamed_start_spans.withColumn(
            "span_end", F.coalesce("first_named", "span_end")
        )
        first_calls = (
            _join_span_events(leading_intervals, candidates)
            .groupBy("span_request_id")
            .agg(F.min("event_time").alias("origin"))
        )
        calls = salted_join(
            calls,
            materialize(first_calls, "origins"),
            ["span_request_id"],
            "left",
            salt_by=EVENT_KEY,
        )
        first_call_time = F.coalesce("origin", first_call_time)
    calls = with_json(
        order_request_trace(calls, request_id),
        "request_parameters",
        **TARGET_PATHS,
        item_key="Key",
    )
    offset_ms = millis_between(first_call_time, "event_time").alias("offset_ms")
    return calls.withColumn("outcome", outcome_code()).select(
        "span_request_id",
        "event_id",
        "event_time",
        offset_ms,
        *detail_cols,
        "source_ip",
    )


def span_roles(events: DataFrame, request_id: str | None = None) -> DataFrame:
    """Return the roles active in each span, with the operations they called and the call times."""
    role_calls = _get_span_events(events, request_id, all_not_null("issuer_arn"))
    calls = role_calls.select(
        "span_request_id",
        "issuer_name",
        "issuer_arn",
        "event_source",
        "event_name",
        "event_time",
    )
    return order_request_trace(calls.distinct(), request_id)


def span_parameters(events: DataFrame, request_id: str | None = None) -> DataFrame:
    """Return the request parameters, HTTP status and architecture layer of every call in each span."""
    calls = order_request_trace(_get_span_events(events, request_id), request_id)
    return with_json(calls, "response_elements", http_status="statusCode").select(
        "span_request_id",
        "event_id",
        "event_time",
        "event_source",
        "event_name",
        "request_parameters",
        "http_status",
        architecture_layer().alias("layer"),
    )


def span_errors(events: DataFrame, request_id: str | None = None) -> DataFrame:
    """Return the failed calls in each span, with their target function or table."""
    failures = order_request_trace(
        _get_span_events(events, request_id, all_not_null("error_code")), request_id
    )
    return with_json(failures, "request_parameters", **TARGET_PATHS).select(
        "span_request_id",
        "event_id",
        "event_time",
        "event_source",
        "event_name",
        "error_code",
        "error_message",
        *TARGET_PATHS,
    )


def _get_span_events(
    events: DataFrame, request_id: str | None, condition: Column | None = None
) -> DataFrame:
    """Return one row per span (``span_request_id``) and named event in it, optionally filtered by ``condition``."""
    candidates = _get_candidate_events(events, request_id)
    return _join_span_events(
        _build_spans(events, request_id),
        candidates if condition is None else candidates.filter(condition),
    )


def _join_span_events(spans: DataFrame, candidates: DataFrame) -> DataFrame:
    return join_intervals(spans, candidates, ["scope"], "span_start", "span_end")


def _build_spans(events: DataFrame, request_id: str | None) -> DataFrame:
    """Build one row per request and scope, with the timestamps of the request's first, last and first named events."""
    request_events = (
        filter_requests_matching(events, is_gateway_call())
        if request_id is None
        else filter_request_events(events, request_id)
    )
    event_time = F.col("event_time")
    request_window = Window.partitionBy("span_request_id")
    time_aggs = {
        "span_start": (F.min, event_time),
        "span_end": (F.max, event_time),
        "first_named": (F.min, F.when(all_not_null("event_name"), event_time)),
    }
    spans = (
        request_events.groupBy(
            F.col("request_id").alias("span_request_id"), _scope_key().alias("scope")
        )
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in time_aggs.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(request_window)
                for name, (agg_func, _) in time_aggs.items()
            }
        )
    )
    return materialize(spans, "spans")


def _get_candidate_events(events: DataFrame, request_id: str | None) -> DataFrame:
    return filter_named_events(
        filter_request_time_range(events, request_id)
    ).withColumn("scope", _scope_key())


def _scope_key() -> Column:
    """Build the span join key from the recipient account, falling back to the request ID if the account is null."""
    return F.coalesce(
        F.concat(F.lit("account "), "recipient_account_id"),
        F.concat(F.lit("request "), "request_id"),
    )
