"""Event filtering and ordering helpers shared across analyses."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.operators.pruning import filter_after, filter_since, filter_time_ranges
from auditloom.operators.ranking import top_n
from auditloom.operators.skew import HotKeys, salted_join
from auditloom.sources.tables import EVENT_KEY
from auditloom.sources.workspace import materialize


def filter_named_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``event_name``."""
    return events.filter(F.isnotnull("event_name"))


def filter_request_events(
    events: DataFrame, request_id: str | None = None
) -> DataFrame:
    """Return the events for ``request_id`` or, by default, all events with a non-null request ID."""
    return events.filter(
        F.isnotnull("request_id")
        if request_id is None
        else F.col("request_id") == request_id
    )


def filter_requests_matching(
    events: DataFrame, condition: Column, hot: HotKeys | None = None
) -> DataFrame:
    """Return all events of requests where any event matches ``condition``. ``hot`` is forwarded to ``salted_join``."""
    request_events = filter_request_events(events)
    # Materialize the IDs so their size is known and a small set can be broadcast without shuffling the log.
    matching_ids = materialize(
        request_events.filter(condition).select("request_id").distinct(), "requests"
    )
    return salted_join(
        request_events, matching_ids, ["request_id"], salt_by=EVENT_KEY, hot=hot
    )


def filter_recent_events(events: DataFrame, as_of: datetime, hours: float) -> DataFrame:
    """Return events since ``hours`` before ``as_of``, including any with a timestamp later than ``as_of``."""
    return filter_after(events, as_of - timedelta(hours=hours))


def filter_request_time_range(
    events: DataFrame, request_id: str | None, margin_seconds: int = 0
) -> DataFrame:
    """Return events from any caller within a request's time range, or all events if ``request_id`` is None.

    The time bounds are collected first so that tracing the request can prune most of the log.
    """
    if request_id is None:
        return events
    event_micros = F.unix_micros("event_time")
    margin_micros = margin_seconds * 1_000_000
    start, end = (
        filter_request_events(events, request_id)
        .agg(F.min(event_micros) - margin_micros, F.max(event_micros) + margin_micros)
        .first()
    )
    return filter_time_ranges(events, [] if start is None else [(start, end)])


def get_latest_events(events: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` events, breaking ties by ``event_id``.

    The cutoff is computed from ``event_time`` alone, so other columns are only read for roughly the last day.
    """
    cutoff_time = (
        top_n(events.select("event_time"), limit, "event_time")
        .agg(F.min("event_time"))
        .scalar()
    )
    return top_n(filter_since(events, cutoff_time), limit, "event_time", "event_id")


def order_request_trace(df: DataFrame, request_id: str | None) -> DataFrame:
    """Sort a single request's rows by time for readability. Skip the sort if ``request_id`` is None."""
    return (
        df
        if request_id is None
        else df.orderBy([name for name in EVENT_KEY[::-1] if name in df.columns])
    )
