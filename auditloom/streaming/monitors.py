"""Streaming monitors over flat events, which may arrive out of order.

Each monitor keeps its state in Spark's state store and upserts only the rows that a micro-batch changed, so cost
scales with batch size and reprocessing a batch is idempotent.

There is no watermark: late events are never dropped, and the on-disk state grows without bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditloom.analyses.reliability import create_then_not_found
from auditloom.analyses.selection import filter_request_events, filter_named_events
from auditloom.functions.classifiers import is_access_denied, outcome_code
from auditloom.functions.columns import all_not_null
from auditloom.functions.measures import count_as, event_order_struct, first_last_seen
from auditloom.functions.times import time_slot
from auditloom.sources.store import Store
from auditloom.sources.tables import (
    DENIED_BURSTS,
    MISSING_AFTER_CREATE,
    REQUEST_STATES,
    Table,
)
from auditloom.streaming.feeds import start_loading


def denied_bursts(
    events: DataFrame, minutes: int = 10, threshold: int = 5
) -> DataFrame:
    """Find source IPs with over ``threshold`` denied calls in a tumbling window. Supports batch and streaming input.

    Streaming does not support distinct counts, so callers are deduplicated per window and unioned in as extra rows.
    This keeps every state row a fixed size, regardless of how many callers share an IP.
    """
    window_start = F.timestamp_seconds(
        time_slot("event_time", minutes * 60) * (minutes * 60)
    )
    denied = (
        filter_named_events(events)
        .filter(is_access_denied())
        .withColumn("window_start", window_start)
    )
    group_keys = ["source_ip", "window_start"]
    callers = (
        denied.filter(all_not_null("identity_arn"))
        .select(*group_keys, "identity_arn")
        .dropDuplicates()
    )
    return (
        denied.select(*group_keys, "event_time")
        .unionByName(callers, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            F.count("event_time").alias("failures"),
            F.count("identity_arn").alias("callers"),
            *first_last_seen(),
        )
        .filter(F.col("failures") > threshold)
    )


def request_states(events: DataFrame) -> DataFrame:
    """Summarize the current state of each request with more than one call. Supports batch and streaming input."""
    return (
        filter_request_events(filter_named_events(events))
        .groupBy("request_id")
        .agg(
            count_as("calls"),
            F.size(F.collect_set("event_source")).cast("long").alias("services"),
            F.count("error_code").alias("errors"),
            *first_last_seen(),
            F.max(event_order_struct(outcome_code().alias("outcome")))["outcome"].alias(
                "last_outcome"
            ),
        )
        .filter(F.col("calls") > 1)
    )


def start_denied_bursts(
    events: DataFrame, store: Store, *, interval: str | None = None, **options
) -> StreamingQuery:
    """Start upserting alerts into the ``denied_bursts`` table. ``options`` are forwarded to ``denied_bursts()``."""
    return _start_upserting(
        denied_bursts(events, **options), store, DENIED_BURSTS, "update", interval
    )


def start_request_states(
    events: DataFrame, store: Store, *, interval: str | None = None
) -> StreamingQuery:
    """Start upserting one row per request into the ``request_states`` table."""
    return _start_upserting(
        request_states(events), store, REQUEST_STATES, "update", interval
    )


def start_missing_after_create(
    events: DataFrame, store: Store, *, interval: str | None = None, seconds: int = 60
) -> StreamingQuery:
    """Start recording buckets reported missing shortly after creation, regardless of which event arrives first."""
    return _start_upserting(
        create_then_not_found(events, seconds),
        store,
        MISSING_AFTER_CREATE,
        "append",
        interval,
    )


def _start_upserting(
    df: DataFrame, store: Store, table: Table, mode: str, interval: str | None
) -> StreamingQuery:
    return start_loading(
        df,
        store,
        table.name,
        lambda load, batch_df: load.append(table, batch_df),
        output_mode=mode,
        interval=interval,
    )
