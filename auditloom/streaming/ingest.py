"""Streaming ingestion of raw envelopes.

A duplicate can arrive arbitrarily late, so no watermark could bound the deduplication state. Seen events are therefore
tracked in tables partitioned by day rather than in streaming state, and each micro-batch reads only the time ranges
that cover its events. Envelopes are expected in ``fetch_seq`` order across micro-batches.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditloom.functions.measures import count_as
from auditloom.functions.times import hour_start
from auditloom.ingest.envelopes import normalize, filter_new_events
from auditloom.ingest.loader import FLAT, Layout, add_envelopes
from auditloom.operators.pruning import find_covering_ranges, expand_to_hours
from auditloom.sources.store import Load, Store
from auditloom.sources.tables import COUNTED_EVENTS, HOURLY_ACTIVITY
from auditloom.streaming.feeds import start_loading


def start_ingest(
    envelopes: DataFrame,
    store: Store,
    *,
    layout: Layout = FLAT,
    interval: str | None = None,
) -> StreamingQuery:
    """Start loading deduplicated events and their resources, with no lateness limit. Quarantine invalid envelopes."""
    checkpoint_name = f"ingest_{layout.events.name}"
    return start_loading(
        envelopes,
        store,
        checkpoint_name,
        partial(add_envelopes, layout=layout),
        interval=interval,
    )


def start_hourly_activity(
    envelopes: DataFrame, store: Store, *, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the ``hourly_activity`` table directly from raw envelopes."""
    return start_loading(
        envelopes, store, HOURLY_ACTIVITY.name, add_hourly_activity, interval=interval
    )


def add_hourly_activity(load: Load, envelopes: DataFrame) -> None:
    """Record new events and recompute the call, write and error counts for each hour and service in the batch.

    Recomputing the counts instead of incrementing them makes it safe to retry a partially completed batch.
    """
    store = load.store
    group_keys = [hour_start("event_time").alias("hour_start"), "event_source"]
    events = load.scratch.materialize(
        normalize(envelopes, ["event_source", "read_only", "error_code"])
    )
    time_ranges = find_covering_ranges(events)
    load.append(
        COUNTED_EVENTS,
        filter_new_events(events, store.read(COUNTED_EVENTS, time_ranges)),
    )
    totals = (
        store.read(COUNTED_EVENTS, expand_to_hours(time_ranges))
        .groupBy(group_keys)
        .agg(
            count_as("calls"),
            F.count_if(~F.col("read_only")).alias("write_calls"),
            F.count("error_code").alias("errors"),
        )
    )
    load.append(
        HOURLY_ACTIVITY,
        totals.join(
            events.select(group_keys).distinct(), list(HOURLY_ACTIVITY.upsert_key)
        ),
    )
