"""Jobs that backfill a streaming query by replaying a stored table through it.

When rerun with the same ``store_dir``, an interrupted job resumes from its checkpoint. Only the columns that a job uses
are replayed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auditloom.ingest.loader import events_with_resource_counts
from auditloom.plans.inputs import open_store, read_envelopes, read_events
from auditloom.sources import tables
from auditloom.sources.store import Store
from auditloom.sources.tables import EVENT_KEY
from auditloom.streaming import ingest, monitors
from auditloom.streaming.feeds import replay


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Ingest envelopes as a stream with exactly-once semantics and return the stored events."""
    store = open_store(spark, store_dir)
    _replay_into_store(
        ingest.start_ingest,
        store,
        read_envelopes(spark, data_dir),
        "fetch_seq",
        deliveries,
    )
    stored_events = events_with_resource_counts(store)
    return stored_events.select(
        *EVENT_KEY, "event_name", "event_source", "user_name", "resource_count"
    )


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain hourly call, write and error counts per service from the raw envelope stream."""
    store = open_store(spark, store_dir)
    _replay_into_store(
        ingest.start_hourly_activity,
        store,
        read_envelopes(spark, data_dir),
        "fetch_seq",
        deliveries,
    )
    return store.read(tables.HOURLY_ACTIVITY).drop(tables.DATE_COLUMN)


def stream_denied_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Alert on source IPs with more than five denied calls in a ten-minute window."""
    store = open_store(spark, store_dir)
    events = read_events(spark, data_dir).select(
        "event_time", "event_name", "error_code", "source_ip", "identity_arn"
    )
    _replay_into_store(
        monitors.start_denied_bursts, store, events, "event_time", deliveries
    )
    return store.read(tables.DENIED_BURSTS)


def stream_request_chains(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain the current state of every request that has more than one call."""
    store = open_store(spark, store_dir)
    events = read_events(spark, data_dir).select(
        *EVENT_KEY, "request_id", "event_name", "event_source", "error_code"
    )
    _replay_into_store(
        monitors.start_request_states, store, events, "event_time", deliveries
    )
    return store.read(tables.REQUEST_STATES)


def stream_create_then_not_found(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Monitor the event stream for buckets that return a not-found error within a minute of creation."""
    store = open_store(spark, store_dir)
    events = read_events(spark, data_dir).select(
        *EVENT_KEY, "event_name", "error_code", "request_parameters"
    )
    _replay_into_store(
        monitors.start_missing_after_create, store, events, "event_time", deliveries
    )
    return store.read(tables.MISSING_AFTER_CREATE)


def _replay_into_store(
    start: Callable[[DataFrame, Store], StreamingQuery],
    store: Store,
    rows: DataFrame,
    order_by: str,
    deliveries: int,
) -> None:
    replay_dir = f"{store.root}/replays/{start.__name__.removeprefix('start_')}"
    replay(
        rows,
        replay_dir,
        lambda stream_df: start(stream_df, store),
        order_by,
        deliveries,
    )
