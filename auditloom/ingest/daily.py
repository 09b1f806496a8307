"""Incremental loads by UTC day, with a ledger that tracks completed days.

Envelopes are selected by the date of ``envelope_time``, which the lookup API indexes them by. Their events are
partitioned by the date of ``event_time``. The two dates usually match.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.functions.columns import first_match
from auditloom.functions.measures import count_as
from auditloom.functions.times import trailing_dates, timestamp_literal, utc_date
from auditloom.ingest.envelopes import (
    FAILED,
    PROCESSED,
    SKIPPED,
    get_valid_deliveries,
    validate_envelopes,
    filter_new_events,
    status_counts,
)
from auditloom.ingest.loader import FLAT, STAR, Layout, LoadCounters, add_envelopes
from auditloom.operators.calendars import day_range, days_to_df
from auditloom.operators.pruning import (
    filter_date_range,
    find_covering_ranges,
    filter_time_ranges,
)
from auditloom.operators.ranking import first_per_key
from auditloom.session import cached, shuffle_partitions
from auditloom.sources.store import Store
from auditloom.sources.tables import DATE_COLUMN, EVENT_KEY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Result of ``load_days``. A normal run sets ``counters``; a dry run sets ``preview`` from ``preview_days``."""

    pending_days: list[date]
    skipped_days: list[date]
    counters: LoadCounters = LoadCounters()
    preview: DataFrame | None = None


def load_days(
    store: Store,
    envelopes: DataFrame,
    run_date: date,
    days_back: int = 1,
    *,
    max_per_day: int | None = None,
    force: bool = False,
    dry_run: bool = False,
    layout: Layout = FLAT,
    days_at_once: int = 10,
    now: datetime | None = None,
) -> LoadReport:
    """Load ``run_date`` and the preceding ``days_back`` days, skipping days marked complete in the ledger.

    Days are loaded in batches, oldest first, and recorded in the ledger after their data is written. An interrupted
    run keeps its completed batches and is safe to rerun. Envelopes without a valid ``envelope_time`` are quarantined.

    Args:
        max_per_day: for trial runs, load only the latest N envelopes per day. None or 0 means no limit.
        force: clear and reload all requested days regardless of the ledger, to pick up late-arriving events.
            A cleared event whose envelope is dated on another day is restored when that day is force-loaded.
        dry_run: report what the load would do without writing anything.
        days_at_once: number of days per batch. If an event is delivered in two batches, the earlier one's copy is kept.
        now: execution time to record in the ledger; defaults to the start of the run. Days that have not ended by
            then, or are loaded with ``max_per_day``, are marked incomplete and reprocessed by the next run.
    """
    now = now or datetime.now(timezone.utc)
    days = trailing_dates(run_date, days_back)
    completed = set() if force else _get_completed_days(store.read(layout.ledger), days)
    pending = [day for day in days if day not in completed]
    skipped = sorted(completed)
    if dry_run:
        retained_events = store.read(layout.events).filter(
            ~F.col(DATE_COLUMN).isin(days if force else [])
        )
        preview = preview_days(
            fetch_days(envelopes, pending, max_per_day), retained_events, pending
        )
        return LoadReport(pending, skipped, preview=preview)
    batches = [
        pending[start : start + days_at_once]
        for start in range(0, len(pending), days_at_once)
    ]
    batch_dfs = [
        fetch_days(envelopes, batch, max_per_day, with_undated=batch is batches[0])
        for batch in batches
    ]
    _warn_of_hidden_facts(store, layout)
    if force:
        _clear_days(store, layout, days, now)

    counters = LoadCounters()
    for batch, batch_df in zip(batches, batch_dfs):
        with store.load() as load:
            counters += add_envelopes(load, batch_df, layout, needs_day=True)
            load.append(
                layout.ledger,
                _build_ledger_entries(store.spark, batch, now, whole=not max_per_day),
            )
    log.info("Loaded %d days and skipped %d: %s", len(pending), len(skipped), counters)
    if not counters.processed and counters.skipped + counters.failed + counters.undated:
        log.warning(
            "Every envelope was rejected. Check the format and the payload's key, then load again by force"
        )
    return LoadReport(pending, skipped, counters)


def fetch_days(
    envelopes: DataFrame,
    days: Sequence[date],
    max_per_day: int | None = None,
    with_undated: bool = False,
) -> DataFrame:
    """Select the envelopes for the given days, optionally including those with a null ``envelope_time``.

    ``max_per_day`` is applied before validation, so invalid and duplicate rows count toward the limit.
    """
    if max_per_day and max_per_day < 0:
        raise ValueError(f"max_per_day must not be negative, got {max_per_day}")
    if not days:
        return envelopes.limit(0)
    timestamp = F.col("envelope_time")
    day = utc_date("envelope_time")
    in_range = (timestamp >= timestamp_literal(min(days))) & (
        timestamp < timestamp_literal(max(days) + timedelta(days=1))
    )
    is_requested = in_range & day.isin(list(days))
    include_undated = timestamp.isNull() & F.lit(with_undated)
    if not max_per_day:
        return envelopes.filter(is_requested | include_undated)
    selected = envelopes.filter(is_requested)
    # A full day is too large to rank in one task, so take the top N per salt bucket first.
    salt = F.pmod(
        F.xxhash64("fetch_seq"), F.lit(shuffle_partitions(envelopes.sparkSession))
    )
    for partition_keys in ([day, salt], [day]):
        selected = first_per_key(
            selected,
            partition_keys,
            F.desc("envelope_time"),
            "fetch_seq",
            count=max_per_day,
        )
    return selected.unionByName(envelopes.filter(include_undated))


def preview_days(
    envelopes: DataFrame, stored_events: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Count, per ``fetch_date``, the envelopes a load would process, skip and fail, and the events it would add."""
    validated = validate_envelopes(envelopes).withColumn(
        "fetch_date", utc_date("envelope_time")
    )
    metrics = ("envelopes", PROCESSED, SKIPPED, FAILED)
    with cached(
        validated.groupBy("fetch_date", *EVENT_KEY).agg(
            count_as("envelopes"), *status_counts()
        )
    ) as per_event:
        valid = per_event.filter(F.col(PROCESSED) > 0)
        new_events = filter_new_events(
            valid, filter_time_ranges(stored_events, find_covering_ranges(valid))
        )
        preview = (
            days_to_df(envelopes.sparkSession, days, "fetch_date")
            .join(
                per_event.groupBy("fetch_date").agg(
                    *(F.sum(c).alias(c) for c in metrics)
                ),
                "fetch_date",
                "left",
            )
            .join(
                new_events.groupBy("fetch_date").agg(count_as("new_events")),
                "fetch_date",
                "left",
            )
            .fillna(0)
        )
        # A dry run must not write, so collect the result (one row per day) while its input is still cached.
        return envelopes.sparkSession.createDataFrame(preview.toArrow(), preview.schema)


def reconcile(
    envelopes: DataFrame,
    stored_events: DataFrame,
    ledger: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Reconcile the ledger, stored events and raw input, returning one row per ``event_date``.

    A day marked complete in the ledger is ``complete``, or ``stale`` if valid events of that day are missing from the
    store. These are late arrivals that only a forced reload will add. Any other day is ``partial`` if it has stored
    events, otherwise ``pending``.
    """
    stored_keys, delivered_keys = (
        filter_date_range(df, start_date, end_date).select(
            *EVENT_KEY, F.lit(is_stored).alias("is_stored")
        )
        for df, is_stored in (
            (stored_events, True),
            (get_valid_deliveries(validate_envelopes(envelopes)), False),
        )
    )
    daily_counts = (
        stored_keys.unionByName(delivered_keys)
        .groupBy(*EVENT_KEY)
        .agg(F.bool_or("is_stored").alias("is_stored"))
        .groupBy(utc_date("event_time").alias(DATE_COLUMN))
        .agg(
            F.count_if("is_stored").alias("stored_events"),
            F.count_if(~F.col("is_stored")).alias("missing_events"),
        )
    )
    completed_days = _filter_completed_entries(ledger).select(
        F.col("ingested_date").alias(DATE_COLUMN), F.lit(True).alias("logged")
    )
    state_conditions = {
        "stale": F.col("logged") & (F.col("missing_events") > 0),
        "complete": F.col("logged"),
        "partial": F.col("stored_events") > 0,
    }
    return (
        day_range(envelopes.sparkSession, start_date, end_date, DATE_COLUMN)
        .join(completed_days, DATE_COLUMN, "left")
        .join(daily_counts, DATE_COLUMN, "left")
        .fillna({"logged": False, "stored_events": 0, "missing_events": 0})
        .withColumn("day_state", first_match(state_conditions, "pending"))
    )


def _warn_of_hidden_facts(store: Store, layout: Layout) -> None:
    has_flat = store.has(FLAT.events)
    if has_flat if layout is STAR else not has_flat and store.has(STAR.events):
        log.warning(
            "Reports read only the flat events of a store with both layouts; run migrate_normalized_store"
        )


def _clear_days(
    store: Store, layout: Layout, days: Sequence[date], now: datetime
) -> None:
    """Delete the days' data. Mark them incomplete first so that any later run, forced or not, reloads them."""
    with store.load() as load:
        load.append(
            layout.ledger, _build_ledger_entries(store.spark, days, now, whole=False)
        )
        for table in (layout.events, layout.resources):
            load.empty(table, days)


def _filter_completed_entries(ledger: DataFrame) -> DataFrame:
    """Return the ledger entries of completed days. Ledgers without the ``complete`` flag only list completed days."""
    return ledger.filter(F.coalesce("complete", F.lit(True)))


def _get_completed_days(ledger: DataFrame, days: Sequence[date]) -> set[date]:
    entries = _filter_completed_entries(ledger).filter(
        F.col("ingested_date").between(min(days), max(days))
    )
    return {entry.ingested_date for entry in entries.select("ingested_date").collect()}


def _build_ledger_entries(
    spark: SparkSession, days: Sequence[date], now: datetime, whole: bool
) -> DataFrame:
    is_past_day = F.col("ingested_date") < utc_date(timestamp_literal(now))
    entries = days_to_df(spark, days, "ingested_date")
    return entries.withColumns(
        {
            "execution_time": timestamp_literal(now),
            "complete": is_past_day & F.lit(whole),
        }
    )
