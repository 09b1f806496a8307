"""Load a batch of envelopes into the store. Shared by daily and streaming ingestion."""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.measures import count_as
from auditloom.functions.text import null_if_empty
from auditloom.ingest import dimensions
from auditloom.ingest.envelopes import (
    EVENT_ATTRIBUTES,
    get_valid_deliveries,
    validate_envelopes,
    deduplicate_deliveries,
    filter_new_events,
    get_rejected_envelopes,
    explode_resources,
    status_counts,
)
from auditloom.operators.pruning import Range, summarize_hours
from auditloom.session import run_in_parallel
from auditloom.sources import tables
from auditloom.sources.store import Load, Store
from auditloom.sources.tables import EVENT_KEY, Table

# Adds dimension foreign keys to new events.
ForeignKeyAssigner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """A storage layout for events.

    ``add_dimensions`` takes a load and its valid deliveries, appends new dimension rows, and returns a function that
    adds the corresponding foreign keys to events.
    """

    events: Table
    resources: Table
    ledger: Table
    add_dimensions: Callable[[Load, DataFrame], ForeignKeyAssigner]


@dataclass(frozen=True)
class LoadCounters:
    """Load metrics. Counts are per delivery, so ``processed`` includes duplicates and already stored events.

    ``undated`` counts the envelopes that a daily load quarantined because they have no ``envelope_time``.
    """

    processed: int = 0
    skipped: int = 0
    failed: int = 0
    undated: int = 0
    services: frozenset[str] = frozenset()
    error_codes: frozenset[str] = frozenset()
    elapsed_seconds: float = 0.0

    def __add__(self, other: "LoadCounters") -> "LoadCounters":
        pairs = zip(vars(self).values(), vars(other).values())
        return LoadCounters(
            *(
                left | right if isinstance(left, frozenset) else left + right
                for left, right in pairs
            )
        )

    @property
    def services_seen(self) -> int:
        return len(self.services)

    @property
    def error_codes_seen(self) -> int:
        return len(self.error_codes)

    @property
    def events_per_second(self) -> float:
        return self.processed / self.elapsed_seconds if self.elapsed_seconds else 0.0

    def __str__(self) -> str:
        return (
            f"{self.processed:,} processed, {self.skipped:,} skipped and {self.failed:,} failed "
            f"in {self.elapsed_seconds:.1f} s ({self.events_per_second:,.0f} events/s); "
            f"{self.services_seen} services and {self.error_codes_seen} error codes seen"
        ) + (
            f"; {self.undated:,} without a readable time quarantined"
            if self.undated
            else ""
        )


def _add_callers(load: Load, deliveries: DataFrame) -> ForeignKeyAssigner:
    invokers, callers = run_in_parallel(
        load.store.spark,
        lambda: dimensions.assign_value_ids(load, deliveries, [dimensions.INVOKER]),
        lambda: dimensions.assign_identity_ids(load, deliveries),
    )

    def add_foreign_keys(events: DataFrame) -> DataFrame:
        return dimensions.with_identity_id(events, callers, deliveries)

    load.append_in_turn(dimensions.build_new_caller_rows(callers, invokers))
    return add_foreign_keys


def _add_all_dimensions(load: Load, deliveries: DataFrame) -> ForeignKeyAssigner:
    values, callers, issuers = run_in_parallel(
        load.store.spark,
        lambda: dimensions.assign_value_ids(load, deliveries),
        lambda: dimensions.assign_identity_ids(load, deliveries),
        lambda: dimensions.assign_issuer_ids(load, deliveries),
    )

    def add_foreign_keys(events: DataFrame) -> DataFrame:
        return (
            events.transform(dimensions.with_identity_id, callers, deliveries)
            .transform(dimensions.with_issuer_id, issuers, deliveries)
            .transform(dimensions.with_value_ids, values, deliveries)
        )

    load.append_in_turn(
        {
            tables.ISSUERS: dimensions.filter_new_rows(issuers),
            **dimensions.build_new_caller_rows(callers, values),
        }
    )
    return add_foreign_keys


FLAT = Layout(tables.EVENTS, tables.RESOURCES, tables.LEDGER, _add_callers)
STAR = Layout(
    tables.FACTS, tables.FACT_RESOURCES, tables.FACT_LEDGER, _add_all_dimensions
)


def add_envelopes(
    load: Load, envelopes: DataFrame, layout: Layout = FLAT, needs_day: bool = False
) -> LoadCounters:
    """Write the envelopes' new events with their resources, and quarantine the invalid envelopes.

    Already stored events are skipped, and new events are written only after their resources and dimension rows. The
    load is therefore idempotent, and rerunning it after an interruption completes the remaining writes.

    Payloads are parsed once, into a staging table, and events are deduplicated once. Reads of stored events are pruned
    to the time ranges that cover the batch.

    Args:
        needs_day: also quarantine envelopes without an ``envelope_time``, and count them separately.
    """
    start_time, store = time.monotonic(), load.store
    validated = load.scratch.materialize(
        validate_envelopes(envelopes, [*EVENT_ATTRIBUTES, "resources"], needs_day)
    )
    deliveries = get_valid_deliveries(validated)

    def stage_events_and_append_resources() -> tuple[LoadCounters, DataFrame]:
        counters, ranges = _count_outcomes(validated, needs_day)
        events = filter_new_events(
            deduplicate_deliveries(deliveries), store.read(layout.events, ranges)
        )
        events = load.scratch.materialize(events)
        load.append(
            layout.resources,
            missing_resources(
                explode_resources(events), store.read(layout.resources, ranges)
            ),
        )
        return counters, events

    (counters, events), add_foreign_keys, _ = run_in_parallel(
        store.spark,
        stage_events_and_append_resources,
        lambda: layout.add_dimensions(load, deliveries),
        lambda: load.append(tables.QUARANTINE, get_rejected_envelopes(validated)),
    )
    load.append(layout.events, add_foreign_keys(events))
    return replace(counters, elapsed_seconds=time.monotonic() - start_time)


def missing_resources(resources: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the resources of new events, excluding any already written by an interrupted load."""
    return resources.join(stored, [*EVENT_KEY, "resource_index"], "left_anti")


def store_totals(events: DataFrame) -> DataFrame:
    """Return one row with the event count and distinct service count of a flat store."""
    return events.agg(
        count_as("store_events"),
        F.count_distinct("event_source").alias("store_services"),
    )


def events_with_resource_counts(store: Store) -> DataFrame:
    """Return the events of a flat store with ``resource_count``, the number of stored resource rows per event."""
    counts = (
        store.read(tables.RESOURCES).groupBy(*EVENT_KEY).agg(count_as("resource_count"))
    )
    return (
        store.read(tables.EVENTS)
        .join(counts, list(EVENT_KEY), "left")
        .fillna(0, ["resource_count"])
    )


def _count_outcomes(
    validated: DataFrame, needs_day: bool
) -> tuple[LoadCounters, list[Range]]:
    """Compute the load counters and the time ranges covering the valid events in a single aggregation."""
    is_valid = F.isnull("reason")
    is_undated = F.isnull("envelope_time") & F.lit(needs_day)
    masked = {
        "status": F.when(~is_undated, F.col("status")),
        "event_time": F.when(is_valid, F.col("event_time")),
    }
    set_aggs = (
        F.collect_set(F.when(is_valid, col))
        for col in (F.col("event_source"), null_if_empty("error_code"))
    )
    ranges, hourly = summarize_hours(
        validated.withColumns(masked),
        *status_counts(),
        F.count_if(is_undated),
        *set_aggs,
    )
    counters = (
        LoadCounters(*counts, frozenset(services), frozenset(codes))
        for *counts, services, codes in hourly
    )
    return sum(counters, LoadCounters()), ranges
