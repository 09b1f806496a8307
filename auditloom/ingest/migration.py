"""Migrate events from the normalised store to the flat store that reports read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import first_match
from auditloom.functions.measures import count_as
from auditloom.ingest.dimensions import resolve_facts
from auditloom.ingest.loader import missing_resources
from auditloom.operators.pruning import find_covering_ranges
from auditloom.sources import tables
from auditloom.sources.store import Store
from auditloom.sources.tables import DATE_COLUMN, EVENT_KEY
from auditloom.sources.workspace import materialize

KNOWN, REJECTED, MIGRATED = STATUSES = ("known", "rejected", "migrated")


def migrate_facts(store: Store) -> DataFrame:
    """Append missing facts and their resources to the flat store, and return daily fact counts by status.

    A fact is ``known`` if its key already exists in the flat store. It is ``rejected`` and written to
    ``rejected_facts`` if its service cannot be resolved, since every flat event requires one. The normalised tables are
    not modified. Events are written last, so an interrupted migration is safe to rerun.
    """
    facts = store.read(tables.FACTS)
    values, identities, issuers = map(
        store.read, (tables.DIMENSION_VALUES, tables.IDENTITIES, tables.ISSUERS)
    )
    ranges = find_covering_ranges(facts)
    existing_keys = store.read(tables.EVENTS, ranges).select(
        *EVENT_KEY, F.lit(True).alias("is_stored")
    )
    status = first_match(
        {KNOWN: F.col("is_stored"), REJECTED: F.isnull("event_source")}, MIGRATED
    )
    classified = resolve_facts(facts, values, identities, issuers).join(
        existing_keys, list(EVENT_KEY), "left"
    )
    with store.load() as load:
        classified = load.scratch.materialize(classified.withColumn("status", status))
        migrated, rejected = (
            classified.filter(F.col("status") == status)
            for status in (MIGRATED, REJECTED)
        )
        resources = store.read(tables.FACT_RESOURCES).join(
            migrated, list(EVENT_KEY), "left_semi"
        )
        load.append_all(
            {
                tables.RESOURCES: missing_resources(
                    resources, store.read(tables.RESOURCES, ranges)
                ),
                tables.REJECTED_FACTS: facts.join(
                    rejected, list(EVENT_KEY), "left_semi"
                ),
            }
        )
        load.append(tables.EVENTS, migrated)
        counts = (
            F.count_if(F.col("status") == status).alias(status) for status in STATUSES
        )
        return materialize(
            classified.groupBy(DATE_COLUMN).agg(*counts), "migrated-days"
        )


def daily_contents(events: DataFrame) -> DataFrame:
    """Return daily counts of events, errors, and distinct services, operations, callers and roles."""
    day = F.col(DATE_COLUMN)
    total = F.sum("stored_events").alias("stored_events")
    by_operation = (
        events.groupBy(day, "event_source", "event_name")
        .agg(count_as("stored_events"), F.count("error_code").alias("errors"))
        .groupBy(day)
        .agg(
            total,
            F.sum("errors").alias("errors"),
            *_distinct_counts(services="event_source", operations="event_name")
        )
    )
    by_caller = events.select(day, "identity_arn", "issuer_arn").distinct().groupBy(day)
    return by_operation.join(
        by_caller.agg(*_distinct_counts(callers="identity_arn", roles="issuer_arn")),
        DATE_COLUMN,
    )


def _distinct_counts(**columns: str) -> list:
    return [F.count_distinct(column).alias(name) for name, column in columns.items()]
