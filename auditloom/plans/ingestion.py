"""Jobs that validate and load raw input. Each returns the written rows or their counts, read back from the store."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.functions.times import utc_date
from auditloom.ingest import daily, dimensions, envelopes, integrity, loader, migration
from auditloom.operators.calendars import days_to_df
from auditloom.plans.inputs import (
    AS_OF,
    PERIOD_START,
    RUN_DATE,
    open_store,
    read_envelopes,
    read_events,
)
from auditloom.sources import pages, tables
from auditloom.sources.store import read_table
from auditloom.sources.tables import DATE_COLUMN, EVENT_KEY

log = logging.getLogger(__name__)


def load_pending_days(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days_back: int = 7,
    store_dir: str | None = None,
) -> DataFrame:
    """Load days missing from the ledger and return daily counts of fetched and stored rows."""
    store = open_store(spark, store_dir, data_dir)
    raw_df = read_envelopes(spark, data_dir)
    report = daily.load_days(store, raw_df, run_date, days_back)
    days = report.pending_days + report.skipped_days
    frames = {
        "fetched": daily.fetch_days(raw_df, report.pending_days).withColumn(
            DATE_COLUMN, utc_date("envelope_time")
        ),
        "stored_events": store.read(tables.EVENTS),
        "stored_resources": store.read(tables.RESOURCES),
    }
    action = (
        F.when(F.col(DATE_COLUMN).isin(report.pending_days), "load")
        .otherwise("skip")
        .alias("load_action")
    )
    return (
        _count_rows_per_day(spark, frames, days)
        .filter(F.col(DATE_COLUMN).isin(days))
        .select(DATE_COLUMN, action, *frames)
    )


def reload_days_forced(
    spark: SparkSession,
    data_dir: str,
    run_date: date = AS_OF.date(),
    days_back: int = 2,
    store_dir: str | None = None,
) -> DataFrame:
    """Delete and reload a date range, and return daily row counts before and after."""
    store = open_store(spark, store_dir, data_dir)
    existing_df = store.read(tables.EVENTS)
    days = daily.load_days(
        store, read_envelopes(spark, data_dir), run_date, days_back, force=True
    ).pending_days
    frames = {
        "events_before": existing_df,
        "events_after": store.read(tables.EVENTS),
        "resources_after": store.read(tables.RESOURCES),
    }
    counts_df = _count_rows_per_day(spark, frames, days).select(
        DATE_COLUMN, F.col(DATE_COLUMN).isin(days).alias("reloaded"), *frames
    )
    return counts_df.filter(F.col("reloaded") | (F.col("events_after") > 0))


def load_capped_trial(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days_back: int = 1,
    max_per_day: int | None = 500,
    store_dir: str | None = None,
) -> DataFrame:
    """Run a trial load of each day's latest envelopes into an empty store and return the stored events."""
    store = open_store(spark, store_dir)
    daily.load_days(
        store,
        read_envelopes(spark, data_dir),
        run_date,
        days_back,
        max_per_day=max_per_day,
    )
    fetch_date = utc_date(F.timestamp_seconds("event_time_epoch")).alias("fetch_date")
    events_df = loader.events_with_resource_counts(store)
    return events_df.select(
        *EVENT_KEY, fetch_date, "event_name", "event_source", "resource_count"
    )


def preview_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days_back: int = 7,
    store_dir: str | None = None,
) -> DataFrame:
    """Report per pending day what a load would process, skip, fail and add, without writing anything."""
    store = open_store(spark, store_dir or data_dir, data_dir)
    return daily.load_days(
        store, read_envelopes(spark, data_dir), run_date, days_back, dry_run=True
    ).preview


def load_run_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days_back: int = 7,
    store_dir: str | None = None,
) -> DataFrame:
    """Load pending days, log the duration and throughput, and return the run's counters with the store's totals."""
    store = open_store(spark, store_dir, data_dir)
    counters = daily.load_days(
        store, read_envelopes(spark, data_dir), run_date, days_back
    ).counters
    log.info(
        "The load took %.1f s, at %.0f events per second",
        counters.elapsed_seconds,
        counters.events_per_second,
    )
    names = ("processed", "skipped", "failed", "services_seen", "error_codes_seen")
    totals_df = loader.store_totals(store.read(tables.EVENTS))
    return totals_df.select(
        *(F.lit(getattr(counters, name)).cast("long").alias(name) for name in names),
        *totals_df.columns,
    )


def store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events and their services."""
    return loader.store_totals(read_events(spark, data_dir))


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key in the stored tables."""
    return integrity.check_referential_integrity(open_store(spark, data_dir))


def reconcile_ledger(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Find days that were never loaded, were partially loaded, or have late-arriving events."""
    ledger_df = read_table(spark, data_dir, tables.LEDGER)
    return daily.reconcile(
        read_envelopes(spark, data_dir),
        read_events(spark, data_dir),
        ledger_df,
        first_day,
        last_day,
    )


def read_lookup_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten exported lookup pages into typed envelopes and quarantine unreadable pages."""
    pages_df = read_table(spark, data_dir, tables.LOOKUP_PAGES)
    pages.quarantine_unreadable_pages(pages_df, open_store(spark, store_dir))
    return pages.extract_envelopes(pages_df).select(
        "page_id",
        "entry_index",
        *pages.ENTRY_STRING_FIELDS,
        "payload",
        F.coalesce(F.array_size("resources"), F.lit(0))
        .cast("long")
        .alias("resource_count"),
        "envelope_time",
    )


def load_lookup_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load exported lookup pages into the store and return daily counts of added events and resources."""
    store = open_store(spark, store_dir, data_dir)
    pages_df = read_table(spark, data_dir, tables.LOOKUP_PAGES)
    pages.quarantine_unreadable_pages(pages_df, store)
    with store.load() as load:
        loader.add_envelopes(load, pages.extract_envelopes(pages_df))
    frames = {
        "added_events": load.written(tables.EVENTS),
        "added_resources": load.written(tables.RESOURCES),
    }
    return _count_rows_per_day(
        spark,
        {
            name: df.withColumn(DATE_COLUMN, utc_date("event_time"))
            for name, df in frames.items()
        },
    )


def normalize_envelopes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all valid envelopes as typed, deduplicated events, partitioned by day."""
    with open_store(spark, store_dir).load() as load:
        load.replace(
            tables.NORMALIZED_EVENTS,
            envelopes.normalize(read_envelopes(spark, data_dir)),
        )
    return load.written(tables.NORMALIZED_EVENTS)


def quarantine_envelopes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write invalid envelopes to the quarantine table and return their rejection reasons."""
    validated_df = envelopes.validate_envelopes(read_envelopes(spark, data_dir))
    with open_store(spark, store_dir).load() as load:
        load.append(tables.QUARANTINE, envelopes.get_rejected_envelopes(validated_df))
    return load.written(tables.QUARANTINE).select(
        "fetch_seq", "event_id", "status", "reason", "copies"
    )


def extract_event_resources(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the resources referenced by each valid event, partitioned by day."""
    events_df = envelopes.normalize(read_envelopes(spark, data_dir), ["resources"])
    with open_store(spark, store_dir).load() as load:
        load.replace(
            tables.NORMALIZED_RESOURCES, envelopes.explode_resources(events_df)
        )
    return load.written(tables.NORMALIZED_RESOURCES)


def load_star_schema(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all envelopes into the star schema and return the new facts joined to their dimensions."""
    store = open_store(spark, store_dir, data_dir)
    with store.load() as load:
        loader.add_envelopes(load, read_envelopes(spark, data_dir), loader.STAR)
    dimension_dfs = (
        store.read(table)
        for table in (tables.DIMENSION_VALUES, tables.IDENTITIES, tables.ISSUERS)
    )
    return dimensions.resolve_facts(load.written(tables.FACTS), *dimension_dfs).select(
        *EVENT_KEY,
        "event_name",
        "event_source",
        "region",
        "user_agent",
        "error_code",
        "user_name",
        "principal_id",
        "identity_arn",
        "issuer_arn",
        "issuer_name",
    )


def migrate_normalized_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate normalised facts to the flat store and return daily migration status counts and stored totals."""
    store = open_store(spark, store_dir, data_dir)
    status_df = migration.migrate_facts(store)
    return status_df.join(
        migration.daily_contents(store.read(tables.EVENTS)), DATE_COLUMN, "full"
    ).fillna(0)


def merge_value_dimensions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign a surrogate key to each operation, service, region, user agent, error code, type, category and invoker."""
    store = open_store(spark, store_dir, data_dir)
    existing_df = store.read(tables.DIMENSION_VALUES)
    accepted_df = _read_accepted_envelopes(
        spark, data_dir, *dimensions.VALUE_ATTRIBUTES.values()
    )
    with store.load() as load:
        load.append(
            tables.DIMENSION_VALUES,
            dimensions.filter_new_rows(dimensions.assign_value_ids(load, accepted_df)),
        )
    return _with_stored_id(dimensions.distinct_values(store), existing_df, "value_id")


def merge_identities(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new callers from the envelopes into the identity table and return all distinct callers."""
    store = open_store(spark, store_dir, data_dir)
    existing_df = store.read(tables.IDENTITIES)
    with store.load() as load:
        accepted_df = load.scratch.materialize(
            _read_accepted_envelopes(spark, data_dir, *dimensions.CALLER_ATTRIBUTES)
        )
        invokers_df = dimensions.assign_value_ids(
            load, accepted_df, [dimensions.INVOKER]
        )
        load.append_in_turn(
            dimensions.build_new_caller_rows(
                dimensions.assign_identity_ids(load, accepted_df), invokers_df
            )
        )
    return _with_stored_id(
        dimensions.distinct_callers(store), existing_df, "identity_id"
    )


def merge_issuers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new session-issuing roles from the envelopes into the issuer table and return all distinct issuers."""
    store = open_store(spark, store_dir, data_dir)
    existing_df = store.read(tables.ISSUERS)
    accepted_df = _read_accepted_envelopes(
        spark, data_dir, *dimensions.ISSUER_ATTRIBUTES
    )
    with store.load() as load:
        load.append(
            tables.ISSUERS,
            dimensions.filter_new_rows(dimensions.assign_issuer_ids(load, accepted_df)),
        )
    return _with_stored_id(dimensions.distinct_issuers(store), existing_df, "issuer_id")


def _read_accepted_envelopes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    validated_df = envelopes.validate_envelopes(
        read_envelopes(spark, data_dir), attributes
    )
    return envelopes.get_valid_deliveries(validated_df).select("fetch_seq", *attributes)


def _with_stored_id(
    merged_df: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Copy the ID to ``stored_id`` for rows that predate the merge. New IDs are always greater than existing ones."""
    row_id = F.col(id_column)
    stored_id = F.when(
        row_id <= existing_df.agg(F.max(id_column)).scalar(), row_id
    ).alias("stored_id")
    return merged_df.select(
        *(name for name in merged_df.columns if name != id_column), stored_id, row_id
    )


def _count_rows_per_day(
    spark: SparkSession, frames: Mapping[str, DataFrame], days: Sequence[date] = ()
) -> DataFrame:
    """Return daily row counts, one column per entry in ``frames``, for ``days`` and any other day with data."""
    tagged_dfs = (
        df.select(DATE_COLUMN, F.lit(name).alias("frame"))
        for name, df in frames.items()
    )
    calendar_df = days_to_df(spark, days, DATE_COLUMN).withColumn("frame", F.lit(""))
    count_exprs = (F.count_if(F.col("frame") == name).alias(name) for name in frames)
    return (
        reduce(DataFrame.unionByName, tagged_dfs, calendar_df)
        .groupBy(DATE_COLUMN)
        .agg(*count_exprs)
    )
