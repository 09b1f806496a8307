"""Shared job I/O helpers and the default reporting period."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.ingest.dimensions import resolve_facts
from auditloom.sources import tables
from auditloom.sources.store import Store, read_table
from auditloom.sources.workspace import new_folder

# The default reporting period. Reports never read the system clock, so reruns are reproducible.
PERIOD_START = date(2026, 4, 1)
RUN_DATE = date(2026, 4, 30)
AS_OF = datetime(2026, 4, 24, 15, tzinfo=timezone.utc)
BASELINE_END = datetime(2026, 4, 21, tzinfo=timezone.utc)
SESSION_START = datetime(2026, 4, 21, 16, 30, tzinfo=timezone.utc)


def period_ending(now: datetime) -> dict[str, date | datetime]:
    """Return job options for a reporting period ending at ``now``."""
    return {
        "as_of": now,
        "run_date": now.date(),
        "first_day": now.date().replace(day=1),
        "last_day": now.date(),
        "since": now - timedelta(days=1),
        "trained_before": now - (AS_OF - BASELINE_END),
    }


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flat events from ``data_dir``, or denormalise its facts if it has no events table."""
    if _has_only_facts(Store(spark, data_dir)):
        return read_resolved_facts(spark, data_dir).filter(F.isnotnull("event_source"))
    return read_table(spark, data_dir, tables.EVENTS)


def read_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the resources referenced by the events from ``read_events``."""
    store = Store(spark, data_dir)
    if _has_only_facts(store):
        return store.read(tables.FACT_RESOURCES).unionByName(
            store.read(tables.RESOURCES)
        )
    return read_table(spark, data_dir, tables.RESOURCES)


def read_resolved_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read normalised facts from ``data_dir`` and join them to their dimensions."""
    star_tables = (
        tables.FACTS,
        tables.DIMENSION_VALUES,
        tables.IDENTITIES,
        tables.ISSUERS,
    )
    return resolve_facts(*(read_table(spark, data_dir, table) for table in star_tables))


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw envelopes from ``data_dir``."""
    return read_table(spark, data_dir, tables.ENVELOPES)


def open_store(
    spark: SparkSession, store_dir: str | None, history_dir: str | None = None
) -> Store:
    """Open the store in ``store_dir``, defaulting to a new store in the shared work directory."""
    return Store(spark, store_dir or new_folder(spark, "store"), history_dir)


def _has_only_facts(store: Store) -> bool:
    return not store.has(tables.EVENTS) and store.has(tables.FACTS)
