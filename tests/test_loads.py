from contextlib import contextmanager
from datetime import date
from itertools import count

import pytest

from auditloom import Store
from auditloom.analyses.views import events_enriched
from auditloom.ingest.daily import fetch_days, load_days, reconcile
from auditloom.ingest.dimensions import distinct_callers, resolve_facts
from auditloom.ingest.envelopes import validate_envelopes, get_rejected_envelopes
from auditloom.ingest.integrity import check_referential_integrity
from auditloom.ingest.loader import STAR, add_envelopes, events_with_resource_counts
from auditloom.plans import activity, ingestion
from auditloom.sources import tables
from auditloom.sources.store import Load
from auditloom.sources.tables import EVENTS, LEDGER, QUARANTINE, RESOURCES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_envelope,
    make_envelopes_df,
    make_event,
    events,
    get_file_mtimes,
    make_df,
    values,
)

DAY = 86_400
MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2026, 4, day) for day in (20, 21, 22, 23))
LATER = timestamp_at(10 * DAY)
ONE_RESOURCE = [{"resource_name": "thing"}]
DIMENSIONS = (tables.DIMENSION_VALUES, tables.IDENTITIES, tables.ISSUERS)


def read_stored_resource_counts(store) -> list[tuple[str, int]]:
    return values(
        events_with_resource_counts(Store(store.spark, store.root)),
        "event_id",
        "resource_count",
    )


def test_loaded_days_are_skipped_unless_forced(spark, store):
    initial_envelopes = [
        make_envelope(1, "monday", resources=ONE_RESOURCE),
        make_envelope(2, "tuesday", DAY, resources=ONE_RESOURCE),
        make_envelope(3, None, DAY),
        make_envelope(4, "sunday", -DAY),
    ]
    counters = load_days(
        store,
        make_envelopes_df(spark, *initial_envelopes, initial_envelopes[0]),
        WEDNESDAY,
        2,
        now=LATER,
    ).counters
    assert (
        counters.processed,
        counters.skipped,
        counters.failed,
        counters.services_seen,
    ) == (3, 1, 0, 1)
    assert counters.events_per_second > 0
    assert read_stored_resource_counts(store) == [("monday", 1), ("tuesday", 1)]
    assert values(store.read(QUARANTINE), "fetch_seq") == [3]

    late_df = make_envelopes_df(spark, make_envelope(5, "late", 2 * DAY))
    mtimes_before = get_file_mtimes(store.root)
    assert load_days(store, late_df, WEDNESDAY, 2).skipped_days == [
        MONDAY,
        TUESDAY,
        WEDNESDAY,
    ]
    assert get_file_mtimes(store.root) == mtimes_before

    for _ in range(2):
        load_days(store, late_df, WEDNESDAY, 1, force=True, now=timestamp_at(11 * DAY))
        assert read_stored_resource_counts(store) == [("late", 0), ("monday", 1)]
    assert values(store.read(RESOURCES), "event_id") == ["monday"]
    ledger_rows = values(store.read(LEDGER), "ingested_date", "execution_time")
    assert ledger_rows == [
        (MONDAY, LATER),
        (TUESDAY, timestamp_at(11 * DAY)),
        (WEDNESDAY, timestamp_at(11 * DAY)),
    ]


@contextmanager
def stopping(monkeypatch, table, after_writes: int = 0):
    """Inject an OSError on the append to `table` after `after_writes` successes, and expect the block to raise it."""
    original_append = Load.append
    write_counter = count()

    def append_or_fail(load, target_table, df):
        if target_table is table and next(write_counter) == after_writes:
            raise OSError("lost the connection")
        return original_append(load, target_table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Load, "append", append_or_fail)
        yield


@pytest.mark.parametrize(
    "table",
    [tables.DIMENSION_VALUES, RESOURCES, EVENTS, LEDGER],
    ids=lambda table: table.name,
)
def test_load_can_be_retried_after_write_failure_on_any_table(
    spark, store, monkeypatch, table
):
    service_call_body = {"userIdentity": {"invokedBy": "one.cloud.example"}}
    raw_df = make_envelopes_df(
        spark,
        make_envelope(1, "a", body=service_call_body, resources=ONE_RESOURCE),
        make_envelope(2, None),
    )
    with stopping(monkeypatch, table):
        load_days(store, raw_df, MONDAY, 0)
    assert read_stored_resource_counts(store) == ([("a", 1)] if table is LEDGER else [])
    assert store.read(LEDGER).isEmpty()
    load_days(Store(spark, store.root), raw_df, MONDAY, 0)
    assert read_stored_resource_counts(store) == [("a", 1)]
    assert [
        store.read(output_table).count()
        for output_table in (
            QUARANTINE,
            tables.IDENTITIES,
            tables.DIMENSION_VALUES,
            LEDGER,
        )
    ] == [1, 1, 1, 1]
    assert values(distinct_callers(store), "invoked_by") == ["one.cloud.example"]


def test_interrupted_backfill_preserves_completed_days(spark, store, monkeypatch):
    raw_df = make_envelopes_df(
        spark, *(make_envelope(day, str(day), day * DAY) for day in range(4))
    )
    with stopping(monkeypatch, EVENTS, after_writes=1):
        load_days(store, raw_df, THURSDAY, 3, days_at_once=2)
    assert read_stored_resource_counts(store) == [("0", 0), ("1", 0)]
    report = load_days(store, raw_df, THURSDAY, 3, days_at_once=1)
    assert (
        report.skipped_days,
        report.counters.processed,
        report.counters.services_seen,
    ) == ([MONDAY, TUESDAY], 2, 1)
    assert len(read_stored_resource_counts(store)) == 4


def test_next_load_completes_interrupted_forced_reload(spark, store, monkeypatch):
    raw_df = make_envelopes_df(spark, make_envelope(1, "a", resources=ONE_RESOURCE))
    load_days(store, raw_df, MONDAY, 0)
    with stopping(monkeypatch, EVENTS):
        load_days(store, raw_df, MONDAY, 0, force=True)
    assert load_days(store, raw_df, MONDAY, 0).pending_days == [MONDAY]
    assert read_stored_resource_counts(store) == [("a", 1)]


def test_quarantine_keeps_distinct_envelopes_with_same_fetch_seq(spark, store):
    for payload in ("<first export>", "<second export>", "<second export>"):
        with store.load() as load:
            load.append(
                QUARANTINE,
                get_rejected_envelopes(
                    validate_envelopes(
                        make_envelopes_df(spark, make_envelope(1, "a", payload=payload))
                    )
                ),
            )
    assert values(store.read(QUARANTINE), "payload", "copies") == [
        ("<first export>", 1),
        ("<second export>", 1),
    ]


def test_migration_accounts_for_all_facts_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def make_fact(event_id, source_id):
        return {
            "event_id": event_id,
            "event_time": timestamp_at(0),
            "source_id": source_id,
            "identity_id": 7,
            "region_id": 99,
        }

    seed_data = {
        tables.FACTS: [
            make_fact("known", 99),
            make_fact("orphan", 99),
            make_fact("new", 1),
        ],
        tables.FACT_RESOURCES: [
            {"event_id": event_id, "event_time": timestamp_at(0), "resource_index": 0}
            for event_id in ("known", "new")
        ],
        tables.DIMENSION_VALUES: [
            {"value_id": 1, "dimension": "region", "value_text": "old.cloud.example"}
        ],
        EVENTS: [make_event(event_id="known"), make_event(DAY, event_id="flat only")],
    }
    for table, rows in seed_data.items():
        make_df(spark, table.schema, rows).write.parquet(
            str(tmp_path / f"{table.name}.parquet")
        )
    store = Store(spark, str(tmp_path))

    def migrate():
        return values(
            ingestion.migrate_normalized_store(spark, store.root, store_dir=store.root)
        )

    with stopping(monkeypatch, EVENTS):
        migrate()
    assert migrate() == [
        (MONDAY, 1, 1, 1, 2, 0, 2, 1, 0, 0),
        (TUESDAY, 0, 0, 0, 1, 0, 1, 1, 0, 0),
    ]
    assert migrate()[0][:5] == (MONDAY, 2, 1, 0, 2)
    assert read_stored_resource_counts(store) == [
        ("flat only", 0),
        ("known", 0),
        ("new", 1),
    ]
    assert values(
        store.read(EVENTS).filter("event_id = 'new'"), "identity_id", "region"
    ) == [(7, None)]
    assert values(store.read(tables.REJECTED_FACTS), "event_id") == ["orphan"]


def test_capped_and_incomplete_days_are_reprocessed(spark, store):
    envelopes = [make_envelope(n, str(n), n, resources=ONE_RESOURCE) for n in range(4)]
    load_days(
        store,
        make_envelopes_df(spark, *envelopes[:3]),
        MONDAY,
        0,
        max_per_day=1,
        now=LATER,
    )
    assert read_stored_resource_counts(store) == [("2", 1)]
    load_days(
        store, make_envelopes_df(spark, *envelopes[:3]), MONDAY, 0, now=timestamp_at(60)
    )
    assert values(store.read(LEDGER), "complete") == [False]
    load_days(
        store, make_envelopes_df(spark, *envelopes), MONDAY, 0, max_per_day=0, now=LATER
    )
    assert read_stored_resource_counts(store) == [
        ("0", 1),
        ("1", 1),
        ("2", 1),
        ("3", 1),
    ]
    assert values(store.read(LEDGER), "complete") == [True]


def test_daily_limit_counts_invalid_and_duplicate_envelopes(spark):
    duplicate = make_envelope(7, "repeated", 5)
    envelopes = [
        duplicate,
        duplicate,
        make_envelope(8, None, 4),
        make_envelope(2, "won", 3),
        make_envelope(3, "lost", 3),
        make_envelope(1, "old"),
    ]
    fetched_df = fetch_days(
        make_envelopes_df(spark, *envelopes, make_envelope(9, "next", DAY)),
        [MONDAY, TUESDAY],
        max_per_day=4,
    )
    assert values(fetched_df, "fetch_seq") == [2, 7, 7, 8, 9]


def test_dry_run_returns_preview_without_writing(spark, tmp_path):
    events(spark, make_event(event_id="stored")).write.parquet(
        str(tmp_path / "audit_events.parquet")
    )
    valid_envelopes = [
        make_envelope(1, "stored"),
        make_envelope(2, "new"),
        make_envelope(3, "new"),
    ]
    store = Store(spark, str(tmp_path))
    raw_df = make_envelopes_df(
        spark, *valid_envelopes, make_envelope(4, ""), make_envelope(5, "", payload="<")
    )
    output_dirs = (tmp_path, spark.conf.get("spark.checkpoint.dir"))
    mtimes_before = [get_file_mtimes(directory) for directory in output_dirs]

    default_preview_df, forced_preview_df = (
        load_days(store, raw_df, TUESDAY, dry_run=True, force=force).preview
        for force in (False, True)
    )
    assert values(default_preview_df) == [
        (MONDAY, 5, 3, 1, 1, 1),
        (TUESDAY, 0, 0, 0, 0, 0),
    ]
    assert values(forced_preview_df, "new_events") == [0, 2]
    assert [get_file_mtimes(directory) for directory in output_dirs] == mtimes_before


def test_load_handles_extreme_event_timestamps(spark, store):
    event_times = [
        "0001-01-01T00:00:00+01:00",
        "1500-06-01T00:00:00Z",
        "9999-12-31T23:59:59-01:00",
    ]
    raw_df = make_envelopes_df(
        spark,
        *(
            make_envelope(n, str(n), body={"eventTime": event_time})
            for n, event_time in enumerate(event_times)
        ),
    )
    for _ in range(2):
        load_days(store, raw_df, MONDAY, 0, force=True)
        assert read_stored_resource_counts(store) == [("0", 0), ("1", 0), ("2", 0)]


def test_reconcile_distinguishes_all_four_statuses(spark):
    ledger_df = make_df(
        spark,
        LEDGER.schema,
        [{"ingested_date": MONDAY}, {"ingested_date": TUESDAY, "complete": True}],
    )
    stored_df = events(spark, make_event(event_id="a"), make_event(2 * DAY))
    raw_df = make_envelopes_df(
        spark,
        make_envelope(1, "a"),
        make_envelope(2, "b", DAY),
        make_envelope(3, "b", DAY, envelope_time=None),
    )
    assert values(reconcile(raw_df, stored_df, ledger_df, MONDAY, THURSDAY)) == [
        (MONDAY, True, 1, 0, "complete"),
        (TUESDAY, True, 0, 1, "stale"),
        (WEDNESDAY, False, 1, 0, "partial"),
        (THURSDAY, False, 0, 0, "pending"),
    ]


def test_flat_and_star_layouts_have_same_events_and_identity_ids(spark, store):
    def make_caller_envelope(fetch_seq, **caller):
        body = {"awsRegion": "north-1", "userAgent": "", "userIdentity": caller}
        return make_envelope(
            fetch_seq, str(fetch_seq), body=body, resources=ONE_RESOURCE
        )

    raw_df = make_envelopes_df(
        spark,
        make_caller_envelope(1, principalId="a"),
        make_caller_envelope(
            2,
            arn="a",
            sessionContext={"sessionIssuer": {"arn": "role", "userName": "Role"}},
        ),
        make_caller_envelope(3, type="AWSService", invokedBy="one.cloud.example"),
        make_caller_envelope(4, type="AWSService", invokedBy="two.cloud.example"),
        make_caller_envelope(5, principalId="a"),
    )
    load_days(store, raw_df, MONDAY, 0)
    load_days(store, raw_df, MONDAY, 0, layout=STAR)

    resolved_df = resolve_facts(store.read(tables.FACTS), *map(store.read, DIMENSIONS))
    assert_same_rows(
        events_enriched(resolved_df).toArrow(),
        events_enriched(store.read(EVENTS)).toArrow(),
    )
    assert values(resolved_df, "event_id", "identity_id") == values(
        store.read(EVENTS), "event_id", "identity_id"
    )
    assert distinct_callers(store).count() == store.read(tables.IDENTITIES).count() == 4
    assert len(tables.FACTS.columns) == 29
    assert store.read(tables.FACT_RESOURCES).count() == resolved_df.count() == 5
    assert set(values(check_referential_integrity(store), "dangling_rows")) == {0}


def test_star_schema_load_is_idempotent(spark, messy_dir, tmp_path):
    store = Store(spark, str(tmp_path), history=messy_dir)
    written_counts = []
    for _ in range(2):
        with store.load() as load:
            add_envelopes(load, store.read(tables.ENVELOPES), STAR)
        written_counts.append(
            [
                load.written(table).count()
                for table in (tables.FACTS, tables.FACT_RESOURCES, *DIMENSIONS)
            ]
        )
    assert all(written_counts[0]) and not any(written_counts[1])
    assert (
        store.read(tables.FACTS)
        .filter("event_name_id is null or region_id is null or identity_id is null")
        .isEmpty()
    )


def test_loaded_store_supports_reports_and_reuses_identity_ids(
    spark, data_dir, tmp_path
):
    ingestion.load_pending_days(spark, data_dir, store_dir=str(tmp_path))
    assert max(
        values(activity.daily_pulse(spark, str(tmp_path)), "event_date")
    ) >= date(2026, 4, 30)
    non_null_keys_df = (
        Store(spark, str(tmp_path))
        .read(EVENTS)
        .dropna(subset=["principal_id", "identity_arn"])
    )
    callers_df = non_null_keys_df.select(
        "principal_id", "identity_arn", "access_key_id", "identity_id"
    ).distinct()
    assert callers_df.count() == callers_df.drop("identity_id").distinct().count()


def test_integrity_check_counts_dangling_references_and_raises_on_missing_store(
    spark, store
):
    with pytest.raises(FileNotFoundError):
        ingestion.store_integrity(spark, store.root)
    resource_rows = [
        {"event_id": "e000", "event_time": timestamp_at(seconds)}
        for seconds in (0, 0, 1)
    ]
    with store.load() as load:
        load.append(EVENTS, events(spark, make_event(), make_event(service="other")))
        load.append_all(
            dict.fromkeys(
                (RESOURCES, tables.FACT_RESOURCES),
                make_df(spark, RESOURCES.schema, resource_rows),
            )
        )
    integrity_df = check_referential_integrity(store).filter("linking_rows > 0")
    assert values(integrity_df, "table_name", "linking_rows", "dangling_rows") == [
        ("audit_events", 2, 2),
        ("event_resources", 3, 1),
        ("fact_resources", 3, 3),
    ]
    assert values(ingestion.store_totals(spark, store.root)) == [(2, 2)]
