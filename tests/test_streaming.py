from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from auditloom import Store
from auditloom.ingest.loader import add_envelopes, events_with_resource_counts
from auditloom.plans import streams
from auditloom.plans.catalog import read_sql
from auditloom.sources import tables
from auditloom.streaming import ingest, monitors
from auditloom.streaming.feeds import read_parquet_stream
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_envelope,
    make_envelopes_df,
    make_event,
    events,
    count_rows_read,
    run_sql,
    values,
)

DAY = 86_400
YEAR = 365 * DAY


@pytest.fixture
def stop_after_second_load(monkeypatch) -> list[int]:
    """Make a stream fail once at the worst moment: its second batch is stored, but not yet checkpointed."""
    open_load, finished = Store.load, []

    @contextmanager
    def load_then_fail(store):
        with open_load(store) as load:
            yield load
        finished.append(load.load_id)
        if len(finished) == 2:
            raise OSError("lost the connection")

    monkeypatch.setattr(Store, "load", load_then_fail)
    return finished


@pytest.mark.parametrize(
    "job",
    [
        streams.ingest_stream,
        streams.stream_hourly_activity,
        streams.stream_request_chains,
    ],
    ids=lambda job: job.__name__,
)
def test_a_stream_resumes_without_loss_or_duplicates(
    spark, messy_dir, tmp_path, job, stop_after_second_load
):
    with pytest.raises(StreamingQueryException):
        job(spark, messy_dir, store_dir=str(tmp_path))
    result = job(spark, messy_dir, store_dir=str(tmp_path))
    assert_same_rows(result.toArrow(), run_sql(messy_dir, read_sql(job.__name__)))
    three_batches_and_one_repeat = 4
    assert len(stop_after_second_load) == three_batches_and_one_repeat


def test_a_year_late_event_counts_and_a_year_late_repeat_does_not(
    spark, store, tmp_path
):
    inbox = str(tmp_path / "inbox")
    resources = [{"resource_name": "thing"}]
    deliveries = [
        [
            make_envelope(1, "first", resources=resources),
            make_envelope(2, "recent", YEAR),
            make_envelope(3, None),
        ],
        [
            make_envelope(4, "first", resources=resources * 2),
            make_envelope(5, "late", 1, body={"errorCode": ""}),
        ],
    ]
    for delivery in deliveries:
        make_envelopes_df(spark, *delivery).write.mode("append").parquet(inbox)
        arrivals = read_parquet_stream(spark, inbox, tables.ENVELOPES.schema)
        side_by_side = [
            start(arrivals, store)
            for start in (ingest.start_ingest, ingest.start_hourly_activity)
        ]
        for query in side_by_side:
            query.awaitTermination()
    counts = values(events_with_resource_counts(store), "event_id", "resource_count")
    assert counts == [("first", 1), ("late", 0), ("recent", 0)]
    assert values(store.read(tables.QUARANTINE), "fetch_seq") == [3]
    hours = values(store.read(tables.HOURLY_ACTIVITY), "hour_start", "calls", "errors")
    assert hours == [(timestamp_at(0), 2, 1), (timestamp_at(YEAR), 1, 0)]


def test_a_running_monitor_updates_its_table_as_files_arrive(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    arrivals = read_parquet_stream(spark, str(inbox), tables.EVENTS.schema)
    query = monitors.start_request_states(arrivals, store, interval="100 milliseconds")
    states = []
    try:
        for step in (
            make_event(0, request_id="r"),
            make_event(1, request_id="r", error_code="Denied"),
        ):
            events(spark, step).coalesce(1).write.mode("append").parquet(str(inbox))
            query.processAllAvailable()
            states.append(
                values(store.read(tables.REQUEST_STATES), "calls", "last_outcome")
            )
    finally:
        query.stop()
    assert states == [[], [(2, "Denied")]]


@pytest.mark.parametrize(
    "write",
    [add_envelopes, ingest.add_hourly_activity],
    ids=lambda write: write.__name__,
)
def test_a_batch_reads_no_more_as_old_days_pile_up(spark, store, write):
    def deliver(days: range, per_day: int):
        numbers = [(day * DAY + second) for day in days for second in range(per_day)]
        batch = make_envelopes_df(
            spark,
            *(make_envelope(n, str(n), n, access_key_id=f"key-{n}") for n in numbers),
        )
        with store.load() as load:
            write(load, batch)

    deliver(range(1), 10)
    early = count_rows_read(spark, lambda: deliver(range(1, 2), 10))
    deliver(range(2, 22), 100)
    deliver(range(22, 23), 10)
    assert 0 < count_rows_read(spark, lambda: deliver(range(23, 24), 10)) <= early + 20


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (monitors.start_denied_bursts, tables.DENIED_BURSTS),
        (monitors.start_missing_after_create, tables.MISSING_AFTER_CREATE),
    ],
)
def test_a_year_late_event_completes_an_incident(spark, store, tmp_path, start, table):
    def incident(seconds):
        bucket = {"request_parameters": {"bucketName": "b"}}
        denials = [
            make_event(seconds + 599, error_code="AccessDenied", identity_arn="ana")
        ] * 6
        return [
            make_event(seconds + 1, error_code="NoSuch", **bucket),
            *denials,
            make_event(seconds, "CreateBucket", **bucket),
        ]

    inbox, found = str(tmp_path / "inbox"), []
    for delivery in (incident(0)[:4] + incident(YEAR), incident(0)[4:]):
        events(spark, *delivery).write.mode("append").parquet(inbox)
        start(
            read_parquet_stream(spark, inbox, tables.EVENTS.schema), store
        ).awaitTermination()
        found.append(store.read(table).count())
    assert found == [1, 2]
