import json
from datetime import datetime, timezone

import pytest

from auditloom import Store
from auditloom.cli import main
from auditloom.plans.catalog import all_jobs
from auditloom.sources import tables
from tests.support import timestamp_at, make_event, events, collect_in_order, values

pytestmark = pytest.mark.usefixtures("spark")


def test_list_shows_all_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_jobs())
    assert all(description.endswith(".") for description in descriptions.values())


def test_describe_shows_job_and_analysis_options(capsys):
    main(["describe", "session_trail"])
    assert (
        "Options: limit=20, session=AutoScaling, since=2026-04-21"
        in capsys.readouterr().out
    )


def test_run_parses_typed_options_and_writes_output(spark, tmp_path):
    events_df = events(
        spark,
        make_event(-7_200),
        make_event(-60),
        make_event(-30),
        make_event(0, "Other"),
    )
    events_df.write.parquet(str(tmp_path / "audit_events.parquet"))
    options = [
        "as_of=2026-04-20T12:00:00",
        "operation=getthing",
        "hours=1.5",
        "--order-by",
        "event_time",
    ]
    main(
        [
            "run",
            "operation_clients",
            str(tmp_path),
            *options,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_in_order(
        spark.read.parquet(str(tmp_path / "result")), "event_id"
    ) == ["e001", "e002"]


def test_run_defaults_to_current_time_and_keeps_numeric_ids_as_strings(
    spark, tmp_path, capsys
):
    recent_offset = (datetime.now(timezone.utc) - timestamp_at(60)).total_seconds()
    events_df = events(
        spark,
        make_event(recent_offset - 86_400, request_id="other"),
        make_event(recent_offset, request_id="12345"),
    )
    events_df.write.parquet(str(tmp_path / "audit_events.parquet"))
    for job, option in (
        ("operation_clients", "operation=GetThing"),
        ("request_timelines", "request_id=12345"),
    ):
        main(["run", job, str(tmp_path), option])
        output = capsys.readouterr().out
        assert "e001" in output and "e000" not in output


def test_load_quarantines_lines_without_valid_timestamp(
    spark, tmp_path, capsys, caplog
):
    entry = {
        "EventId": "a",
        "EventSource": "s",
        "Payload": json.dumps({"eventTime": timestamp_at(0).isoformat()}),
    }
    # The truncated line and the invalid timestamp are synthetic.
    lines = [
        json.dumps({**entry, "EventTime": event_time})
        for event_time in (timestamp_at(0).isoformat(), "junk")
    ] + ['{"EventId": "cut']
    (tmp_path / "events.jsonl").write_text("\n".join(lines))
    store = Store(spark, str(tmp_path / "store"))
    load_args = [
        "load",
        str(tmp_path / "events.jsonl"),
        store.root,
        "--format=lines",
        "--run-date=2026-04-20",
    ]

    main(load_args)
    assert "2 without a readable time quarantined" in capsys.readouterr().out
    assert values(store.read(tables.QUARANTINE), "reason") == [
        "malformed_payload",
        "missing_envelope_time",
    ]
    assert "WARNING" not in caplog.text
    main([*load_args, "--layout=star", "--payload-key=Misspelt"])
    assert (
        "Every envelope was rejected" in caplog.text and "both layouts" in caplog.text
    )


def test_page_files_to_sql_end_to_end(spark, tmp_path, capsys):
    payload = json.dumps(
        {"eventTime": timestamp_at(0).isoformat(), "awsRegion": "north-1"}
    )
    entry = {
        "EventId": "a",
        "EventName": "Get",
        "EventSource": "s",
        "EventTime": timestamp_at(0).timestamp(),
        "Payload": payload,
    }
    pages_dir = tmp_path / "pages"
    store_dir = tmp_path / "store"
    pages_dir.mkdir()
    (pages_dir / "whole.json").write_text(json.dumps({"Events": [entry]}))
    # A synthetic truncated page.
    (pages_dir / "cut.json").write_text('{"Events": [')
    load_args = [
        "load",
        str(pages_dir),
        str(store_dir),
        "--format",
        "page-files",
        "--run-date",
        "2026-04-20",
    ]

    main([*load_args, "--dry-run"])
    assert "2026-04-19" in capsys.readouterr().out and not store_dir.exists()
    main(load_args)
    counters, totals = capsys.readouterr().out.splitlines()
    assert counters.startswith("2 days loaded, 0 skipped: 1 processed")
    assert totals == "The store holds 1 events of 1 services"
    for view in (
        "events_enriched",
        "service_interactions",
        "human_activity",
        "credential_analysis",
    ):
        main(["run", view, str(store_dir)])
    main(["run", "service_classification", str(store_dir)])
    assert "north-1" in capsys.readouterr().out
    main(["compact", str(store_dir), str(store_dir := tmp_path / "compacted")])
    main(
        [
            "sql",
            str(store_dir),
            "SELECT event_name || (SELECT count(*) FROM unreadable_pages) FROM events_enriched",
        ]
    )
    assert "Get1" in capsys.readouterr().out


def test_run_supports_star_schema_store(spark, tmp_path):
    payload = json.dumps(
        {"eventTime": timestamp_at(0).isoformat(), "userIdentity": {"arn": "ana"}}
    )
    entry = {
        "EventName": "Get",
        "EventSource": "s",
        "EventTime": timestamp_at(0).isoformat(),
        "Payload": payload,
    }
    lines = (
        json.dumps(
            {**entry, "EventId": event_id, "Resources": [{"ResourceName": "thing"}]}
        )
        for event_id in "ba"
    )
    (tmp_path / "events.jsonl").write_text("\n".join(lines))
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "result")

    main(
        [
            "load",
            str(tmp_path / "events.jsonl"),
            store_dir,
            "--format=lines",
            "--layout=star",
            "--run-date=2026-04-20",
        ]
    )
    main(["run", "resource_history", store_dir, "--output", output_dir])
    history = values(
        spark.read.parquet(output_dir), "step", "event_id", "event_name", "identity_arn"
    )
    assert history == [(1, "a", "Get", "ana"), (2, "b", "Get", "ana")]


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    events(spark, *[make_event(error_code="AccessDenied")] * 6).write.parquet(
        str(tmp_path / "inbox")
    )
    main(["stream", "denied_bursts", str(tmp_path / "inbox"), str(tmp_path / "store")])
    assert values(
        Store(spark, str(tmp_path / "store")).read(tables.DENIED_BURSTS), "failures"
    ) == [6]


def test_stream_reads_json_lines_one_file_per_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    input_dir.mkdir()
    entry = {
        "EventSource": "s",
        "Payload": json.dumps({"eventTime": timestamp_at(0).isoformat()}),
    }
    for event_ids in ("ab", "bc"):
        (input_dir / f"{event_ids}.jsonl").write_text(
            "\n".join(
                json.dumps({**entry, "EventId": event_id}) for event_id in event_ids
            )
        )
    main(
        [
            "stream",
            "hourly_activity",
            str(input_dir),
            store_dir,
            "--format=lines",
            "--max-files=1",
        ]
    )
    assert values(Store(spark, store_dir).read(tables.HOURLY_ACTIVITY), "calls") == [3]


def test_rerunning_audit_overwrites_previous_findings(spark, messy_dir, store):
    counts = []
    for threshold in (5, 10**6):
        main(
            [
                "run",
                "security_findings",
                messy_dir,
                f"store_dir={store.root}",
                f"probe_threshold={threshold}",
            ]
        )
        counts.append(
            dict(values(store.read(tables.FINDINGS).groupBy("finding").count()))
        )
    assert counts[0].pop("probing_address") > 0
    assert counts[0] == counts[1]
