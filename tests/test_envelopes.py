import json
from datetime import datetime, timezone

import pytest

from auditloom.ingest.envelopes import (
    validate_envelopes,
    normalize,
    filter_new_events,
    get_rejected_envelopes,
    explode_resources,
)
from auditloom.session import using_settings
from auditloom.sources import pages
from auditloom.sources.tables import LOOKUP_PAGES, UNREADABLE_PAGES
from tests.support import (
    timestamp_at,
    make_envelope,
    make_envelopes_df,
    make_event,
    events,
    make_df,
    collect_in_order,
    get_physical_plan,
    values,
)


def test_validation_reports_first_failed_check(spark):
    # The malformed payloads are synthetic.
    cases = [
        (
            make_envelope(1, None, payload='{"eventTime":'),
            "failed",
            "malformed_payload",
        ),
        (make_envelope(2, "a", payload="[]"), "failed", "malformed_payload"),
        (make_envelope(3, "", payload=None), "skipped", "missing_event_id"),
        (
            make_envelope(4, "a", payload="", event_source=None),
            "skipped",
            "missing_event_time",
        ),
        (
            make_envelope(5, "a", body={"eventTime": None}),
            "skipped",
            "missing_event_time",
        ),
        (
            make_envelope(6, "a", body={"eventTime": "soon"}, event_source=""),
            "skipped",
            "missing_event_source",
        ),
        (
            make_envelope(7, "a", body={"eventTime": "2026-04-31T00:00:00Z"}),
            "failed",
            "bad_event_time",
        ),
        (make_envelope(8, " ", event_name=None, envelope_time=None), "processed", None),
        (
            make_envelope(9, "a", body={"userIdentity": "nobody", "resources": 3}),
            "processed",
            None,
        ),
    ]
    validated_df = validate_envelopes(
        make_envelopes_df(spark, *(case[0] for case in cases)),
        ["identity_arn", "resources"],
    )
    assert collect_in_order(validated_df, "status", "reason") == [
        case[1:] for case in cases
    ]


def test_rejected_envelopes_are_deduplicated_and_keep_raw_values(spark):
    malformed = make_envelope(1, "a", payload="<html>", read_only="tRue")
    rejected_df = get_rejected_envelopes(
        validate_envelopes(
            make_envelopes_df(spark, malformed, malformed, make_envelope(2, "b")),
            ["read_only"],
        )
    )
    assert values(rejected_df, "fetch_seq", "payload", "read_only", "copies") == [
        (1, "<html>", "tRue", 2)
    ]


def test_deduplication_keeps_first_valid_delivery(spark):
    raw_df = make_envelopes_df(
        spark,
        make_envelope(9, "a", 0.2, user_name="later"),
        make_envelope(5, "a", 0.7, user_name="first"),
        make_envelope(5, "a", 0.7, user_name="first"),
        make_envelope(1, "a", 0, user_name="invalid", event_source=None),
        make_envelope(7, "a", 1, user_name="another second"),
    )
    assert values(normalize(raw_df), "event_time", "user_name") == [
        (timestamp_at(0), "first"),
        (timestamp_at(1), "another second"),
    ]


def test_boolean_flags_require_expected_json_type(spark):
    def make_flag_envelope(fetch_seq, value, read_only):
        body = {
            "managementEvent": value,
            "requestParameters": {"includeAllInstances": value},
            "userIdentity": {
                "sessionContext": {"attributes": {"mfaAuthenticated": value}}
            },
        }
        return make_envelope(fetch_seq, str(fetch_seq), body=body, read_only=read_only)

    raw_df = make_envelopes_df(
        spark,
        make_flag_envelope(1, True, "TRUE"),
        make_flag_envelope(2, "true", "tRue"),
        make_flag_envelope(3, None, None),
    )
    flag_columns = (
        "management_event",
        "include_all_instances",
        "mfa_authenticated",
        "read_only",
    )
    assert values(normalize(raw_df), "event_id", *flag_columns) == [
        ("1", True, True, False, True),
        ("2", False, False, True, False),
        ("3", False, False, False, False),
    ]


def test_issuer_fields_come_from_session_issuer_and_require_key(spark):
    def make_session_envelope(fetch_seq, **issuer):
        caller = {
            "arn": "caller",
            "type": "AssumedRole",
            "sessionContext": {"sessionIssuer": issuer},
        }
        return make_envelope(fetch_seq, str(fetch_seq), body={"userIdentity": caller})

    raw_df = make_envelopes_df(
        spark,
        make_session_envelope(1, arn="role", type="Role"),
        make_session_envelope(2, arn="", type="Role"),
    )
    assert values(normalize(raw_df), "identity_arn", "issuer_arn", "issuer_type") == [
        ("caller", None, None),
        ("caller", "role", "Role"),
    ]


def test_json_columns_preserve_values(spark):
    body = {
        "requestParameters": None,
        "responseElements": "text",
        "tlsDetails": None,
        "additionalEventData": [1, "é"],
    }
    json_columns = (
        "request_parameters",
        "response_elements",
        "tls_details",
        "additional_event_data",
    )
    assert values(
        normalize(make_envelopes_df(spark, make_envelope(1, "a", body=body))),
        *json_columns,
    ) == [("{}", '"text"', None, '[1,"é"]')]


def test_values_exceeding_parser_limits_are_preserved_verbatim(spark):
    extreme_values = [
        "1" * 43,
        "1e400",
        "-1.00000000000000000001E-5",
        "9" * 2_000,
        "[" * 1_100 + '"]"' + "]" * 1_100,
    ]
    documents = [
        f'{{"includeAllInstances": true, "n": {value}}}' for value in extreme_values
    ]
    documents.append(f'{{"includeAllInstances": true, "{"k" * 60_000}": 1}}')
    common_fields = f'"eventTime": "{timestamp_at(0).isoformat()}", "tlsDetails": null, "userIdentity": {{"arn": "aña"}}'
    payloads = [
        f'{{"requestParameters": {document}, {common_fields}}}'
        for document in documents
    ]
    raw_df = make_envelopes_df(
        spark,
        *(
            make_envelope(n, str(n), payload=payload)
            for n, payload in enumerate(payloads)
        ),
    )
    columns = (
        "event_id",
        "request_parameters",
        "include_all_instances",
        "tls_details",
        "identity_arn",
    )
    actual = values(normalize(raw_df), *columns)
    assert actual == [
        (str(n), document, True, None, "aña") for n, document in enumerate(documents)
    ]


@pytest.mark.parametrize(
    "ending",
    [
        '},{"_end_of_document":true}]} junk',
        ', "n": 1e400} junk',
        ', "n": 1e400, "m": NaN}',
        ', "n": ' + "[" * 1_100 + "1 2" + "]" * 1_100 + "}",
        ', "n": ' + "[" * 1_100 + "]" * 1_099 + "}",
    ],
    ids=["forged end", "junk behind", "not a number", "fault deep down", "unbalanced"],
)
def test_adversarial_payloads_are_rejected_as_malformed(spark, ending):
    # These synthetic payloads are crafted to bypass the parser's validation.
    envelope = make_envelope(
        1, "a", payload='{"eventTime":"2026-04-20T12:00:00Z"' + ending
    )
    assert values(validate_envelopes(make_envelopes_df(spark, envelope)), "reason") == [
        "malformed_payload"
    ]


def test_envelope_resources_precede_payload_resources(spark):
    envelope_resources = [{"resource_type": "", "resource_name": "same"}, None]
    payload_resources = [
        {
            "ResourceType": "",
            "type": "t",
            "ResourceName": "same",
            "ARN": "x",
            "accountId": "007",
        },
        {"ARN": "y"},
    ]
    envelope = make_envelope(
        1, "a", body={"resources": payload_resources}, resources=envelope_resources
    )
    raw_df = make_envelopes_df(
        spark, envelope, envelope, make_envelope(2, "b", body={"resources": None})
    )
    resources_df = explode_resources(normalize(raw_df, ["resources"]))
    assert values(
        resources_df, "resource_index", "resource_type", "resource_name", "account_id"
    ) == [
        (0, None, "same", None),
        (1, None, None, None),
        (2, "t", "same", "007"),
        (3, None, "y", None),
    ]


def test_partial_deduplication_runs_before_shuffle(spark):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            filter_new_events(
                normalize(make_envelopes_df(spark, make_envelope(1, "a"))),
                events(spark, make_event()),
            )
        )
    below_partial_limit = plan[plan.index(", Partial") : plan.index("from_json")]
    assert "Exchange" not in below_partial_limit
    assert plan.count("from_json") == 1


PAGE_ENTRIES = [
    {
        "EventId": "a",
        "EventTime": 86_400.9,
        "ReadOnly": True,
        "Resources": [{"ResourceName": "n"}],
        "Payload": "{ }",
    },
    {
        "EventId": "b",
        "EventTime": "1970-01-02T02:00:00+02:00",
        "ReadOnly": "False",
        "Username": None,
    },
    {"EventTime": "n/a"},
]
SECOND_DAY = datetime(1970, 1, 2, tzinfo=timezone.utc)
EXPECTED_ENVELOPES = [
    (None, None, None, None),
    ("a", SECOND_DAY, "true", "{ }"),
    ("b", SECOND_DAY, "False", None),
]


def test_unreadable_pages_are_quarantined_and_yield_no_envelopes(spark, store):
    valid_body = json.dumps({"Events": PAGE_ENTRIES})
    # The malformed bodies are synthetic.
    bodies = [
        valid_body,
        valid_body,
        '{"Events":[]}',
        valid_body[:-1],
        valid_body + "x",
        "",
        None,
        '{"NextToken":"n"}',
        '{"Events":{}}',
    ]
    pages_df = make_df(
        spark,
        LOOKUP_PAGES.schema,
        [{"page_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    pages.quarantine_unreadable_pages(pages_df, store)
    assert values(store.read(UNREADABLE_PAGES), "page_id") == [3, 4, 5, 6, 7, 8]
    ordered_df = pages.extract_envelopes(pages_df).orderBy("fetch_seq")
    assert collect_in_order(ordered_df, "page_id", "entry_index") == [
        (page_id, n) for page_id in (0, 1) for n in (0, 1, 2)
    ]


def test_reads_multiline_page_files(spark, tmp_path):
    (tmp_path / "page.json").write_text(
        json.dumps({"Events": PAGE_ENTRIES}, indent=2).replace("Payload", "Detail")
    )
    envelopes_df = pages.extract_envelopes(
        pages.read_page_files(spark.read, str(tmp_path)), payload_key="Detail"
    )
    assert (
        values(envelopes_df, "event_id", "envelope_time", "read_only", "payload")
        == EXPECTED_ENVELOPES
    )
    assert len(set(values(envelopes_df, "fetch_seq")) - {None}) == 3


def test_json_lines_reader_preserves_malformed_lines_for_quarantine(spark, tmp_path):
    (tmp_path / "part.jsonl").write_text(
        "\n".join([*map(json.dumps, PAGE_ENTRIES), "", '{"EventId": "cut'])
    )
    envelopes_df = pages.read_envelope_lines(spark.read, str(tmp_path))
    malformed_df = get_rejected_envelopes(validate_envelopes(envelopes_df)).filter(
        "reason = 'malformed_payload'"
    )
    assert values(malformed_df, "payload") == ['{"EventId": "cut']
    well_formed_df = envelopes_df.join(malformed_df, "fetch_seq", "left_anti")
    assert (
        values(well_formed_df, "event_id", "envelope_time", "read_only", "payload")
        == EXPECTED_ENVELOPES
    )
