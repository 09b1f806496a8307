"""Boundary and tie-breaking tests with hand-computed results, to catch logic errors shared by a job and its reference SQL."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from auditloom.analyses import (
    architecture,
    overview,
    parameters,
    reliability,
    roles,
    security,
    spans,
    tracing,
    views,
)
from auditloom.plans.inputs import read_events
from auditloom.sources.tables import RESOURCES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event,
    events,
    make_df,
    collect_in_order,
    values,
)

HOUR, DAY = 3_600, 86_400
PROVISIONER = "cloudformation.cloud.example"


def make_assume_role_event(seconds, issued_key, **columns):
    # The access keys and session token are synthetic.
    credentials = {"accessKeyId": issued_key, "sessionToken": "made-up-session-token"}
    return make_event(
        seconds,
        "AssumeRole",
        "sts",
        response_elements={"credentials": credentials},
        **columns,
    )


def test_service_patterns_ignore_attach_and_process_calls(spark):
    calls = {
        "ec2": ["AttachVolume"],
        "logs": ["GetLog", "PutLog", "ProcessLog"],
        "misc": ["PutThing"],
        "s3": ["InvokeThing"],
        "sqs": ["ListQueues", "CreateQueue", "SendMessage"],
    }
    events_df = events(
        spark,
        *(
            make_event(0, name, service)
            for service, names in calls.items()
            for name in names
        ),
    )
    classified_df = views.service_classification(events_df).orderBy("event_source")
    assert collect_in_order(
        classified_df,
        "write_calls",
        "action_calls",
        "service_pattern",
        "service_domain",
    ) == [
        (1, 0, "ReadOnly", "Compute"),
        (1, 1, "CRUD", "Observability"),
        (1, 0, "WriteOnly", "Other"),
        (0, 1, "ReadOnly", "Compute/Orchestration"),
        (1, 1, "ActionBased", "Messaging"),
    ]


def test_human_activity_excludes_service_users_unnamed_users_and_logins(spark):
    browser_fields = {"identity_type": "samluser", "user_agent": "FIREFOX"}
    user_events = [
        make_event(user_name=name, **browser_fields)
        for name in ("ana", "BuildService", None)
    ]
    events_df = events(
        spark,
        *user_events,
        make_event(name="consolelogin", user_name="ana", **browser_fields),
    )
    assert values(views.human_activity(events_df), "event_id") == ["e000"]


def test_register_views_replaces_existing_views(spark):
    views.register_views(events(spark, make_event(), make_event()))
    view_names = views.register_views(
        events(spark, make_event(), make_event(region=None), make_event(name=None))
    )
    assert {name: spark.table(name).count() for name in view_names} == {
        "events_enriched": 1,
        "service_interactions": 0,
        "human_activity": 0,
        "credential_analysis": 2,
        "service_classification": 1,
    }


def test_request_spanning_midnight_counts_on_both_days(spark):
    events_df = events(
        spark,
        make_event(12 * HOUR - 1, request_id="r", read_only=True),
        make_event(12 * HOUR, request_id="r"),
        make_event(12 * HOUR, name=None),
    )
    assert collect_in_order(
        overview.daily_pulse(events_df),
        "event_date",
        "total_events",
        "requests",
        "write_requests",
    ) == [
        (date(2026, 4, 21), 2, 1, 1),
        (date(2026, 4, 20), 1, 1, 0),
    ]


def test_zero_volume_day_is_anomalous_only_if_other_services_have_events(spark):
    steady_events = [
        make_event(day * DAY, service="steady") for day in (0, 1, 5) for _ in range(6)
    ]
    scores_df = overview.daily_volume_anomalies(
        events(spark, *steady_events, make_event(2 * DAY, service="other"))
    )
    assert scores_df.count() == 8
    assert values(
        scores_df.filter("is_anomaly"),
        "event_date",
        "calls",
        "median_calls",
        "spread",
        "score",
    ) == [(date(2026, 4, 22), 0, 6.0, 1.0, -6.0)]


def test_request_chain_deduplicates_names_in_first_occurrence_order(spark):
    steps = [(2, "B", "one"), (1, "A", "one"), (0, "B", "two"), (1, "C", "one")]
    events_df = events(
        spark,
        *(make_event(*step, request_id="r") for step in steps),
        make_event(request_id="alone"),
    )
    chains_df = tracing.request_chains(events_df)
    assert values(chains_df, "calls", "services", "duration_ms", "call_sequence") == [
        (4, 2, 2_000, "B → A → C")
    ]


def test_step_latencies_and_request_bottleneck(spark):
    events_df = events(
        spark, *(make_event(seconds, request_id="r") for seconds in (0, 0, 3, 4, 7))
    )
    assert values(
        tracing.step_latencies(events_df), "event_id", "latency_ms", "latency_class"
    )[:3] == [
        ("e000", None, "very_slow"),
        ("e001", 0, "fast"),
        ("e002", 3_000, "very_slow"),
    ]
    assert values(
        tracing.request_bottlenecks(events_df), "event_id", "duration_ms", "wait_pct"
    ) == [("e002", 7_000, 42.9)]


def test_caller_context_is_anchored_at_request_start(spark):
    events_df = events(
        spark,
        make_event(0, name=None, request_id="r"),
        make_event(30, request_id="r", error_code="Failed"),
        *(make_event(seconds) for seconds in (-6, -5, 5, 6)),
        make_event(0, identity_id=2, request_id="fine"),
    )
    assert values(tracing.caller_context(events_df), "offset_seconds") == [-5, 5]
    assert values(tracing.caller_context(events_df, "fine"), "event_id") == ["e006"]


def test_prior_successes_are_strictly_earlier(spark):
    failures = [
        make_event(seconds, request_id="r", error_code=code)
        for seconds, code in ((5, "Forbidden"), (6, "Other"))
    ]
    events_df = events(
        spark,
        make_event(4),
        make_event(5, request_id="r"),
        make_event(1, identity_id=2),
        *failures,
    )
    diagnosis_df = tracing.failed_request_diagnosis(events_df)
    assert values(
        diagnosis_df, "error_class", "calls", "errors", "prior_successes"
    ) == [("authorization", 3, 2, 1)]


def test_span_includes_same_account_events_and_excludes_unnamed_events(spark):
    events_df = events(
        spark,
        make_event(0, name=None, request_id="r", recipient_account_id="a"),
        make_event(
            5, "Invoke", "apigateway", request_id="r", event_id="own without account"
        ),
        make_event(9, request_id="r", recipient_account_id="b", event_id="own"),
        make_event(2, recipient_account_id="b", event_id="bystander"),
        make_event(10, recipient_account_id="a", event_id="too late"),
        make_event(3, recipient_account_id="c", event_id="other account"),
        make_event(3, request_id="other", event_id="no account"),
    )
    trace = values(spans.span_trace(events_df), "offset_ms", "event_id")
    assert trace == [(0, "bystander"), (3_000, "own without account"), (7_000, "own")]
    assert spans.span_trace(events_df, "unknown").isEmpty()


@pytest.mark.parametrize(
    ("analysis", "column"),
    [
        (tracing.request_timelines, "request_id"),
        (tracing.step_latencies, "request_id"),
        (tracing.caller_context, "anchor_request_id"),
        (spans.span_trace, "span_request_id"),
        (spans.span_roles, "span_request_id"),
        (spans.span_parameters, "span_request_id"),
        (spans.span_errors, "span_request_id"),
    ],
)
def test_request_id_filter_matches_filtering_full_result(
    spark, messy_dir, analysis, column
):
    events_df = read_events(spark, messy_dir)
    filtered = analysis(events_df, request_id="").toArrow()
    assert filtered.num_rows > 0
    assert filtered["event_time"].to_pylist() == sorted(
        filtered["event_time"].to_pylist()
    )
    assert_same_rows(
        filtered, analysis(events_df).filter(F.col(column) == "").toArrow()
    )


def test_gateway_call_matches_function_call_in_same_second(spark):
    steps = [
        (4, "lambda"),
        (5, "lambda"),
        (5, "apigateway"),
        (5, "lambda"),
        (6, "apigateway"),
    ]
    events_df = events(
        spark,
        *(
            make_event(seconds, "Invoke", service, request_id="r")
            for seconds, service in steps
        ),
    )
    pairs_df = architecture.gateway_to_function(events_df)
    assert values(pairs_df, "event_id", "function_event_id", "gap_seconds") == [
        ("e002", "e001", 0)
    ]


def test_nested_stack_is_excluded_from_its_own_follow_up_calls(spark):
    provisioner_fields = {"recipient_account_id": "a", "invoked_by": PROVISIONER}
    ec2_events = [
        make_event(seconds, service="ec2", **provisioner_fields)
        for seconds in (-1, 0, 600, 601)
    ]
    events_df = events(
        spark,
        make_event(0, "CreateStack", "cloudformation", **provisioner_fields),
        *ec2_events,
    )
    deployments_df = architecture.iac_deployments(events_df, min_calls=2)
    assert values(deployments_df, "follow_calls", "services", "last_seen") == [
        (2, 1, timestamp_at(600))
    ]
    assert architecture.iac_deployments(events_df, min_calls=3).isEmpty()


def test_resources_are_linked_only_within_one_event(spark):
    resource_refs = [
        ("1", 0, "c"),
        ("1", 0, "b"),
        ("2", 0, "b"),
        ("2", 0, "a"),
        ("2", 1, "x"),
        ("2", 1, None),
    ]
    rows = [
        {
            "event_id": event_id,
            "event_time": timestamp_at(seconds),
            "resource_name": name,
        }
        for event_id, seconds, name in resource_refs
    ]
    components_df = architecture.resource_components(
        make_df(spark, RESOURCES.schema, rows)
    )
    assert values(components_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("x", "x", 1),
    ]


def test_reissued_key_usage_counts_towards_each_prior_issuance(spark):
    key_usages = [
        (-1, "early", None),
        (0, "one", None),
        (5, "two", "Failed"),
        (20, "one", None),
    ]
    events_df = events(
        spark,
        make_assume_role_event(0, "key"),
        make_assume_role_event(10, "key"),
        make_assume_role_event(0, "unused"),
        *(
            make_event(seconds, service=service, error_code=code, access_key_id="key")
            for seconds, service, code in key_usages
        ),
    )
    lineage_df = roles.credential_lineage(events_df).orderBy("event_id")
    assert collect_in_order(
        lineage_df, "calls", "services", "errors", "first_call", "last_call"
    ) == [
        (3, 2, 1, timestamp_at(0), timestamp_at(20)),
        (1, 1, 0, timestamp_at(20), timestamp_at(20)),
        (0, 0, 0, None, None),
    ]


def test_role_chains_resolve_to_origin_and_cycles_to_null(spark):
    events_df = events(
        spark,
        make_assume_role_event(
            9, "first", access_key_id="long-term", identity_arn="ana"
        ),
        make_assume_role_event(1, "second", access_key_id="first"),
        make_assume_role_event(2, "second", identity_arn="too late"),
        make_assume_role_event(0, "loop", access_key_id="loop"),
    )
    assert values(
        roles.role_chain_origins(events_df), "issued_key", "chain_depth", "origin_arn"
    ) == [
        ("first", 1, "ana"),
        ("loop", None, None),
        ("second", 2, "ana"),
    ]


def test_session_token_is_truncated_to_prefix(spark):
    (row,) = values(
        roles.issued_credentials(events(spark, make_assume_role_event(0, "key")))
    )
    assert "made-up-" in row
    assert "made-up-s" not in str(row)


def test_probe_detection_requires_more_than_five_denials(spark):
    source_ips = ["five"] * 5 + [None] * 6
    events_df = events(
        spark,
        *(
            make_event(23 * n, source_ip=ip, error_code="accessDenied")
            for n, ip in enumerate(source_ips)
        ),
    )
    assert values(
        security.denied_ip_probes(events_df), "source_ip", "failures", "span_minutes"
    ) == [(None, 6, 1)]
    assert values(security.security_findings(events_df).groupBy("finding").count()) == [
        ("authorization_failure", 11),
        ("probing_address", 6),
    ]


def test_launches_that_neither_pass_nor_fail_are_undecided(spark):
    def make_launch_event(seconds, instance_type, source_ip):
        return make_event(
            seconds,
            "RunInstances",
            source_ip=source_ip,
            request_parameters={"instanceType": instance_type},
        )

    events_df = events(
        spark,
        make_launch_event(0, "t3.micro", "192.168.0.1"),
        make_launch_event(5 * DAY, "t3.micro", "192.168.0.1"),
        make_launch_event(0, "t3.micro", None),
        make_launch_event(7 * HOUR, None, "10.0.0.1"),
    )
    assert collect_in_order(
        security.launch_policy_audit(events_df), "day_name", "verdict", "reasons"
    ) == [
        ("Monday", "compliant", None),
        ("Saturday", "undecided", None),
        ("Monday", "undecided", None),
        ("Monday", "violation", "instance_type; source_ip; hours"),
    ]


def test_tls_fingerprints(spark):
    details = [
        None,
        "{}",
        "null",
        {"tlsVersion": "v1", "cipherSuite": None},
        {"host": "h"},
    ]
    profile_df = security.tls_client_profile(
        events(spark, *(make_event(tls_details=detail) for detail in details))
    )
    assert values(profile_df, "fingerprint", "calls") == [
        (None, 3),
        ("unknown:unknown", 1),
        ("v1:unknown", 1),
    ]


def test_pagination_percentage_counts_only_capitalised_next_token(spark):
    request_params = [
        {"NextToken": None},
        {"nextToken": "t", "maxResults": 1},
        {"inner": {"NextToken": "t"}},
    ]
    events_df = events(
        spark,
        *(
            make_event(name="GetNextPage", request_parameters=params)
            for params in request_params
        ),
    )
    assert values(parameters.pagination_usage(events_df, threshold=2)) == [
        (None, 3, 2, 1, 33.3)
    ]


def test_grouping_ignores_json_key_order_and_whitespace(spark):
    texts = [
        '{"tagSpecificationSet": {"b": 1, "a": "\\u00e9"}}',
        '{"tagSpecificationSet":{"a":"é","b":1}}',
    ]
    profile_df = parameters.write_parameter_profile(
        events(spark, *(make_event(request_parameters=text) for text in texts))
    )
    assert values(profile_df, "tag_specification", "calls") == [('{"a":"é","b":1}', 2)]


def test_bucket_not_found_errors_match_only_within_one_minute_of_creation(spark):
    bucket_fields = {"request_parameters": {"bucketName": "b"}}
    not_found_events = [
        make_event(seconds, error_code="NoSuchBucket", **bucket_fields)
        for seconds in (0, 1, 59, 60)
    ]
    null_bucket_events = [
        make_event(0, "CreateBucket"),
        make_event(1, error_code="NoSuchBucket"),
    ]
    events_df = events(
        spark,
        make_event(0, "CreateBucket", **bucket_fields),
        *not_found_events,
        *null_bucket_events,
    )
    assert values(reliability.create_then_not_found(events_df), "gap_seconds") == [
        1,
        59,
    ]


def test_regular_gaps_are_within_five_seconds_of_a_minute(spark):
    events_df = events(
        spark,
        *(
            make_event(seconds, invoked_by="poller")
            for seconds in (0, 54, 109, 109, 174, 240)
        ),
    )
    assert values(reliability.polling_loops(events_df), "calls", "regular_gaps") == [
        (6, 2)
    ]


def test_retry_ends_at_first_success_after_first_throttling_error(spark):
    attempts = [
        (0, None),
        (1, "Throttling"),
        (2, "Other"),
        (3, None),
        (3, "throttled"),
        (4, "Throttling"),
        (5, None),
    ]
    events_df = events(
        spark,
        *(
            make_event(seconds, error_code=code, request_id="r")
            for seconds, code in attempts
        ),
    )
    assert values(reliability.successful_retries(events_df)) == [
        ("r", timestamp_at(1), timestamp_at(3), 2, 2)
    ]


def test_config_drift_flags_updates_without_creation_in_last_24_hours(spark):
    function_fields = {"request_parameters": {"functionName": "f"}}
    updates = [
        make_event(seconds, "UpdateFunction", **function_fields)
        for seconds in (-1, 0, DAY, DAY + 1)
    ]
    drift_df = reliability.config_drift(
        events(spark, *updates, make_event(0, "CreateFunction", **function_fields))
    )
    assert values(drift_df, "event_time", "last_created_at") == [
        (timestamp_at(-1), None),
        (timestamp_at(DAY + 1), timestamp_at(0)),
    ]
