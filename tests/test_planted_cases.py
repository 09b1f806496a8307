"""Test reports on small logs with hand-computed results, each with a positive case and a near miss to exclude."""

from datetime import date

import pytest

from auditloom.analyses import (
    architecture,
    identity,
    inventory,
    key_theft,
    overview,
    parameters,
    roles,
    security,
)
from auditloom.sources.tables import RESOURCES
from tests.support import (
    timestamp_at,
    make_event,
    events,
    make_df,
    collect_in_order,
    values,
)

DAY, HOUR = 86_400, 3_600


@pytest.fixture(params=["plain", "hot"])
def with_and_without_hot_keys(request):
    if request.param == "hot":
        request.getfixturevalue("small_keys_are_hot")


def make_assume_role_event(
    source_role: str | None, target_role: str, **columns
) -> dict:
    return make_event(
        0,
        "AssumeRole",
        "sts",
        issuer_arn=source_role,
        request_parameters={"roleArn": target_role},
        **columns,
    )


def test_allowed_operations_include_only_successful_calls(spark):
    outcomes = [
        ("Describe", None),
        ("Describe", "Throttling"),
        ("TerminateInstances", "Client.UnauthorizedOperation"),
        ("Stop", "AccessDeniedException"),
        ("Start", "ExpiredToken"),
    ]
    events_df = events(
        spark,
        *(
            make_event(0, name, issuer_arn="role", error_code=code)
            for name, code in outcomes
        ),
        make_event(),
    )
    operations = values(
        roles.role_permission_usage(events_df),
        "allowed_operations",
        "denied_operations",
        "failed_operations",
    )
    assert operations == [("Describe", "Stop,TerminateInstances", "Describe,Start")]


def test_escalation_paths_end_at_roles_that_can_grant_access(spark):
    events_df = events(
        spark,
        make_assume_role_event("app", "deploy"),
        make_assume_role_event("deploy", "admin"),
        make_assume_role_event("reader", "logger"),
        make_assume_role_event("refused", "admin", error_code="AccessDenied"),
        make_event(0, "UpdateAssumeRolePolicy", "iam", issuer_arn="admin"),
        make_event(0, "AddUserToGroup", "iam", issuer_arn="helpdesk"),
        make_event(
            0, "AttachRolePolicy", "iam", issuer_arn="reader", error_code="AccessDenied"
        ),
        make_event(0, "PutRolePolicy", "other", issuer_arn="reader"),
        *(
            make_event(0, "CreateLogGroup", "logs", issuer_arn=role)
            for role in ("app", "logger")
        ),
    )
    assert values(roles.role_escalation_paths(events_df)) == [
        ("admin", 0, "admin", None),
        ("app", 2, "admin", "deploy"),
        ("deploy", 1, "admin", "admin"),
        ("helpdesk", 0, "helpdesk", None),
    ]


def test_unused_roles_exclude_assumed_and_active_roles(spark):
    pass_role_events = [
        make_event(0, "PassRole", request_parameters={"roleArn": role})
        for role in ("idle", "active")
    ]
    assume_role_events = [
        make_assume_role_event(None, "taken"),
        make_assume_role_event(None, "idle", error_code="AccessDenied"),
    ]
    events_df = events(
        spark, *pass_role_events, *assume_role_events, make_event(issuer_arn="active")
    )
    assert values(roles.unused_roles(events_df), "role_arn", "reference_count") == [
        ("idle", 2)
    ]


@pytest.mark.usefixtures("with_and_without_hot_keys")
def test_access_key_use_is_concurrent_within_one_hour_before_or_after(spark):
    def make_key_event(seconds, source_ip, key="k", **columns):
        return make_event(seconds, access_key_id=key, source_ip=source_ip, **columns)

    secondary_ip_events = [
        make_key_event(1_000 + seconds, "away")
        for seconds in (-HOUR - 1, -HOUR, 0, 0, HOUR + 60)
    ]
    events_df = events(
        spark,
        *(make_key_event(seconds, "home") for seconds in (1_000, 1_060, 5 * DAY)),
        *secondary_ip_events,
        make_key_event(1_061 + HOUR, "away", read_only=True, error_code="Denied"),
        make_key_event(0, "service", invoked_by="lambda.cloud.example"),
        make_key_event(0, ""),
        make_key_event(0, "away", key="one address"),
        make_key_event(9 * HOUR, "away", key="tied"),
        make_key_event(0, "first", key="tied"),
    )
    assert values(key_theft.stolen_key_signals(events_df)) == [
        (
            "k",
            "away",
            "home",
            6,
            5,
            1,
            timestamp_at(999 - HOUR),
            timestamp_at(1_061 + HOUR),
            4,
            2,
        ),
        (
            "tied",
            "away",
            "first",
            1,
            1,
            0,
            timestamp_at(9 * HOUR),
            timestamp_at(9 * HOUR),
            0,
            2,
        ),
    ]


@pytest.mark.usefixtures("with_and_without_hot_keys")
def test_inventory_tracks_multiple_lifecycles_per_resource(spark):
    calls = [
        "DeleteBucket",
        "DeleteBucket",
        "createbucket",
        "CreateBucket",
        "DeleteBucketPolicy",
        "DeleteBucket",
    ]
    calls += ["CreateBucket", "DeleteBucket"]
    error_codes = {len(calls) - 1: "Denied"}
    event_rows = [
        make_event(n // 2, name, identity_arn=f"user{n}", error_code=error_codes.get(n))
        for n, name in enumerate(calls)
    ]
    resource_rows = [
        {
            "event_id": f"e{n:03d}",
            "event_time": timestamp_at(n // 2),
            "resource_type": "Cloud::S3::Bucket",
            "resource_name": name,
        }
        for n in range(len(calls))
        for name in ("arn:b", "arn:b", "b")
    ]
    lifecycles_df = inventory.resource_inventory(
        events(spark, *event_rows), make_df(spark, RESOURCES.schema, resource_rows)
    )
    assert values(lifecycles_df.drop("resource_type")) == [
        ("arn:b", 1, None, None, timestamp_at(0), "user0", False),
        ("arn:b", 2, timestamp_at(1), "user2", timestamp_at(2), "user5", False),
        ("arn:b", 3, timestamp_at(3), "user6", None, None, True),
    ]


def test_architecture_map_includes_only_gateway_request_hops(spark):
    def make_invoke_event(seconds, service, request, **columns):
        return make_event(
            seconds,
            "Invoke",
            service,
            request_id=request,
            recipient_account_id="1",
            **columns,
        )

    events_df = events(
        spark,
        *(make_invoke_event(0, "apigateway", request) for request in "ab"),
        make_invoke_event(1, "lambda", "a", issuer_arn="role"),
        make_invoke_event(3, "lambda", "b", error_code="Timeout"),
        make_invoke_event(0, "sns", "other"),
        make_invoke_event(1, "lambda", "other"),
    )
    expected_hop = (
        "1",
        "apigateway.cloud.example",
        "lambda.cloud.example",
        2,
        2,
        1,
        1,
        4_000,
        3_000,
    )
    assert values(architecture.architecture_map(events_df)) == [expected_hop]


def test_service_reachability_is_scoped_to_account(spark):
    edges = [("a", "b", "1"), ("b", "c", "1"), ("c", "b", "1"), ("c", "d", "2")]
    event_rows = [
        make_event(
            0,
            "Get",
            target,
            invoked_by=f"{source}.cloud.example",
            recipient_account_id=account_id,
        )
        for source, target, account_id in edges
    ]
    paths = values(
        architecture.service_reachability(events(spark, *event_rows)),
        "caller_service",
        "reached_service",
        "hops",
    )
    assert [(source[0], target[0], hops) for source, target, hops in paths] == [
        ("a", "b", 1),
        ("a", "c", 2),
        ("b", "c", 1),
        ("c", "b", 1),
        ("c", "d", 1),
    ]


def test_tag_usage_counts_only_first_tag_per_call(spark):
    env_tag = {"key": "env", "value": "prod"}
    team_tag = {"key": "team", "value": "x"}
    payloads = [
        {"tags": [env_tag, team_tag]},
        {"tags": [env_tag]},
        {"tagSpecificationSet": {"items": [{"tags": [team_tag]}]}},
    ]
    events_df = events(
        spark,
        *(
            make_event(request_parameters=payload)
            for payload in [*payloads, {"Tags": [env_tag]}, {"note": "tags"}]
        ),
    )
    usage = collect_in_order(
        parameters.tag_usage(events_df), "tag_key", "spec_tag_key", "calls"
    )
    assert usage == [("env", None, 2), (None, "team", 1)]


def test_messaging_profile_is_ordered_by_service(spark):
    send_event = make_event(
        0, "SendMessage", "sqs", request_parameters={"QueueUrl": "q"}
    )
    publish_events = [
        make_event(0, "Publish", service, request_parameters={"TopicArn": "t"})
        for service in ("sns", "snsx")
    ]
    profile_df = parameters.messaging_profile(
        events(spark, send_event, send_event, *publish_events)
    )
    assert collect_in_order(profile_df, "topic_arn", "queue_url", "calls") == [
        ("t", None, 1),
        (None, "q", 2),
    ]


def test_source_ip_profile_aggregates_across_callers(spark):
    callers = [
        ("ana", "IAMUser", "a"),
        ("ana", "IAMUser", "b"),
        ("bo", "AssumedRole", "a"),
        (None, None, "a"),
    ]
    event_rows = [
        make_event(
            n,
            "Get",
            service,
            source_ip="x",
            principal_id=principal_id,
            identity_type=identity_type,
        )
        for n, (principal_id, identity_type, service) in enumerate(callers)
    ]
    profile_df = security.source_ip_profile(
        events(spark, *event_rows, make_event(principal_id="unaddressed"))
    )
    assert values(profile_df) == [
        ("x", 4, 2, 2, timestamp_at(0), timestamp_at(3), "AssumedRole,IAMUser")
    ]


def test_request_with_multiple_writes_is_counted_once(spark):
    calls = [("w", False), ("w", False), ("w", True), ("r", True), (None, False)]
    events_df = events(
        spark,
        make_event(-DAY),
        *(
            make_event(request_id=request, read_only=read_only)
            for request, read_only in calls
        ),
    )
    assert values(overview.daily_write_requests(events_df, days=1)) == [
        (date(2026, 4, 20), 5, 1, 1, 1)
    ]


def test_calls_are_classified_into_three_auth_patterns(spark):
    events_df = events(
        spark,
        make_event(
            identity_type="AssumedRole",
            invoked_by="ecs.cloud.example",
            issuer_name="App",
        ),
        make_event(identity_type="IAMUser", mfa_authenticated=True),
        make_event(identity_type="AssumedRole", issuer_name="App"),
        make_event(identity_type="IAMUser"),
        make_event(identity_type="AssumedRole", issuer_name="AWSServiceRoleForX"),
    )
    patterns = values(
        identity.authenticated_calls(events_df), "event_id", "auth_pattern"
    )
    assert patterns == [
        ("e000", "service_self_auth"),
        ("e001", "human_with_mfa"),
        ("e002", "application_role"),
    ]


def test_one_hour_lookback_excludes_lower_bound(spark):
    caller = {
        "identity_arn": "assumed-role/DebugRole/s",
        "principal_id": "AROA:debug-session",
    }
    calls = [
        make_event(-HOUR, "AssumeRole", **caller),
        make_event(1 - HOUR, "AssumeRole", **caller),
        make_event(**caller),
    ]
    events_df = events(
        spark,
        *calls,
        make_assume_role_event(None, "DebugRole", identity_arn="user/ana"),
    )
    assert values(
        identity.recent_role_assumptions(events_df, "DebugRole", timestamp_at(0)),
        "event_id",
    ) == ["e001"]
    assert values(
        identity.recent_session_calls(events_df, "debug-session", timestamp_at(0)),
        "event_id",
    ) == ["e001", "e002"]


def test_weekend_launch_is_neither_compliant_nor_a_violation(spark):
    def make_launch_event(seconds, instance_type="t3.micro", source_ip="192.168.0.1"):
        return make_event(
            seconds,
            "RunInstances",
            source_ip=source_ip,
            request_parameters={"instanceType": instance_type},
        )

    events_df = events(
        spark,
        make_launch_event(0),
        make_launch_event(5 * DAY),
        make_launch_event(7 * HOUR, "p5.huge"),
        make_launch_event(0, source_ip="192.1680.0.1"),
    )
    assert values(security.policy_compliant_calls(events_df), "event_id") == ["e000"]
    violations = values(security.policy_violations(events_df), "event_id", "reasons")
    assert violations == [("e002", "instance_type; hours"), ("e003", "source_ip")]
