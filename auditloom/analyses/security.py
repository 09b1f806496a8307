"""Security audits: access denials, probing, cross-account access and risky changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.analyses.parameters import FIRST_LAUNCH_TAG
from auditloom.analyses.selection import filter_named_events, get_latest_events
from auditloom.functions import times
from auditloom.functions.classifiers import (
    has_identity_type,
    is_access_denied,
    is_authorization_error,
    is_permission_change,
)
from auditloom.functions.columns import all_of, first_match, all_not_null
from auditloom.functions.json_fields import json_keys, json_value, with_json
from auditloom.functions.measures import (
    count_as,
    merge_first_last_seen,
    first_last_seen,
)
from auditloom.functions.text import equals_any, null_if_empty, concat_sorted
from auditloom.operators.ranking import top_n
from auditloom.operators.skew import salted_join
from auditloom.sources.tables import EVENT_KEY, FINDINGS

# Default launch policy: allowed EC2 instance types and the office network's IP prefix.
ALLOWED_INSTANCE_TYPES = ("t3.micro", "t3.small")
OFFICE_NETWORK = "192.168."


def is_cross_account() -> Column:
    """True where the caller and recipient accounts are both non-null and differ."""
    return F.col("identity_account") != F.col("recipient_account_id")


def is_sensitive_without_mfa() -> Column:
    """True where an IAM user attempts a permission change without MFA."""
    return (
        ~F.col("mfa_authenticated")
        & has_identity_type("IAMUser")
        & is_permission_change()
    )


def is_off_hours_write(time_zone: str = "UTC") -> Column:
    """True where an IAM user or assumed role makes a write call outside business hours in ``time_zone``."""
    return (
        ~F.col("read_only")
        & has_identity_type("IAMUser", "AssumedRole")
        & ~times.in_business_hours(times.to_local_time("event_time", time_zone))
    )


def authorization_failures(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest authorization failures, with the requested role or policy."""
    failures = get_latest_events(
        filter_named_events(events).filter(is_authorization_error()), limit
    )
    return with_json(
        failures, "request_parameters", role_arn="roleArn", policy_arn="policyArn"
    ).select(
        "event_id",
        "event_time",
        "event_name",
        "event_source",
        "identity_type",
        "identity_arn",
        "error_code",
        "error_message",
        "role_arn",
        "policy_arn",
        "source_ip",
    )


def cross_account_access(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest cross-account calls."""
    return get_latest_events(
        filter_named_events(events).filter(is_cross_account()), limit
    ).select(
        "event_id",
        "event_time",
        "identity_arn",
        "identity_account",
        "recipient_account_id",
        "event_name",
        "event_source",
    )


def cross_account_flows(events: DataFrame) -> DataFrame:
    """Aggregate cross-account calls by caller account and recipient account."""
    return (
        events.filter(is_cross_account())
        .groupBy("identity_account", "recipient_account_id")
        .agg(
            count_as("calls"),
            F.count_distinct("principal_id").alias("principals"),
            F.count("error_code").alias("errors"),
            *first_last_seen(),
        )
    )


def sensitive_without_mfa(events: DataFrame, limit: int = 15) -> DataFrame:
    """Return the latest permission changes attempted by IAM users without MFA."""
    changes = get_latest_events(events.filter(is_sensitive_without_mfa()), limit)
    return with_json(
        changes, "request_parameters", role_arn="roleArn", policy_arn="policyArn"
    ).select(
        "event_id",
        "event_time",
        "user_name",
        "event_name",
        "event_source",
        "source_ip",
        "role_arn",
        "policy_arn",
    )


def source_ip_profile(events: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top source IPs by call count, with a summary of their callers. ``source_ip`` may be a service name."""
    events_with_ip = events.filter(all_not_null("source_ip"))
    ip_stats = (
        events_with_ip.groupBy("source_ip", "identity_type", "event_source")
        .agg(count_as("calls"), *first_last_seen())
        .groupBy("source_ip")
        .agg(
            F.sum("calls").alias("calls"),
            F.size(F.collect_set("event_source")).cast("long").alias("services"),
            *merge_first_last_seen(),
            concat_sorted(F.collect_set("identity_type"), ",").alias("identity_types"),
        )
    )
    # Unlike services and identity types, principals have too high a cardinality per IP for collect_set.
    principal_counts = events_with_ip.groupBy("source_ip").agg(
        F.count_distinct("principal_id").alias("principals")
    )
    return top_n(
        ip_stats.join(principal_counts, "source_ip"), limit, "calls", "source_ip"
    ).select(
        "source_ip",
        "calls",
        "services",
        "principals",
        "first_seen",
        "last_seen",
        "identity_types",
    )


def denied_ip_probes(events: DataFrame, threshold: int = 5) -> DataFrame:
    """Return source IPs with more than ``threshold`` denied calls, a sign of probing, most denials first."""
    return (
        filter_named_events(events)
        .filter(is_access_denied())
        .groupBy("source_ip")
        .agg(
            count_as("failures"),
            F.count_distinct("identity_arn").alias("callers"),
            F.size(F.collect_set("event_source")).cast("long").alias("services"),
            concat_sorted(F.collect_set("event_name"), ",").alias("operation_list"),
            *first_last_seen(),
        )
        .filter(F.col("failures") > threshold)
        .withColumn(
            "span_minutes",
            F.floor(times.seconds_between("first_seen", "last_seen") / 60),
        )
        .orderBy(F.desc("failures"), "source_ip")
    )


def off_hours_writes(
    events: DataFrame, time_zone: str = "UTC", limit: int = 20
) -> DataFrame:
    """Return the latest write calls made by IAM users or assumed roles outside business hours."""
    writes = get_latest_events(
        filter_named_events(events).filter(is_off_hours_write(time_zone)), limit
    )
    return (
        with_json(
            writes,
            "request_parameters",
            instance_type="instanceType",
            bucket_name="bucketName",
        )
        .withColumns(_clock_columns(time_zone))
        .select(
            "event_id",
            "event_time",
            "identity_arn",
            "event_name",
            "event_source",
            "hour_of_day",
            "day_name",
            "source_ip",
            "instance_type",
            "bucket_name",
        )
    )


def launch_policy_audit(
    events: DataFrame,
    instance_types: Sequence[str] = ALLOWED_INSTANCE_TYPES,
    network: str = OFFICE_NETWORK,
    time_zone: str = "UTC",
) -> DataFrame:
    """Validate the instance type, source IP and hour of every EC2 launch against the launch policy.

    A launch that fails any check is a ``violation``, with the failed checks listed in ``reasons``. One that passes all
    three on a business day is ``compliant``. The rest (missing fields or weekend launches) are ``undecided``.
    """
    checks = {
        "instance_type": F.col("instance_type").isin(list(instance_types)),
        "source_ip": F.col("source_ip").startswith(network),
        "hours": F.col("hour_of_day").between(*times.BUSINESS_HOURS),
    }
    all_passed = all_of(checks.values())
    is_business_day = times.on_business_day(
        times.to_local_time("event_time", time_zone)
    )
    launches = with_json(
        events.filter(equals_any("event_name", "RunInstances")),
        "request_parameters",
        instance_type="instanceType",
        tag_key=f"{FIRST_LAUNCH_TAG}.key",
        tag_value=f"{FIRST_LAUNCH_TAG}.value",
    )
    return launches.withColumns(_clock_columns(time_zone)).select(
        "event_id",
        "event_time",
        "identity_arn",
        "source_ip",
        "instance_type",
        "tag_key",
        "tag_value",
        "hour_of_day",
        "day_name",
        first_match(
            {"violation": ~all_passed, "compliant": all_passed & is_business_day},
            "undecided",
        ).alias("verdict"),
        null_if_empty(
            F.concat_ws(
                "; ", *(F.when(~passed, name) for name, passed in checks.items())
            )
        ).alias("reasons"),
    )


def policy_compliant_calls(events: DataFrame, **policy) -> DataFrame:
    """Return compliant launches. ``policy`` options are forwarded to ``launch_policy_audit``."""
    return (
        launch_policy_audit(events, **policy)
        .filter(F.col("verdict") == "compliant")
        .drop("verdict", "reasons")
    )


def policy_violations(events: DataFrame, **policy) -> DataFrame:
    """Return launch policy violations. ``policy`` options are forwarded to ``launch_policy_audit``."""
    violations = launch_policy_audit(events, **policy).filter(
        F.col("verdict") == "violation"
    )
    return violations.select(
        *EVENT_KEY,
        "identity_arn",
        "source_ip",
        "instance_type",
        "hour_of_day",
        "reasons",
    )


def tls_client_profile(events: DataFrame) -> DataFrame:
    """Count calls and callers per TLS version and cipher, pre-aggregating to parse each caller's TLS details once."""
    connections = with_json(
        events.groupBy("tls_details", "identity_id").agg(count_as("calls")),
        "tls_details",
        keys=json_keys(),
        version=json_value("tlsVersion"),
        cipher=json_value("cipherSuite"),
    )
    fingerprint_parts = (
        F.coalesce(name, F.lit("unknown")) for name in ("version", "cipher")
    )
    return connections.groupBy(
        F.when(all_not_null("keys"), F.concat_ws(":", *fingerprint_parts)).alias(
            "fingerprint"
        )
    ).agg(
        F.sum("calls").alias("calls"), F.count_distinct("identity_id").alias("callers")
    )


def security_findings(
    events: DataFrame, probe_threshold: int = 5, time_zone: str = "UTC"
) -> DataFrame:
    """Run the security audits over the full log and return one row per flagged event and audit.

    The four row-level audits share a single scan. The probing audit also needs denial counts per source IP.
    """
    audits = {
        "authorization_failure": is_authorization_error(),
        "cross_account": is_cross_account(),
        "sensitive_without_mfa": is_sensitive_without_mfa(),
        "off_hours_write": is_off_hours_write(time_zone),
    }
    finding_names = F.array(
        *(F.when(condition, name) for name, condition in audits.items())
    )
    event_findings = (
        filter_named_events(events)
        .withColumn("finding", F.explode(finding_names))
        .filter(all_not_null("finding"))
    )

    denied_calls = filter_named_events(events).filter(is_access_denied())
    probing_ips = (
        denied_calls.groupBy("source_ip")
        .agg(count_as("failures"))
        .filter(F.col("failures") > probe_threshold)
    )
    probing_calls = salted_join(
        denied_calls, probing_ips, ["source_ip"], "left_semi", salt_by=EVENT_KEY
    )
    return event_findings.unionByName(
        probing_calls.withColumn("finding", F.lit("probing_address"))
    ).select(*FINDINGS.columns)


def _clock_columns(time_zone: str) -> dict[str, Column]:
    local_time = times.to_local_time("event_time", time_zone)
    return {
        "hour_of_day": times.utc_hour(local_time),
        "day_name": times.day_name(local_time),
    }
