"""Analyses of caller identities and their access keys, roles and sessions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.analyses.selection import filter_named_events, filter_recent_events
from auditloom.analyses.views import (
    ENRICHED_COLUMNS,
    credential_analysis,
    events_enriched,
)
from auditloom.functions.classifiers import (
    has_identity_type,
    is_role_assumption,
    outcome_flag,
)
from auditloom.functions.columns import first_match, all_not_null, is_true
from auditloom.functions.measures import (
    count_as,
    merge_first_last_seen,
    first_last_seen,
)
from auditloom.functions.text import contains_any, concat_sorted, starts_with_any
from auditloom.functions.times import seconds_between
from auditloom.operators.pruning import filter_after
from auditloom.sources.tables import EVENT_KEY

# Maps each authentication pattern to the column that identifies its actor.
PATTERN_ACTORS = {
    "service_self_auth": "invoked_by",
    "human_with_mfa": "identity_arn",
    "application_role": "issuer_arn",
}


def identity_type_profile(events: DataFrame) -> DataFrame:
    """Count calls and distinct services, operations and principals per identity type."""
    return (
        filter_named_events(events)
        .groupBy("identity_type")
        .agg(
            count_as("calls"),
            F.count_distinct("event_source").alias("services"),
            F.count_distinct("event_name").alias("operations"),
            F.count_distinct("principal_id").alias("principals"),
            *first_last_seen(),
        )
        .orderBy(F.desc("calls"), "identity_type")
    )


def access_key_usage(events: DataFrame) -> DataFrame:
    """Return usage statistics for each long-term IAM user access key, sorted by descending call count."""
    group_keys = ("user_name", "identity_arn", "access_key_id")
    return (
        events.filter(has_identity_type("IAMUser") & all_not_null("access_key_id"))
        .groupBy(*group_keys, "event_source")
        .agg(count_as("calls"), *first_last_seen())
        .groupBy(*group_keys)
        .agg(
            F.sum("calls").alias("calls"),
            count_as("services"),
            concat_sorted(F.collect_set("event_source"), ",").alias("service_list"),
            *merge_first_last_seen(),
        )
        .orderBy(F.desc("calls"), *group_keys)
    )


def credential_examples(events: DataFrame) -> DataFrame:
    """Count calls per credential type, principal and operation."""
    group_keys = (
        "credential_source",
        "identity_type",
        "principal_id",
        "event_name",
        "event_source",
        "mfa_authenticated",
    )
    return credential_analysis(events).groupBy(*group_keys).agg(count_as("calls"))


def mfa_posture(events: DataFrame) -> DataFrame:
    """Aggregate user and role activity by MFA status."""
    return (
        filter_named_events(events)
        .filter(has_identity_type("IAMUser", "AssumedRole"))
        .groupBy("mfa_authenticated", "identity_type")
        .agg(
            count_as("calls"),
            F.count_distinct("event_name").alias("operations"),
            *first_last_seen(),
        )
        .orderBy("identity_type", "mfa_authenticated")
    )


def authenticated_calls(events: DataFrame) -> DataFrame:
    """Return the calls that match a known authentication pattern, with ``auth_pattern`` and ``actor`` columns.

    The patterns are a service assuming a role itself, an IAM user authenticating with MFA, and an application using a
    role that is not service-linked.
    """
    is_assumed_role = has_identity_type("AssumedRole")
    patterns = {
        "service_self_auth": is_assumed_role & all_not_null("invoked_by"),
        "human_with_mfa": has_identity_type("IAMUser") & F.col("mfa_authenticated"),
        "application_role": is_assumed_role
        & ~starts_with_any("issuer_name", "AWSServiceRole"),
    }
    actor_exprs = (
        F.when(F.col("auth_pattern") == name, F.col(column))
        for name, column in PATTERN_ACTORS.items()
    )
    return (
        events.withColumn("auth_pattern", first_match(patterns))
        .filter(all_not_null("auth_pattern"))
        .select(
            "event_id",
            "event_time",
            "auth_pattern",
            "recipient_account_id",
            F.coalesce(*actor_exprs).alias("actor"),
            "identity_id",
            "event_source",
            "event_name",
        )
    )


def authentication_patterns(events: DataFrame) -> DataFrame:
    """Aggregate ``authenticated_calls`` by authentication pattern, account and actor."""
    return (
        authenticated_calls(events)
        .groupBy("auth_pattern", "recipient_account_id", "actor")
        .agg(
            count_as("calls"),
            F.count_distinct("identity_id").alias("callers"),
            *first_last_seen(),
        )
    )


def session_trail(
    events: DataFrame, session: str, since: datetime, limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` calls made under a session name after ``since``."""
    return (
        filter_named_events(filter_after(events, since))
        .filter(contains_any("principal_id", f":{session}"))
        .orderBy("event_time", "event_id")
        .limit(limit)
        .select(
            *EVENT_KEY,
            "event_name",
            "event_source",
            "principal_id",
            "request_id",
            outcome_flag().alias("outcome"),
        )
    )


def session_ages(events: DataFrame) -> DataFrame:
    """Compute the age of each temporary session at its last call. Clock skew can make the age negative."""
    return (
        events.filter(all_not_null("session_creation_date"))
        .groupBy("identity_id", "session_creation_date")
        .agg(count_as("calls"), *first_last_seen())
        .withColumn(
            "age_seconds", seconds_between("session_creation_date", "last_seen")
        )
    )


def recent_role_assumptions(
    events: DataFrame, role: str, as_of: datetime, hours: float = 1
) -> DataFrame:
    """Return recent role assumptions by callers that had already assumed ``role`` (role chaining)."""
    return events_enriched(filter_recent_events(events, as_of, hours)).filter(
        _assumes_from(role)
    )


def recent_session_calls(
    events: DataFrame, session: str, as_of: datetime, hours: float = 1
) -> DataFrame:
    """Return recent calls made under a session name."""
    return events_enriched(filter_recent_events(events, as_of, hours)).filter(
        contains_any("principal_id", session)
    )


def recent_role_activity(
    events: DataFrame, role: str, session: str, as_of: datetime, hours: float = 1
) -> DataFrame:
    """Combine ``recent_role_assumptions`` and ``recent_session_calls`` in one pass, with a flag column for each."""
    return (
        events_enriched(filter_recent_events(events, as_of, hours))
        .select(
            *EVENT_KEY,
            is_true(_assumes_from(role)).alias("is_assumption"),
            is_true(contains_any("principal_id", session)).alias("in_session"),
            *(name for name in ENRICHED_COLUMNS if name not in EVENT_KEY),
        )
        .filter(F.col("is_assumption") | F.col("in_session"))
    )


def _assumes_from(role: str) -> Column:
    return is_role_assumption() & contains_any("identity_arn", role)
