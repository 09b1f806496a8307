"""IAM role analyses: role assumptions, the temporary access keys they issue, and how those keys are used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.analyses.selection import filter_named_events, get_latest_events
from auditloom.functions.classifiers import (
    can_grant_access,
    contains_authorization_error,
    is_role_assumption,
)
from auditloom.functions.columns import first_match, all_not_null, is_true
from auditloom.functions.json_fields import json_string, may_contain_keys, with_json
from auditloom.functions.measures import (
    count_as,
    merge_first_last_seen,
    first_last_seen,
)
from auditloom.functions.text import equals_any, concat_sorted
from auditloom.operators.graphs import find_roots, find_nearest_goals
from auditloom.operators.ranking import first_per_key
from auditloom.operators.skew import find_hot_keys, salted_join
from auditloom.operators.timelines import RunningAggregate, with_running_aggregates
from auditloom.sources.workspace import materialize

ISSUED_KEY_PATH = "credentials.accessKeyId"

# Long enough to identify a session token without exposing a usable secret.
TOKEN_PREFIX_LENGTH = 8


def role_assumptions(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest role assumption attempts, with the temporary access key issued to each."""
    attempts = get_latest_events(events.filter(is_role_assumption()), limit)
    with_request = with_json(
        attempts,
        "request_parameters",
        role_arn="roleArn",
        session_name="roleSessionName",
    )
    with_response = with_json(
        with_request,
        "response_elements",
        issued_key=ISSUED_KEY_PATH,
        expiration="credentials.expiration",
    )
    return with_response.select(
        "event_id",
        "event_time",
        "event_name",
        "identity_arn",
        "identity_type",
        "role_arn",
        "session_name",
        "issued_key",
        "expiration",
        "issuer_name",
        "source_ip",
    )


def issued_credentials(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest ``AssumeRole`` calls with their credentials. Session tokens are secret, so are truncated."""
    attempts = get_latest_events(
        events.filter(equals_any("event_name", "AssumeRole")), limit
    )
    return with_json(
        with_json(attempts, "request_parameters", role_arn="roleArn"),
        "response_elements",
        issued_key=ISSUED_KEY_PATH,
        token="credentials.sessionToken",
        source_identity="sourceIdentity",
    ).select(
        "event_id",
        "event_time",
        "event_name",
        "identity_arn",
        "role_arn",
        "issued_key",
        F.substring("token", 1, TOKEN_PREFIX_LENGTH).alias("token_prefix"),
        "source_identity",
    )


def stale_roles(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the roles least recently referenced in the request parameters of any call."""
    candidates = filter_named_events(events).filter(
        may_contain_keys("request_parameters", "roleArn")
    )
    return (
        with_json(candidates, "request_parameters", role_arn="roleArn")
        .filter(all_not_null("role_arn"))
        .groupBy("role_arn")
        .agg(count_as("reference_count"), F.max("event_time").alias("last_seen"))
        .orderBy("last_seen", "role_arn")
        .limit(limit)
    )


def unused_roles(events: DataFrame) -> DataFrame:
    """Return referenced roles with no successful assumption or session activity, as candidates for removal."""
    candidates = events.filter(may_contain_keys("request_parameters", "roleArn"))
    is_granted = is_true(is_role_assumption()) & F.isnull("error_code")
    active_roles = (
        events.filter(all_not_null("issuer_arn"))
        .select(F.col("issuer_arn").alias("role_arn"))
        .distinct()
    )
    return (
        with_json(candidates, "request_parameters", role_arn=json_string("roleArn"))
        .filter(all_not_null("role_arn"))
        .groupBy("role_arn")
        .agg(
            count_as("reference_count"),
            *first_last_seen(),
            F.bool_or(is_granted).alias("was_assumed"),
        )
        .filter(~F.col("was_assumed"))
        .drop("was_assumed")
        .join(active_roles, "role_arn", "left_anti")
    )


def granted_assumptions(events: DataFrame) -> DataFrame:
    """Return successful role assumptions whose response includes an access key, extracted as ``issued_key``."""
    granted = events.filter(is_role_assumption() & F.isnull("error_code"))
    return with_json(
        granted, "response_elements", issued_key=json_string(ISSUED_KEY_PATH)
    ).filter(all_not_null("issued_key"))


def credential_lineage(events: DataFrame) -> DataFrame:
    """Summarise, for each role assumption, the calls made with its issued key from that time onwards.

    Assumptions and calls are unioned and aggregated per key in reverse time order, avoiding a many-to-many join for
    keys issued and used many times. Calls after a key was last issued are pre-aggregated at that timestamp. Each
    service is counted once, at its last call.
    """
    assumptions = with_json(
        granted_assumptions(events),
        "request_parameters",
        role_arn=json_string("roleArn"),
    )
    assumptions = assumptions.select(
        "issued_key", "event_time", "event_id", "identity_arn", "role_arn"
    )
    assumptions = materialize(assumptions, "assumptions")
    calls_with_key = events.filter(all_not_null("access_key_id")).withColumnRenamed(
        "access_key_id", "issued_key"
    )
    issue_times = assumptions.groupBy("issued_key").agg(*first_last_seen())
    event_time = F.col("event_time")
    key_usage = materialize(
        salted_join(calls_with_key, issue_times, ["issued_key"], salt_by=["event_id"])
        .filter(event_time >= F.col("first_seen"))
        .groupBy(
            "issued_key",
            "event_source",
            F.least(event_time, "last_seen").alias("event_time"),
        )
        .agg(
            count_as("calls"), F.count("error_code").alias("errors"), *first_last_seen()
        ),
        "key-uses",
    )
    last_calls = key_usage.groupBy("issued_key", "event_source").agg(
        F.max(event_time).alias("event_time")
    )
    count_cols = ("calls", "services", "errors")
    is_assumption = all_not_null("event_id")
    usage_by_time = (
        key_usage.unionByName(
            last_calls.withColumn("services", F.lit(1)), allowMissingColumns=True
        )
        .groupBy("issued_key", event_time)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols), *merge_first_last_seen()
        )
    )
    timeline = with_running_aggregates(
        assumptions.unionByName(usage_by_time, allowMissingColumns=True),
        ["issued_key"],
        ties=[is_assumption],
        backwards=True,
        hot=find_hot_keys(
            assumptions.unionByName(key_usage, allowMissingColumns=True), ["issued_key"]
        ),
        **{
            name: RunningAggregate(F.sum, F.coalesce(name, F.lit(0)))
            for name in count_cols
        },
        first_call=RunningAggregate(F.min, F.col("first_seen")),
        last_call=RunningAggregate(F.max, F.col("last_seen")),
    )
    return timeline.filter(is_assumption).select(
        "event_id",
        "event_time",
        "identity_arn",
        "role_arn",
        "issued_key",
        *count_cols,
        "first_call",
        "last_call",
    )


def role_chain_origins(events: DataFrame) -> DataFrame:
    """Trace each temporary key through any number of chained role assumptions to the original caller.

    Only the earliest assumption per key is used. Depth and origin are null for chains that reach a cycle.
    """
    first_assumptions = first_per_key(
        granted_assumptions(events), ["issued_key"], "event_time", "event_id"
    )
    issued_keys = materialize(
        first_assumptions.select(
            "issued_key", "access_key_id", "event_time", "identity_id", "identity_arn"
        ),
        "issued-keys",
    )
    chains = find_roots(
        issued_keys.select("issued_key", "access_key_id").toDF("node", "parent")
    )
    origins = issued_keys.select(
        F.col("issued_key").alias("root"),
        F.col("identity_id").alias("origin_identity_id"),
        F.col("identity_arn").alias("origin_arn"),
        F.col("event_time").alias("origin_time"),
    )
    resolved_chains = salted_join(chains, origins, ["root"], salt_by=["node"]).drop(
        "root"
    )
    issue_times = issued_keys.select(
        "issued_key", F.col("event_time").alias("issued_at")
    )
    return issue_times.join(
        resolved_chains.withColumnsRenamed(
            {"node": "issued_key", "depth": "chain_depth"}
        ),
        "issued_key",
        "left",
    )


def role_permission_usage(events: DataFrame) -> DataFrame:
    """List the allowed, denied and otherwise failed operations for each role and service.

    The allowed list can serve as a draft least-privilege policy. Failures such as expired tokens or throttling say
    nothing about permissions, so they never mark an operation as allowed. An operation can appear in several lists.
    """
    outcome = first_match(
        {"allowed": F.isnull("error_code"), "denied": contains_authorization_error()},
        "failed",
    )
    operation_lists = (
        concat_sorted(
            F.collect_set(F.when(outcome == name, F.col("event_name"))), ","
        ).alias(f"{name}_operations")
        for name in ("allowed", "denied", "failed")
    )
    return (
        events.filter(all_not_null("issuer_arn", "event_name"))
        .groupBy(
            F.col("issuer_arn").alias("role_arn"),
            "event_source",
            "event_name",
            "error_code",
        )
        .agg(count_as("calls"), *first_last_seen())
        .groupBy("role_arn", "event_source")
        .agg(F.sum("calls").alias("calls"), *operation_lists, *merge_first_last_seen())
    )


def role_escalation_paths(events: DataFrame) -> DataFrame:
    """Find the shortest path of role assumptions to a privileged role, for each role that has one.

    A role is privileged if it was observed changing policies or issuing credentials in IAM. Privileged roles are
    listed with 0 ``hops`` and no next role. Every hop was observed to succeed, though not necessarily in the same
    chain, so a path shows potential privilege escalation.
    """
    role_calls = events.filter(
        F.isnull("error_code") & all_not_null("issuer_arn")
    ).withColumnRenamed("issuer_arn", "source")
    assumptions = with_json(
        role_calls.filter(is_role_assumption()),
        "request_parameters",
        target=json_string("roleArn"),
    )
    privileged_roles = role_calls.filter(can_grant_access()).select(
        F.col("source").alias("node")
    )
    paths = find_nearest_goals(assumptions, privileged_roles).withColumn(
        "next", F.when(F.col("hops") > 0, F.col("next"))
    )
    return paths.withColumnsRenamed(
        {"node": "role_arn", "goal": "privileged_role_arn", "next": "next_role_arn"}
    )
