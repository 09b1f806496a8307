"""Jobs that analyse callers, roles, access keys and sessions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditloom.analyses import identity, roles
from auditloom.plans.inputs import AS_OF, SESSION_START, read_events


def identity_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the activity of each identity type."""
    return identity.identity_type_profile(read_events(spark, data_dir))


def access_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how users' long-term access keys are used."""
    return identity.access_key_usage(read_events(spark, data_dir))


def credential_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by credential type, principal and operation."""
    return identity.credential_examples(read_events(spark, data_dir))


def mfa_posture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activity with and without MFA."""
    return identity.mfa_posture(read_events(spark, data_dir))


def authenticated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List calls made by self-authenticating services, MFA-authenticated users and application roles."""
    return identity.authenticated_calls(read_events(spark, data_dir))


def authentication_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the self-authenticating services, MFA-authenticated users and application roles in each account."""
    return identity.authentication_patterns(read_events(spark, data_dir))


def session_trail(
    spark: SparkSession,
    data_dir: str,
    session: str = "AutoScaling",
    since: datetime = SESSION_START,
    **options,
) -> DataFrame:
    """List the first calls of a named session after a given time."""
    return identity.session_trail(
        read_events(spark, data_dir), session, since, **options
    )


def session_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each temporary session was active."""
    return identity.session_ages(read_events(spark, data_dir))


def recent_role_assumptions(
    spark: SparkSession,
    data_dir: str,
    role: str = "DebugRole",
    as_of: datetime = AS_OF,
    **options,
) -> DataFrame:
    """List role assumptions made by the given role in the last hour."""
    return identity.recent_role_assumptions(
        read_events(spark, data_dir), role, as_of, **options
    )


def recent_session_calls(
    spark: SparkSession,
    data_dir: str,
    session: str = "debug-session",
    as_of: datetime = AS_OF,
    **options,
) -> DataFrame:
    """List calls made under the given session name in the last hour."""
    return identity.recent_session_calls(
        read_events(spark, data_dir), session, as_of, **options
    )


def recent_role_activity(
    spark: SparkSession,
    data_dir: str,
    role: str = "DebugRole",
    session: str = "debug-session",
    as_of: datetime = AS_OF,
    **options,
) -> DataFrame:
    """List activity for the given role and session name in the last hour."""
    return identity.recent_role_activity(
        read_events(spark, data_dir), role, session, as_of, **options
    )


def role_assumptions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the latest role assumptions and the access keys they issued."""
    return roles.role_assumptions(read_events(spark, data_dir), **options)


def issued_credentials(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List credentials issued by the latest standard role assumptions, with the token truncated."""
    return roles.issued_credentials(read_events(spark, data_dir), **options)


def stale_roles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the least recently referenced roles."""
    return roles.stale_roles(read_events(spark, data_dir), **options)


def unused_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles that are referenced but never assumed or used."""
    return roles.unused_roles(read_events(spark, data_dir))


def credential_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise usage of the access key issued by each role assumption."""
    return roles.credential_lineage(read_events(spark, data_dir))


def role_chain_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each temporary access key through its role chain to the original caller."""
    return roles.role_chain_origins(read_events(spark, data_dir))


def role_permission_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List used and denied operations per role and service."""
    return roles.role_permission_usage(read_events(spark, data_dir))


def role_escalation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find privilege escalation paths where role chaining lets a role modify permissions."""
    return roles.role_escalation_paths(read_events(spark, data_dir))
