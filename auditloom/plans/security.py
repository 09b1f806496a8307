"""Security audit jobs."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.analyses import key_theft, security
from auditloom.plans.inputs import open_store, read_events
from auditloom.sources.tables import FINDINGS


def authorization_failures(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the most recent calls that failed authorization."""
    return security.authorization_failures(read_events(spark, data_dir), **options)


def cross_account_access(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the most recent cross-account calls."""
    return security.cross_account_access(read_events(spark, data_dir), **options)


def cross_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cross-account calls by source and target account."""
    return security.cross_account_flows(read_events(spark, data_dir))


def sensitive_without_mfa(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the most recent permission changes made without MFA."""
    return security.sensitive_without_mfa(read_events(spark, data_dir), **options)


def source_ip_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank source IPs and show the callers that use each one."""
    return security.source_ip_profile(read_events(spark, data_dir), **options)


def denied_ip_probes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find source IPs with repeated access denials."""
    return security.denied_ip_probes(read_events(spark, data_dir), **options)


def off_hours_writes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the most recent write calls made outside business hours."""
    return security.off_hours_writes(read_events(spark, data_dir), **options)


def launch_policy_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check every instance launch against a policy on instance type, source IP and time of day."""
    return security.launch_policy_audit(read_events(spark, data_dir), **options)


def tls_client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and callers per TLS version and cipher."""
    return security.tls_client_profile(read_events(spark, data_dir))


def policy_compliant_calls(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the instance launches that complied with the launch policy."""
    return security.policy_compliant_calls(read_events(spark, data_dir), **options)


def policy_violations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the instance launches that violated the launch policy, with the reasons."""
    return security.policy_violations(read_events(spark, data_dir), **options)


def stolen_key_signals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find access keys used from an unusual IP and flag concurrent use from their usual IP."""
    return key_theft.stolen_key_signals(read_events(spark, data_dir), **options)


def security_findings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **options
) -> DataFrame:
    """Run the audits over the full log and replace the contents of the findings table with the results."""
    with open_store(spark, store_dir).load() as load:
        load.replace(
            FINDINGS,
            security.security_findings(read_events(spark, data_dir), **options),
        )
    return load.written(FINDINGS)
