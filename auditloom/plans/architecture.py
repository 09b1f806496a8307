"""Jobs that map how services and resources depend on each other."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.analyses import architecture, inventory
from auditloom.plans.inputs import read_events, read_resources


def gateway_entry_points(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the latest calls received through the API gateway."""
    return architecture.gateway_entry_points(read_events(spark, data_dir), **options)


def architecture_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each account's serverless architecture as hops between services."""
    return architecture.architecture_map(read_events(spark, data_dir))


def dependency_map(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the dependencies between services."""
    return architecture.dependency_map(read_events(spark, data_dir), **options)


def caller_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct downstream services of each calling service."""
    return architecture.caller_fan_out(read_events(spark, data_dir))


def service_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each service's transitive dependencies per account, with their distance in hops."""
    return architecture.service_reachability(read_events(spark, data_dir))


def event_driven_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions triggered by events or notifications."""
    return architecture.event_driven_functions(read_events(spark, data_dir))


def gateway_to_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match gateway invocations to the functions they triggered."""
    return architecture.gateway_to_function(read_events(spark, data_dir))


def container_orchestration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that run container clusters."""
    return architecture.container_orchestration(read_events(spark, data_dir))


def iac_deployments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect stack deployments from bursts of API calls."""
    return architecture.iac_deployments(read_events(spark, data_dir), **options)


def resource_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group resources that are used together into connected components."""
    return architecture.resource_components(read_resources(spark, data_dir))


def resource_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each resource's lifetime, who created and deleted it, and whether it still exists."""
    return inventory.resource_inventory(
        read_events(spark, data_dir), read_resources(spark, data_dir)
    )
