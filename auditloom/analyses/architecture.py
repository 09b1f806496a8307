"""Infer undocumented architectures from service-to-service calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.analyses.selection import (
    filter_request_events,
    filter_requests_matching,
    filter_named_events,
    get_latest_events,
)
from auditloom.analyses.views import service_interactions
from auditloom.functions.classifiers import is_gateway_call
from auditloom.functions.columns import all_not_null, is_true
from auditloom.functions.json_fields import with_json
from auditloom.functions.measures import count_as, event_order_struct, first_last_seen
from auditloom.functions.text import equals_any, is_service, concat_sorted
from auditloom.functions.times import millis_between, seconds_between
from auditloom.operators.graphs import connected_components, shortest_paths
from auditloom.operators.intervals import join_band
from auditloom.operators.ranking import top_n
from auditloom.operators.skew import find_hot_keys, salted_join
from auditloom.operators.timelines import RunningAggregate, with_running_aggregates
from auditloom.sources.tables import EVENT_KEY
from auditloom.sources.workspace import materialize

ACCOUNT_COLUMN = "recipient_account_id"


def gateway_entry_points(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest API gateway calls, as starting points for request tracing."""
    json_paths = {
        "api_resource": "resource",
        "http_method": "httpMethod",
        "stage": "stage",
    }
    return with_json(
        get_latest_events(events.filter(is_gateway_call()), limit),
        "request_parameters",
        **json_paths,
    ).select(
        "event_id",
        "event_time",
        "request_id",
        "event_name",
        *json_paths,
        "identity_arn",
        "source_ip",
    )


def architecture_map(events: DataFrame) -> DataFrame:
    """Aggregate service-to-service hops in gateway requests per account, with error counts, role counts and latency."""
    hot_keys = find_hot_keys(filter_request_events(events), ["request_id"])
    steps = with_running_aggregates(
        filter_requests_matching(
            filter_named_events(events), is_gateway_call(), hot_keys
        ),
        ["request_id"],
        ties=["event_id"],
        include_current=False,
        hot=hot_keys,
        previous=RunningAggregate(F.max, event_order_struct("event_source")),
    )
    elapsed_ms = millis_between("previous.event_time", "event_time")
    return (
        steps.filter(all_not_null("previous"))
        .withColumns(
            {
                "from_service": F.col("previous.event_source"),
                "to_service": F.col("event_source"),
            }
        )
        .groupBy(ACCOUNT_COLUMN, "from_service", "to_service")
        .agg(
            count_as("hops"),
            F.count_distinct("request_id").alias("requests"),
            F.count("error_code").alias("errors"),
            F.count_distinct("issuer_arn").alias("roles"),
            F.sum(elapsed_ms).alias("total_ms"),
            F.max(elapsed_ms).alias("max_ms"),
        )
    )


def dependency_map(events: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top (caller, target) service pairs by call count, with the operations used."""
    group_keys = ("caller_service", "target_service")
    operations = concat_sorted(F.collect_set("event_name"), ", ").alias(
        "operation_list"
    )
    calls = F.sum("interaction_count").alias("calls")
    return top_n(
        service_interactions(events).groupBy(*group_keys).agg(calls, operations),
        limit,
        "calls",
        *group_keys,
    )


def caller_fan_out(events: DataFrame) -> DataFrame:
    """Count the distinct services that each service calls directly."""
    return (
        events.filter(all_not_null("event_name", "invoked_by"))
        .groupBy(F.col("invoked_by").alias("caller_service"))
        .agg(
            F.count_distinct("event_source").alias("target_services"), count_as("calls")
        )
        .orderBy(F.desc("target_services"), "caller_service")
    )


def service_reachability(events: DataFrame) -> DataFrame:
    """Return each service's direct and transitive dependencies per account, with the shortest path length."""
    edges = (
        filter_named_events(events)
        .filter(all_not_null("invoked_by", ACCOUNT_COLUMN))
        .select(ACCOUNT_COLUMN, "invoked_by", "event_source")
    )
    paths = shortest_paths(
        edges.toDF(ACCOUNT_COLUMN, "source", "target"), [ACCOUNT_COLUMN]
    )
    return paths.withColumnsRenamed(
        {"source": "caller_service", "target": "reached_service"}
    )


def event_driven_functions(events: DataFrame) -> DataFrame:
    """Return the Lambda functions triggered by EventBridge or SNS, per account."""
    triggered_calls = events.filter(
        is_service("event_source", "lambda") & is_service("invoked_by", "events", "sns")
    )
    return (
        with_json(triggered_calls, "request_parameters", function_name="functionName")
        .groupBy(ACCOUNT_COLUMN, "invoked_by", "function_name")
        .agg(
            count_as("calls"), F.count("error_code").alias("errors"), *first_last_seen()
        )
    )


def gateway_to_function(events: DataFrame) -> DataFrame:
    """Detect serverless APIs by matching each gateway invocation to the next Lambda invocation in the same request."""
    invocations = filter_request_events(events).filter(
        equals_any("event_name", "Invoke")
        & is_service("event_source", "apigateway", "lambda")
    )
    is_gateway = F.col("at_gateway")
    timeline = with_running_aggregates(
        invocations.withColumn("at_gateway", is_service("event_source", "apigateway")),
        ["request_id"],
        ties=[is_gateway],
        backwards=True,
        partner=RunningAggregate(
            F.min, F.when(~is_gateway, event_order_struct("request_parameters"))
        ),
    )
    pairs = with_json(
        timeline.filter(is_gateway & all_not_null("partner")),
        "request_parameters",
        api_resource="resource",
    )
    return with_json(
        pairs, "partner.request_parameters", function_name="functionName"
    ).select(
        "event_id",
        "event_time",
        "request_id",
        "api_resource",
        F.col("partner.event_id").alias("function_event_id"),
        "function_name",
        seconds_between("event_time", "partner.event_time").alias("gap_seconds"),
    )


def container_orchestration(events: DataFrame) -> DataFrame:
    """Return the accounts in which EKS or ECS makes both EC2 calls and IAM PassRole calls."""
    is_pass_role = is_service("event_source", "iam") & equals_any(
        "event_name", "PassRole"
    )
    return (
        events.filter(is_service("invoked_by", "eks", "ecs"))
        .groupBy(ACCOUNT_COLUMN, "invoked_by")
        .agg(
            F.count_if(is_service("event_source", "ec2")).alias("compute_calls"),
            F.count_if(is_pass_role).alias("pass_role_calls"),
            count_as("calls"),
            *first_last_seen(),
        )
        .filter((F.col("compute_calls") > 0) & (F.col("pass_role_calls") > 0))
    )


def iac_deployments(
    events: DataFrame,
    service: str = "cloudformation",
    seconds: int = 600,
    min_calls: int = 20,
) -> DataFrame:
    """Detect stack deployments: a write to the provisioning service followed by a burst of calls from that service.

    Triggers and follow-up calls are aggregated per second before the range join to avoid pairing individual events.
    Each trigger timestamp matches at most one row per second and service in its window, regardless of call volume.
    """
    account_events = events.filter(all_not_null(ACCOUNT_COLUMN))
    is_follow_up = is_true(is_service("invoked_by", service))
    triggers = account_events.filter(
        is_service("event_source", service) & ~F.col("read_only")
    )
    trigger_times = triggers.select(
        ACCOUNT_COLUMN, F.col("event_time").alias("started_at")
    ).distinct()
    follow_up_counts = (
        account_events.filter(is_follow_up)
        .groupBy(ACCOUNT_COLUMN, "event_time", "event_source")
        .agg(count_as("calls"))
    )
    window_stats = (
        join_band(
            trigger_times, follow_up_counts, [ACCOUNT_COLUMN], "started_at", 0, seconds
        )
        .groupBy(ACCOUNT_COLUMN, "started_at", "event_source")
        .agg(F.sum("calls").alias("calls"), F.max("event_time").alias("last_seen"))
        .groupBy(ACCOUNT_COLUMN, F.col("started_at").alias("event_time"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("event_source", "calls"))).alias(
                "calls_by_service"
            ),
            F.sum("calls").alias("calls"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    # A nested stack's trigger is also invoked by the service, so exclude it from its own follow-up counts.
    is_only_call_to_service = is_follow_up & (
        F.col("calls_by_service")[F.col("event_source")] == 1
    )
    return (
        triggers.join(window_stats, [ACCOUNT_COLUMN, "event_time"])
        .select(
            "event_id",
            "event_time",
            ACCOUNT_COLUMN,
            "event_name",
            "identity_arn",
            (F.col("calls") - is_follow_up.cast("long")).alias("follow_calls"),
            (F.size("calls_by_service") - is_only_call_to_service.cast("long")).alias(
                "services"
            ),
            "last_seen",
        )
        .filter(F.col("follow_calls") >= max(min_calls, 1))
    )


def resource_components(resources: DataFrame) -> DataFrame:
    """Find connected components of resources referenced by the same events, to estimate a change's blast radius.

    Each resource in an event is linked to the event's minimum resource name. This star graph gives the same
    connectivity as linking all pairs. Each component is labelled with its minimum resource name.
    """
    resource_refs = resources.filter(all_not_null("resource_name"))
    hubs = (
        resource_refs.groupBy(*EVENT_KEY)
        .agg(F.min("resource_name").alias("hub"), F.max("resource_name").alias("other"))
        .filter(F.col("hub") != F.col("other"))
    )
    edges = salted_join(
        resource_refs, hubs, EVENT_KEY, salt_by=["resource_name"]
    ).select("hub", "resource_name")
    labels = connected_components(edges.distinct().toDF("source", "target")).toDF(
        "resource_name", "label"
    )
    members = materialize(
        resource_refs.select("resource_name")
        .distinct()
        .join(labels, "resource_name", "left")
        .withColumn("label", F.coalesce("label", "resource_name")),
        "components",
    )
    components = members.groupBy("label").agg(
        F.min("resource_name").alias("component"), count_as("component_size")
    )
    return salted_join(members, components, ["label"], salt_by=["resource_name"]).drop(
        "label"
    )
