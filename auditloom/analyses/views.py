"""The five views that most questions start from, for DataFrame and SQL users alike."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.analyses.selection import filter_named_events
from auditloom.functions import classifiers
from auditloom.functions.columns import all_not_null
from auditloom.functions.measures import count_as, sum_if
from auditloom.functions.text import contains_any, equals_any, starts_with_any

ENRICHED_COLUMNS = (
    "event_id",
    "event_time",
    "event_time_epoch",
    "event_name",
    "event_source",
    "region",
    "user_agent",
    "error_code",
    "error_message",
    "event_type",
    "event_category",
    "user_name",
    "access_key_id",
    "identity_type",
    "principal_id",
    "identity_arn",
    "identity_account",
    "invoked_by",
    "issuer_type",
    "issuer_arn",
    "issuer_name",
    "request_id",
    "shared_event_id",
    "recipient_account_id",
    "source_ip",
    "vpc_endpoint_id",
    "event_version",
    "read_only",
    "management_event",
    "mfa_authenticated",
    "session_creation_date",
    "request_parameters",
    "response_elements",
    "additional_event_data",
    "service_event_details",
    "tls_details",
)

# What marks a person at a browser, and the operations that only sign them in.
HUMAN_IDENTITY_TYPES = ("IAMUser", "AssumedRole", "SAMLUser", "WebIdentityUser")
BROWSERS = ("Mozilla", "Safari", "Chrome", "Firefox")
SIGN_IN_OPERATIONS = ("ConsoleLogin", "CheckMfa")


def events_enriched(events: DataFrame) -> DataFrame:
    """One readable row per event that has an operation, a service and a region."""
    return events.filter(all_not_null("event_name", "event_source", "region")).select(
        *ENRICHED_COLUMNS
    )


def service_interactions(events: DataFrame) -> DataFrame:
    """How often each service calls each operation of a service, itself included."""
    return (
        events.filter(all_not_null("event_name", "invoked_by"))
        .withColumnsRenamed(
            {"invoked_by": "caller_service", "event_source": "target_service"}
        )
        .groupBy("caller_service", "target_service", "event_name")
        .agg(count_as("interaction_count"))
    )


def human_activity(events: DataFrame) -> DataFrame:
    """What people did through a browser, without sign-ins and without users that are nameless or named as services."""
    return events_enriched(events).filter(
        classifiers.has_identity_type(*HUMAN_IDENTITY_TYPES)
        & classifiers.user_agent_contains(*BROWSERS)
        & ~contains_any("user_name", "service")
        & ~equals_any("event_name", *SIGN_IN_OPERATIONS)
    )


def credential_analysis(events: DataFrame) -> DataFrame:
    """Every event with the kind of credential behind it."""
    return filter_named_events(events).select(
        "event_id",
        "event_time",
        classifiers.credential_source().alias("credential_source"),
        "identity_type",
        "principal_id",
        "identity_arn",
        "invoked_by",
        "event_name",
        "event_source",
        "mfa_authenticated",
        "session_creation_date",
    )


def service_classification(events: DataFrame) -> DataFrame:
    """Each service's calls by verb, with its behaviour pattern and its domain.

    The verbs are matched once per operation, after counting, rather than once per event.
    """
    is_read = starts_with_any("event_name", *classifiers.READ_VERBS)
    pattern = classifiers.service_pattern(
        changes=F.bool_or(starts_with_any("event_name", *classifiers.CHANGE_VERBS)),
        reads=F.bool_or(is_read),
        dispatches=F.bool_or(contains_any("event_name", *classifiers.DISPATCH_VERBS)),
    )
    return (
        filter_named_events(events)
        .groupBy("event_source", "event_name")
        .agg(count_as("calls"))
        .groupBy("event_source")
        .agg(
            F.sum("calls").alias("total_calls"),
            count_as("operations"),
            sum_if(
                starts_with_any("event_name", *classifiers.WRITE_VERBS), "calls"
            ).alias("write_calls"),
            sum_if(is_read, "calls").alias("read_calls"),
            sum_if(
                contains_any("event_name", *classifiers.ACTION_VERBS), "calls"
            ).alias("action_calls"),
            pattern.alias("service_pattern"),
            classifiers.service_domain(
                F.bool_or(contains_any("event_name", "Invoke"))
            ).alias("service_domain"),
        )
    )


VIEWS = (
    events_enriched,
    service_interactions,
    human_activity,
    credential_analysis,
    service_classification,
)


def register_views(events: DataFrame) -> list[str]:
    """Make the views queryable by name in the session's SQL, replacing earlier ones, and return their names."""
    for view in VIEWS:
        view(events).createOrReplaceTempView(view.__name__)
    return [view.__name__ for view in VIEWS]
