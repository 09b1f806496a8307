"""The schema and physical layout of every table. Schemas are never inferred from files."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

DATE_COLUMN = "event_date"
EVENT_KEY = ("event_id", "event_time")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and physical layout.

    Attributes:
        columns: a mapping of column name to Spark SQL type.
        day_of: the timestamp column that files are sorted by. Its UTC date is the partition column, ``event_date``.
        upsert_key: if given, a row replaces the rows of earlier loads that have the same key.
        searched_by: high-cardinality columns that get Parquet Bloom filters because min/max statistics do not help.
        looked_up_by: a composite lookup key, whose hash is stored with a Bloom filter.
    """

    name: str
    columns: Mapping[str, str]
    day_of: str | None = None
    upsert_key: tuple[str, ...] = ()
    searched_by: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return to_ddl_schema(self.columns)


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to ``data_type``."""
    return dict.fromkeys(names, data_type)


_KEY_COLUMNS = {"event_id": "string", "event_time": "timestamp"}
_SEEN_COLUMNS = columns_of_type("timestamp", "first_seen", "last_seen")
_CALL_DETAIL_COLUMNS = {
    **columns_of_type(
        "string",
        "request_id",
        "shared_event_id",
        "recipient_account_id",
        "source_ip",
        "vpc_endpoint_id",
    ),
    "event_version": "string",
    **columns_of_type("boolean", "read_only", "management_event", "mfa_authenticated"),
    "session_creation_date": "timestamp",
}
_PARAMETER_COLUMNS = {
    "include_all_instances": "boolean",
    **columns_of_type(
        "string",
        "request_parameters",
        "response_elements",
        "additional_event_data",
        "service_event_details",
    ),
    "tls_details": "string",
}

# Raw input.

LOOKUP_PAGES = Table(
    "lookup_pages", {"page_id": "bigint", "fetched_at": "timestamp", "body": "string"}
)

ENVELOPES = Table(
    "trail_envelopes",
    {
        "fetch_seq": "bigint",
        "fetched_at": "timestamp",
        **columns_of_type("string", "event_id", "event_name", "event_source"),
        "envelope_time": "timestamp",
        **columns_of_type("string", "user_name", "access_key_id", "read_only"),
        "resources": "array<struct<resource_type: string, resource_name: string>>",
        "payload": "string",
    },
)

# Sequence numbers can collide across exports, so the upsert key of a quarantined record also includes its contents.
QUARANTINE = Table(
    "quarantine",
    {
        **ENVELOPES.columns,
        **columns_of_type("string", "status", "reason"),
        "copies": "bigint",
    },
    upsert_key=tuple(name for name in ENVELOPES.columns if name != "fetched_at"),
)

UNREADABLE_PAGES = Table(
    "unreadable_pages", LOOKUP_PAGES.columns, upsert_key=("page_id", "body")
)

# The flat (denormalised) store: each event row holds all of its attributes, so analyses need no joins.

_EVENT_COLUMNS = {
    **_KEY_COLUMNS,
    "event_time_epoch": "bigint",
    **columns_of_type(
        "string",
        "event_name",
        "event_source",
        "region",
        "user_agent",
        "error_code",
        "error_message",
    ),
    **columns_of_type(
        "string",
        "event_type",
        "event_category",
        "user_name",
        "access_key_id",
        "identity_type",
        "principal_id",
    ),
    **columns_of_type(
        "string",
        "identity_arn",
        "identity_account",
        "invoked_by",
        "issuer_type",
        "issuer_arn",
        "issuer_name",
    ),
    **_CALL_DETAIL_COLUMNS,
    **columns_of_type("string", "issuer_principal_id", "issuer_account"),
    **_PARAMETER_COLUMNS,
}

EVENTS = Table(
    "audit_events",
    {**_EVENT_COLUMNS, "identity_id": "bigint"},
    day_of="event_time",
    searched_by=("request_id",),
)

RESOURCES = Table(
    "event_resources",
    {
        **_KEY_COLUMNS,
        "resource_index": "int",
        **columns_of_type("string", "resource_type", "resource_name", "account_id"),
    },
    day_of="event_time",
    searched_by=("resource_name",),
)

LEDGER = Table(
    "ingestion_log",
    {"ingested_date": "date", "execution_time": "timestamp", "complete": "boolean"},
    upsert_key=("ingested_date",),
)

# The normalised store: facts hold foreign keys to dimension values, caller identities and issuing roles.

FACTS = Table(
    "event_facts",
    {
        **_KEY_COLUMNS,
        **columns_of_type(
            "bigint",
            "event_time_epoch",
            "event_name_id",
            "source_id",
            "region_id",
            "identity_id",
            "issuer_id",
        ),
        **columns_of_type(
            "bigint", "user_agent_id", "error_code_id", "type_id", "category_id"
        ),
        **_CALL_DETAIL_COLUMNS,
        **_PARAMETER_COLUMNS,
        "error_message": "string",
    },
    day_of="event_time",
    searched_by=("request_id",),
)

FACT_RESOURCES = replace(RESOURCES, name="fact_resources")
FACT_LEDGER = replace(LEDGER, name="fact_ingestion_log")
REJECTED_FACTS = Table("rejected_facts", FACTS.columns, upsert_key=EVENT_KEY)

DIMENSION_VALUES = Table(
    "dimension_values",
    {"value_id": "bigint", "dimension": "string", "value_text": "string"},
)

IDENTITIES = Table(
    "identities",
    {
        "identity_id": "bigint",
        **columns_of_type(
            "string",
            "user_name",
            "identity_type",
            "principal_id",
            "identity_arn",
            "identity_account",
        ),
        "access_key_id": "string",
        "invoker_id": "bigint",
    },
    looked_up_by=("principal_id", "identity_arn", "access_key_id"),
)

ISSUERS = Table(
    "issuers",
    {
        "issuer_id": "bigint",
        **columns_of_type(
            "string",
            "issuer_type",
            "issuer_principal_id",
            "issuer_arn",
            "issuer_name",
            "issuer_account",
        ),
    },
)

# Output tables maintained by jobs.

NORMALIZED_EVENTS = replace(EVENTS, name="normalized_events", columns=_EVENT_COLUMNS)
NORMALIZED_RESOURCES = replace(RESOURCES, name="normalized_resources")

FINDINGS = Table(
    "security_findings",
    {
        "finding": "string",
        **_KEY_COLUMNS,
        **columns_of_type(
            "string",
            "recipient_account_id",
            "identity_arn",
            "event_name",
            "event_source",
            "source_ip",
        ),
    },
)

COUNTED_EVENTS = Table(
    "hourly_activity_events",
    {
        **_KEY_COLUMNS,
        "event_source": "string",
        "read_only": "boolean",
        "error_code": "string",
    },
    day_of="event_time",
)

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    {
        "hour_start": "timestamp",
        "event_source": "string",
        **columns_of_type("bigint", "calls", "write_calls", "errors"),
    },
    day_of="hour_start",
    upsert_key=("hour_start", "event_source"),
)

DENIED_BURSTS = Table(
    "denied_bursts",
    {
        "source_ip": "string",
        "window_start": "timestamp",
        **columns_of_type("bigint", "failures", "callers"),
        **_SEEN_COLUMNS,
    },
    upsert_key=("source_ip", "window_start"),
)

REQUEST_STATES = Table(
    "request_states",
    {
        "request_id": "string",
        **columns_of_type("bigint", "calls", "services", "errors"),
        **_SEEN_COLUMNS,
        "last_outcome": "string",
    },
    upsert_key=("request_id",),
)

MISSING_AFTER_CREATE = Table(
    "missing_after_create",
    {
        **columns_of_type("string", "bucket_name", "create_event_id"),
        "created_at": "timestamp",
        "failure_event_id": "string",
        "failed_at": "timestamp",
        "gap_seconds": "bigint",
        "error_code": "string",
    },
    upsert_key=("create_event_id", "created_at", "failure_event_id", "failed_at"),
)

TABLES_BY_NAME = {
    table.name: table
    for table in (
        LOOKUP_PAGES,
        ENVELOPES,
        QUARANTINE,
        UNREADABLE_PAGES,
        EVENTS,
        RESOURCES,
        LEDGER,
        FACTS,
        FACT_RESOURCES,
        FACT_LEDGER,
        REJECTED_FACTS,
        DIMENSION_VALUES,
        IDENTITIES,
        ISSUERS,
        NORMALIZED_EVENTS,
        NORMALIZED_RESOURCES,
        FINDINGS,
        COUNTED_EVENTS,
        HOURLY_ACTIVITY,
        DENIED_BURSTS,
        REQUEST_STATES,
        MISSING_AFTER_CREATE,
    )
}
