"""Validate envelopes and flatten them into events.

An envelope is one delivery of an event: a JSON payload with a few metadata columns. An event can be delivered many
times. Events are keyed by id and timestamp (truncated to seconds), and deduplication keeps the first valid delivery.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import evaluate_once, first_match, is_true
from auditloom.functions.extreme_json import parse_extreme_json
from auditloom.functions.json_fields import with_json_object
from auditloom.functions.measures import count_as
from auditloom.functions.text import null_if_empty
from auditloom.functions.times import parse_iso_timestamp
from auditloom.operators.ranking import first_per_key
from auditloom.operators.skew import repartition_if_small
from auditloom.sources.tables import (
    ENVELOPES,
    EVENT_KEY,
    NORMALIZED_EVENTS,
    to_ddl_schema,
    columns_of_type,
)

PROCESSED = "processed"
SKIPPED = "skipped"
FAILED = "failed"

EVENT_ATTRIBUTES = tuple(
    name for name in NORMALIZED_EVENTS.columns if name not in EVENT_KEY
)

# Values of an envelope's read-only flag that are treated as true.
READ_ONLY_SPELLINGS = ("true", "True", "TRUE")

# Output column to JSON key mappings for the top-level payload, the caller and the session issuer.
PAYLOAD_STRING_FIELDS = {
    "region": "awsRegion",
    "user_agent": "userAgent",
    "error_code": "errorCode",
    "error_message": "errorMessage",
    "event_type": "eventType",
    "event_category": "eventCategory",
    "event_version": "eventVersion",
    "request_id": "requestID",
    "shared_event_id": "sharedEventID",
    "recipient_account_id": "recipientAccountId",
    "source_ip": "sourceIPAddress",
    "vpc_endpoint_id": "vpcEndpointId",
}
PAYLOAD_JSON_FIELDS = {
    "request_parameters": "requestParameters",
    "response_elements": "responseElements",
    "additional_event_data": "additionalEventData",
    "service_event_details": "serviceEventDetails",
    "tls_details": "tlsDetails",
}
CALLER_STRING_FIELDS = {
    "identity_type": "type",
    "principal_id": "principalId",
    "identity_arn": "arn",
    "identity_account": "accountId",
    "invoked_by": "invokedBy",
}
ISSUER_STRING_FIELDS = {
    "issuer_type": "type",
    "issuer_principal_id": "principalId",
    "issuer_arn": "arn",
    "issuer_name": "userName",
    "issuer_account": "accountId",
}

_RESOURCES_TYPE = "array<struct<ResourceType string, ResourceName string, type string, ARN string, accountId string>>"
_SESSION_TYPE = (
    f"struct<sessionIssuer struct<{to_ddl_schema(columns_of_type('string', *ISSUER_STRING_FIELDS.values()))}>, "
    "attributes struct<mfaAuthenticated variant, creationDate string>>"
)

# Explicit payload schema. Variants are used for semi-structured fields and for flags where true and "true" differ.
PAYLOAD_SCHEMA = {
    **columns_of_type("string", "eventTime", *PAYLOAD_STRING_FIELDS.values()),
    **columns_of_type(
        "variant", "managementEvent", "resources", *PAYLOAD_JSON_FIELDS.values()
    ),
    "userIdentity": f"struct<{to_ddl_schema(columns_of_type('string', *CALLER_STRING_FIELDS.values()))}, sessionContext {_SESSION_TYPE}>",
}


class _Attribute(NamedTuple):
    value: Column
    payload_key: str | None = None


def validate_envelopes(
    envelopes: DataFrame, attributes: Iterable[str] = (), require_date: bool = False
) -> DataFrame:
    """Validate and flatten envelopes, flagging invalid ones instead of failing the job.

    Args:
        attributes: which of ``EVENT_ATTRIBUTES`` and ``resources`` to return. The payload schema is pruned to match.
        require_date: whether to reject an otherwise valid envelope that has no ``envelope_time``.

    Returns:
        One row per envelope: ``fetch_seq``, ``envelope_time``, ``event_id``, ``event_time``, the attributes and
        ``status``. The status is ``skipped`` if a required field is missing, ``failed`` on a parse error, otherwise
        ``processed``. Rejected rows also have a ``reason`` and the original envelope in the ``rejected`` column.
    """
    attribute_mapping = _build_attribute_mapping()
    selected = {name: attribute_mapping[name] for name in attributes}
    payload_keys = {
        "eventTime",
        *(attribute.payload_key for attribute in selected.values()),
    }
    schema = to_ddl_schema(
        {
            key: data_type
            for key, data_type in PAYLOAD_SCHEMA.items()
            if key in payload_keys
        }
    )
    extreme_json = parse_extreme_json(
        F.col("payload"), payload_keys & set(PAYLOAD_JSON_FIELDS.values())
    )
    envelopes = repartition_if_small(envelopes, "fetch_seq").withColumn(
        "extreme", extreme_json
    )
    parsed = with_json_object(
        envelopes,
        "body",
        F.coalesce("extreme.tamed", null_if_empty("payload"), F.lit("{}")),
        schema,
    )

    rejection_rules = {
        "malformed_payload": F.isnull("body"),
        "missing_event_id": F.isnull(null_if_empty("event_id")),
        "missing_event_time": F.isnull(null_if_empty("body.eventTime")),
        "missing_event_source": F.isnull(null_if_empty("event_source")),
        "bad_event_time": F.isnull("event_time"),
        "missing_envelope_time": F.isnull("envelope_time") & F.lit(require_date),
    }
    reason = F.col("reason")
    return (
        evaluate_once(
            parsed, "event_time", parse_iso_timestamp(F.col("body.eventTime"))
        )
        .withColumn("reason", first_match(rejection_rules))
        .select(
            "fetch_seq",
            "envelope_time",
            *EVENT_KEY,
            *(attribute.value.alias(name) for name, attribute in selected.items()),
            first_match(
                {PROCESSED: reason.isNull(), SKIPPED: reason.startswith("missing_")},
                FAILED,
            ).alias("status"),
            reason,
            F.when(reason.isNotNull(), F.struct(*ENVELOPES.columns)).alias("rejected"),
        )
    )


def get_valid_deliveries(validated: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation, including duplicates."""
    return validated.filter(F.isnull("reason")).drop("status", "reason", "rejected")


def get_rejected_envelopes(validated: DataFrame) -> DataFrame:
    """Return the distinct invalid envelopes in raw form, with ``status``, ``reason`` and the number of ``copies``."""
    invalid = validated.filter(F.isnotnull("reason")).select(
        "rejected.*", "status", "reason"
    )
    return invalid.groupBy(invalid.columns).agg(count_as("copies"))


def status_counts() -> list[Column]:
    """Return aggregates that count validated envelopes by status."""
    return [
        F.count_if(F.col("status") == status).alias(status)
        for status in (PROCESSED, SKIPPED, FAILED)
    ]


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the delivery with the lowest ``fetch_seq`` for each event."""
    return first_per_key(deliveries, EVENT_KEY, "fetch_seq")


def filter_new_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the events whose key is not in ``stored``.

    The left outer join is intentional. Catalyst would push an anti-join below the upstream deduplication, shuffling
    every copy of a heavily duplicated event to a single task.
    """
    stored_keys = stored.select(*EVENT_KEY, F.lit(True).alias("_stored"))
    return (
        events.join(stored_keys, list(EVENT_KEY), "left")
        .filter(F.isnull("_stored"))
        .drop("_stored")
    )


def normalize(
    envelopes: DataFrame, attributes: Iterable[str] = EVENT_ATTRIBUTES
) -> DataFrame:
    """Return valid, typed and deduplicated events with their key columns and the given attributes."""
    return deduplicate_deliveries(
        get_valid_deliveries(validate_envelopes(envelopes, attributes))
    ).drop("fetch_seq", "envelope_time")


def explode_resources(events: DataFrame) -> DataFrame:
    """Explode ``resources`` into one row per entry, indexed from 0, coalescing the two field naming conventions."""
    return events.select(
        *EVENT_KEY, F.posexplode("resources").alias("resource_index", "entry")
    ).select(
        *EVENT_KEY,
        "resource_index",
        F.coalesce(null_if_empty("entry.ResourceType"), "entry.type").alias(
            "resource_type"
        ),
        F.coalesce(null_if_empty("entry.ResourceName"), "entry.ARN").alias(
            "resource_name"
        ),
        F.col("entry.accountId").alias("account_id"),
    )


def _build_attribute_mapping() -> dict[str, _Attribute]:
    """Map each event attribute to an expression over the envelope columns and the parsed payload, ``body``."""
    body = F.col("body")
    caller = body["userIdentity"]
    issuer = caller["sessionContext"]["sessionIssuer"]
    session = caller["sessionContext"]["attributes"]
    has_issuer = (issuer["arn"] != "") | (issuer["principalId"] != "")
    caller_attributes = {
        **{name: caller[key] for name, key in CALLER_STRING_FIELDS.items()},
        **{
            name: F.when(has_issuer, issuer[key])
            for name, key in ISSUER_STRING_FIELDS.items()
        },
        "mfa_authenticated": _json_equals(session["mfaAuthenticated"], '"true"'),
        "session_creation_date": parse_iso_timestamp(session["creationDate"]),
    }
    raw_json = F.col("extreme.sources")
    json_columns = {
        name: F.coalesce(raw_json[key], _to_json_or_null(body[key]))
        for name, key in PAYLOAD_JSON_FIELDS.items()
    }
    json_columns["request_parameters"] = F.coalesce(
        json_columns["request_parameters"], F.lit("{}")
    )
    all_instances = body["requestParameters"].try_cast(
        "struct<includeAllInstances variant>"
    )["includeAllInstances"]
    return {
        **{
            name: _Attribute(F.col(name))
            for name in ("event_name", "event_source", "user_name", "access_key_id")
        },
        "event_time_epoch": _Attribute(F.unix_seconds("envelope_time")),
        "read_only": _Attribute(is_true(F.col("read_only").isin(*READ_ONLY_SPELLINGS))),
        **{
            name: _Attribute(body[key], key)
            for name, key in PAYLOAD_STRING_FIELDS.items()
        },
        **{
            name: _Attribute(json_columns[name], key)
            for name, key in PAYLOAD_JSON_FIELDS.items()
        },
        **{
            name: _Attribute(value, "userIdentity")
            for name, value in caller_attributes.items()
        },
        "management_event": _Attribute(
            _json_equals(body["managementEvent"], "true"), "managementEvent"
        ),
        "include_all_instances": _Attribute(
            _json_equals(all_instances, "true"), "requestParameters"
        ),
        "resources": _Attribute(
            _concat_resources(F.col("resources"), body["resources"]), "resources"
        ),
    }


def _json_equals(value: Column, literal: str) -> Column:
    return is_true(F.to_json(value) == literal)


def _to_json_or_null(value: Column) -> Column:
    return F.when(~F.is_variant_null(value), F.to_json(value))


def _concat_resources(from_envelope: Column, from_payload: Column) -> Column:
    """Concatenate the envelope and payload resources using the payload's schema. Null arrays are treated as empty."""
    empty = F.array().cast("array<string>")
    padded = F.arrays_zip(
        from_envelope["resource_type"],
        from_envelope["resource_name"],
        empty,
        empty,
        empty,
    )
    arrays = (padded.cast(_RESOURCES_TYPE), from_payload.try_cast(_RESOURCES_TYPE))
    return F.concat(*(F.coalesce(entries, F.array()) for entries in arrays))
