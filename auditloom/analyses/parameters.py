"""Request parameter analyses: common values, tags, pagination tokens, idempotency tokens and messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditloom.analyses.selection import filter_named_events
from auditloom.functions.columns import any_of, all_not_null
from auditloom.functions.json_fields import (
    json_has,
    json_keys,
    may_contain_keys,
    with_json,
)
from auditloom.functions.measures import count_as, percent, first_last_seen
from auditloom.functions.text import contains_any, is_service
from auditloom.operators.ranking import top_n

# Request parameters that can contain tags.
TAG_KEYS = ("tagSpecificationSet", "tags")
FIRST_LAUNCH_TAG = "tagSpecificationSet.items[0].tags[0]"

# Event name substrings that identify list operations.
LISTING_WORDS = ("List", "Describe", "Query", "Scan")


def write_parameter_profile(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most repeated combinations of selected write parameters, ignoring JSON key order and whitespace."""
    json_paths = {
        "instance_type": "instanceType",
        "bucket_name": "bucketName",
        "function_name": "functionName",
        "repository_name": "repositoryName",
        "tag_specification": "tagSpecificationSet",
    }
    writes = events.filter(
        ~F.col("read_only") & all_not_null("event_name", "request_parameters")
    )
    group_cols = ["event_name", "event_source", *json_paths]
    counts = (
        with_json(writes, "request_parameters", **json_paths)
        .groupBy(group_cols)
        .agg(count_as("calls"))
    )
    return top_n(counts.filter(F.col("calls") > 1), limit, "calls", *group_cols)


def tag_usage(events: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most frequent combinations of operation and first tag, covering both tag formats."""
    json_paths = {
        "spec_tag_key": f"{FIRST_LAUNCH_TAG}.key",
        "spec_tag_value": f"{FIRST_LAUNCH_TAG}.value",
        "tag_key": "tags[0].key",
        "tag_value": "tags[0].value",
    }
    candidates = filter_named_events(events).filter(
        may_contain_keys("request_parameters", *TAG_KEYS)
    )
    group_cols = ["event_name", "event_source", *json_paths]
    counts = (
        with_json(
            candidates,
            "request_parameters",
            **{key: json_has(key) for key in TAG_KEYS},
            **json_paths,
        )
        .filter(any_of(F.col(key) for key in TAG_KEYS))
        .groupBy(group_cols)
        .agg(count_as("calls"))
    )
    return top_n(counts, limit, "calls", *group_cols)


def parameter_catalog(events: DataFrame) -> DataFrame:
    """List the parameters observed for each operation and the percentage of its calls that include them."""
    operation_cols = ("event_source", "event_name")
    # Add a null parameter name to every event to compute the operation's total in the same pass.
    parameter_names = F.concat(
        F.array(F.lit(None).cast("string")), F.coalesce("keys", F.array())
    )
    return (
        with_json(filter_named_events(events), "request_parameters", keys=json_keys())
        .select(*operation_cols, F.explode(parameter_names).alias("parameter_name"))
        .groupBy(*operation_cols, "parameter_name")
        .agg(count_as("calls"))
        .withColumn(
            "pct",
            percent("calls", F.max("calls").over(Window.partitionBy(*operation_cols))),
        )
        .filter(all_not_null("parameter_name"))
    )


def pagination_usage(events: DataFrame, threshold: int = 5) -> DataFrame:
    """Summarise pagination for callers with more than ``threshold`` list calls, lowest ``paged_pct`` first.

    ``paged_calls`` counts both ``NextToken`` and ``nextToken``; ``paged_pct`` is based on ``NextToken`` only.
    """
    is_list_call = contains_any("event_name", *LISTING_WORDS) | F.lower(
        "event_name"
    ).like("%get%page%")
    list_calls = with_json(
        events.filter(is_list_call),
        "request_parameters",
        token=json_has("NextToken"),
        camel_token=json_has("nextToken"),
        page_size=json_has("MaxResults"),
        camel_page_size=json_has("maxResults"),
    )
    return (
        list_calls.groupBy("identity_arn")
        .agg(
            count_as("calls"),
            F.count_if(F.col("token") | F.col("camel_token")).alias("paged_calls"),
            F.count_if(F.col("page_size") | F.col("camel_page_size")).alias(
                "limited_calls"
            ),
            percent(F.count_if("token"), F.count(F.lit(1))).alias("paged_pct"),
        )
        .filter(F.col("calls") > threshold)
        .orderBy("paged_pct", "identity_arn")
    )


def idempotency_tokens(events: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most frequently reused idempotency tokens and whether any of their calls failed."""
    candidates = filter_named_events(events).filter(
        may_contain_keys("request_parameters", "clientToken")
    )
    outcome = F.when(F.count("error_code") == 0, "all_ok").otherwise("some_failed")
    reused_tokens = (
        with_json(candidates, "request_parameters", client_token="clientToken")
        .filter(all_not_null("client_token"))
        .groupBy("event_name", "client_token")
        .agg(count_as("calls"), *first_last_seen(), outcome.alias("outcome"))
        .filter(F.col("calls") > 1)
    )
    return top_n(reused_tokens, limit, "calls", "event_name", "client_token")


def messaging_profile(events: DataFrame, limit: int = 20) -> DataFrame:
    """Count SNS and SQS calls by destination and message, ordered by service and then by descending count."""
    json_paths = {
        "queue_url": "QueueUrl",
        "topic_arn": "TopicArn",
        "message_text": "Message",
    }
    group_cols = ["event_source", "event_name", *json_paths, "invoked_by"]
    return (
        with_json(
            filter_named_events(events).filter(
                is_service("event_source", "sns", "sqs")
            ),
            "request_parameters",
            **json_paths,
        )
        .groupBy(group_cols)
        .agg(count_as("calls"))
        .orderBy(F.lower("event_source"), F.desc("calls"), *group_cols)
        .limit(limit)
    )
