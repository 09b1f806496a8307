"""Reconstruct resource lifecycles from create and delete events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import all_not_null
from auditloom.functions.measures import event_order_struct
from auditloom.functions.text import starts_with_any
from auditloom.operators.skew import find_hot_keys, salted_join
from auditloom.operators.timelines import RunningAggregate, with_running_aggregates
from auditloom.sources.tables import EVENT_KEY
from auditloom.sources.workspace import materialize

RESOURCE_KEY = ["resource_type", "resource_name"]


def resource_inventory(events: DataFrame, resources: DataFrame) -> DataFrame:
    """Return one row per resource lifecycle, with its creation and deletion times and callers, and an ``alive`` flag.

    Lifecycles are numbered from 1. A create event starts a lifecycle and a delete event ends it. If a resource's first
    event is a delete, it ends a lifecycle that predates the log. Repeated creates or deletes are ignored.
    """
    changes = _creations_and_deletions(events, resources)
    hot_keys = find_hot_keys(changes, RESOURCE_KEY)
    is_create = F.col("creates")
    changes = with_running_aggregates(
        changes,
        RESOURCE_KEY,
        ties=["event_id"],
        include_current=False,
        hot=hot_keys,
        previous=RunningAggregate(F.max, event_order_struct(is_create)),
    )
    transitions = changes.filter(~is_create.eqNullSafe(F.col("previous.creates")))
    starts_lifecycle = (is_create | F.isnull("previous")).cast("long")
    lifecycle_events = with_running_aggregates(
        transitions,
        RESOURCE_KEY,
        ties=["event_id"],
        hot=hot_keys,
        life=RunningAggregate(F.sum, starts_lifecycle),
    )
    agg_exprs = [
        F.max(F.when(condition, F.col(column))).alias(f"{action}_{suffix}")
        for action, condition in (("created", is_create), ("deleted", ~is_create))
        for suffix, column in (("at", "event_time"), ("by", "identity_arn"))
    ]
    return lifecycle_events.groupBy(*RESOURCE_KEY, "life").agg(
        *agg_exprs, F.bool_and(is_create).alias("alive")
    )


def _creations_and_deletions(events: DataFrame, resources: DataFrame) -> DataFrame:
    """Return successful ``Create<Type>`` and ``Delete<Type>`` calls joined to their referenced resources of that type.

    A call often references a resource by both short name and ARN, so if it has any ARN for a resource type, only the
    ARNs of that type are kept.
    """
    calls = events.filter(
        F.isnull("error_code") & starts_with_any("event_name", "Create", "Delete")
    )
    calls = materialize(
        calls.select(
            *EVENT_KEY, F.lower("event_name").alias("operation"), "identity_arn"
        ),
        "changes",
    )
    resource_refs = resources.filter(all_not_null(*RESOURCE_KEY)).select(
        *EVENT_KEY, *RESOURCE_KEY
    )
    type_name = F.lower(F.split_part("resource_type", F.lit("::"), F.lit(-1)))
    is_create, is_delete = (
        F.col("operation") == F.concat(F.lit(action), type_name)
        for action in ("create", "delete")
    )
    changes = salted_join(resource_refs, calls, EVENT_KEY, salt_by=RESOURCE_KEY).filter(
        is_create | is_delete
    )
    changes = materialize(
        changes.withColumn("creates", is_create).drop("operation").distinct(), "changes"
    )

    join_keys = [*EVENT_KEY, "resource_type"]
    is_arn = F.col("resource_name").startswith("arn:")
    arn_flags = changes.groupBy(join_keys).agg(F.bool_or(is_arn).alias("has_arn"))
    return salted_join(changes, arn_flags, join_keys, salt_by=["resource_name"]).filter(
        is_arn | ~F.col("has_arn")
    )
