"""Baseline models of caller behavior, trained on the audit log."""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.analyses.selection import filter_named_events
from auditloom.functions.columns import all_not_null
from auditloom.functions.measures import count_as
from auditloom.functions.times import in_business_hours, timestamp_literal
from auditloom.operators.skew import find_hot_keys, salted_join
from auditloom.session import run_in_parallel
from auditloom.sources.tables import EVENT_KEY
from auditloom.sources.workspace import materialize


def unusual_call_scores(events: DataFrame, trained_before: datetime) -> DataFrame:
    """Score each call at or after ``trained_before`` by its surprisal for the actor, in bits.

    The model is each actor's historical operation distribution, smoothed with the global distribution as a prior with
    a total pseudocount of 1, so unseen actors and operations get a finite score. The actor is the role, falling back to
    the user and then the service, because these are stable across sessions.
    """
    operation_keys = ["event_source", "event_name"]
    actor = F.coalesce("issuer_arn", "identity_arn", "invoked_by", F.lit("unknown"))
    calls = filter_named_events(events).select(
        "event_id", "event_time", actor.alias("actor"), *operation_keys
    )
    is_training = F.col("event_time") < timestamp_literal(trained_before)

    pair_keys = ["actor", *operation_keys]
    agg_exprs = (
        F.count_if(is_training).alias("together"),
        F.bool_or(~is_training).alias("is_scored"),
    )
    pair_counts = materialize(calls.groupBy(pair_keys).agg(*agg_exprs), "habits")
    actor_counts = pair_counts.groupBy("actor").agg(F.sum("together").alias("by_actor"))
    operation_counts = pair_counts.groupBy(operation_keys).agg(
        F.sum("together").alias("by_anyone")
    )
    training_operations = operation_counts.filter(F.col("by_anyone") > 0)
    smoothed_total = (
        F.coalesce(
            training_operations.agg(F.sum(F.col("by_anyone") + 1)).scalar(), F.lit(0)
        )
        + 1
    )

    # Compute scores per (actor, operation) pair so the individual calls are joined only once.
    counts = salted_join(
        pair_counts.filter("is_scored"), actor_counts, ["actor"], salt_by=operation_keys
    )
    counts = salted_join(
        counts,
        operation_counts,
        operation_keys,
        salt_by=["actor"],
        hot=find_hot_keys(pair_counts, operation_keys),
    )
    prior = (F.col("by_anyone") + 1) / smoothed_total
    scores = counts.select(
        *pair_keys,
        F.log2((F.col("by_actor") + 1) / (F.col("together") + prior)).alias("surprise"),
        (F.col("together") == 0).alias("first_use"),
    )
    return salted_join(calls.filter(~is_training), scores, pair_keys, salt_by=EVENT_KEY)


def caller_profiles(events: DataFrame) -> DataFrame:
    """Compute each caller's share of read-only, failed, service-invoked and business-hours calls."""
    feature_conditions = {
        "read_share": F.col("read_only"),
        "error_share": all_not_null("error_code"),
        "invoked_share": all_not_null("invoked_by"),
        "office_share": in_business_hours("event_time"),
    }
    shares = [
        (F.count_if(condition) / F.count(F.lit(1))).alias(name)
        for name, condition in feature_conditions.items()
    ]
    return (
        events.filter(all_not_null("identity_arn"))
        .groupBy("identity_arn")
        .agg(count_as("calls"), *shares)
    )


def caller_behavior_clusters(
    events: DataFrame, clusters: int = 5, restarts: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster callers by profile to distinguish humans, applications and service loops.

    Fits k-means ``restarts`` times and keeps the model with the lowest training cost. Cluster IDs follow the sorted
    centroid order, so the numbering does not depend on which run is selected.
    """
    profiles = materialize(caller_profiles(events), "caller-profiles")
    feature_columns = [name for name in profiles.columns if name.endswith("_share")]
    features = profiles.select(
        array_to_vector(F.array(*feature_columns)).alias("features")
    )
    if features.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    # Use one initialization step per cluster so that even nearby clusters get their own initial centroid.
    estimators = [
        KMeans(k=clusters, initSteps=clusters, seed=seed + attempt)
        for attempt in range(restarts)
    ]
    models = run_in_parallel(
        events.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    return profiles.withColumn(
        "cluster_id", _nearest_centroid_index(feature_columns, centroids)
    )


def _nearest_centroid_index(columns: list[str], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((F.col(name) - coord) ** 2 for name, coord in zip(columns, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
