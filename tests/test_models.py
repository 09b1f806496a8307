"""Test sampling, approximate aggregations and ML models against their accuracy guarantees."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditloom.analyses import behavior, estimates
from auditloom.analyses.error_templates import MASK, error_message_templates
from auditloom.analyses.usage import sample_service_calls
from auditloom.plans import activity, models
from auditloom.plans.catalog import read_sql
from auditloom.plans.inputs import read_events
from tests.support import (
    timestamp_at,
    make_event,
    events,
    collect_in_order,
    run_sql,
    values,
)


def fetch_sql_rows(input_dir: str, name: str) -> list[tuple]:
    return list(
        zip(
            *(
                column.to_pylist()
                for column in run_sql(input_dir, read_sql(name)).columns
            )
        )
    )


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with high enough cardinality that the sketches are no longer exact."""
    output_dir = tmp_path_factory.mktemp("large")
    row_id = F.col("id")
    spark.range(600_000).select(
        F.timestamp_seconds(row_id * 2).alias("event_time"),
        F.timestamp_seconds(row_id * 2 - F.hash(row_id) % 100_000).alias(
            "session_creation_date"
        ),
        (row_id * 7 % 200_003).alias("identity_id"),
        row_id.cast("string").alias("request_id"),
        F.when(row_id < 100_000, "").alias("source_ip"),
        (row_id % 3).cast("string").alias("issuer_name"),
    ).write.parquet(str(output_dir / "audit_events.parquet"))
    return str(output_dir)


@pytest.mark.parametrize("data", ["data_dir", "messy_dir", "large_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, data):
    input_dir = request.getfixturevalue(data)
    estimated = values(models.approx_daily_cardinalities(spark, input_dir))
    exact = fetch_sql_rows(input_dir, "shared/exact_daily_cardinalities")
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


@pytest.mark.parametrize("data", ["data_dir", "messy_dir", "large_dir"])
def test_quantile_rank_error_is_within_one_percent(spark, request, data):
    input_dir = request.getfixturevalue(data)
    ages_by_role = dict(fetch_sql_rows(input_dir, "shared/session_ages_by_role"))
    result = values(models.approx_session_age_quantiles(spark, input_dir))
    assert [row[0] for row in result] == sorted(ages_by_role)
    for role, calls, max_age, *quantiles in result:
        ages = np.array(ages_by_role[role])
        assert (calls, max_age) == (len(ages), ages.max())
        assert quantiles == sorted(quantiles)
        for probability, age in zip(estimates.QUANTILES.values(), quantiles):
            assert age in ages
            assert (ages <= age).mean() >= probability - 0.01 and (
                ages < age
            ).mean() <= probability + 0.01


def test_heavy_hitter_threshold_is_inclusive(spark):
    events_df = events(
        spark,
        make_event(identity_id=0),
        *(make_event(identity_id=i) for i in range(399)),
    )
    assert values(estimates.approx_heavy_callers(events_df)) == [(0, "GetThing", 2)]


def test_sampling_is_deterministic_and_uniform_over_eligible_events(spark):
    service_identity = {"identity_type": "AWSService", "invoked_by": "x"}
    eligible = [make_event(0, **service_identity)] * 9 + [
        make_event(0, identity_type="AssumedRole", issuer_name="myservice")
    ]
    ineligible = [
        make_event(-3_600, **service_identity),
        make_event(name=None, **service_identity),
        make_event(invoked_by="x"),
    ]
    events_df = events(
        spark,
        *eligible,
        *ineligible,
        make_event(identity_type="iamuser", invoked_by="x"),
    )

    def sample_event_ids(df, seed):
        return values(
            sample_service_calls(df, timestamp_at(0), hours=1, seed=seed), "event_id"
        )

    assert sample_event_ids(events_df, 7) == sample_event_ids(
        events_df.repartition(5), 7
    )
    sample_counts = Counter(
        event_id
        for seed in range(30)
        for event_id in set(sample_event_ids(events_df, seed))
    )
    assert sorted(sample_counts) == [f"e{i:03d}" for i in range(10)]
    assert sample_counts.total() == 150 and all(
        6 <= count <= 24 for count in sample_counts.values()
    )


def test_sample_job_returns_five_distinct_events(spark, data_dir):
    assert (
        len(
            set(
                values(
                    activity.sample_service_calls(spark, data_dir),
                    "event_id",
                    "event_time",
                )
            )
        )
        == 5
    )


def test_surprise_score_increases_from_frequent_to_unseen_operations(spark):
    training_events = [make_event(-1, "A", identity_arn="ana")] * 3 + [
        make_event(-1, "B", identity_arn="bo")
    ]
    scoring_events = [make_event(0, name, identity_arn="ana") for name in "ABC"] + [
        make_event(0, "A")
    ]
    result = behavior.unusual_call_scores(
        events(spark, *training_events, *scoring_events), timestamp_at(0)
    ).orderBy("event_id")
    probabilities = [(3 + 4 / 7) / 4, (2 / 7) / 4, (1 / 7) / 4, 4 / 7]
    assert collect_in_order(result, "surprise") == pytest.approx(
        [-math.log2(p) for p in probabilities]
    )
    assert collect_in_order(result, "actor", "first_use") == [
        ("ana", False),
        ("ana", True),
        ("ana", True),
        ("unknown", True),
    ]


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def get_features_and_labels(clusters_df) -> tuple[np.ndarray, np.ndarray]:
    rows = np.array(values(clusters_df.drop("identity_arn", "calls")))
    return rows[:, :4], rows[:, 4]


def test_clustering_cost_is_near_brute_force_optimum(spark):
    rng = random.Random(4)
    calls = [
        make_event(
            rng.choice([0, 30_000]),
            identity_arn=str(caller),
            read_only=rng.random() < caller / 7,
        )
        for caller in range(7)
        for _ in range(9)
    ]
    points, labels = get_features_and_labels(
        behavior.caller_behavior_clusters(events(spark, *calls))
    )
    assignments = itertools.product(*(range(min(i + 1, 5)) for i in range(len(points))))
    assert (
        within_cluster_sum_of_squares(points, labels)
        <= 2
        * min(
            within_cluster_sum_of_squares(points, np.array(assignment))
            for assignment in assignments
        )
        + 1e-12
    )


def test_clustering_cost_on_sample_data_is_near_best_kmeans_restart(spark, data_dir):
    points, labels = get_features_and_labels(
        models.caller_behavior_clusters(spark, data_dir)
    )
    assert set(labels) == set(range(5))
    assert len({(*point, label) for point, label in zip(points, labels)}) == len(
        {tuple(point) for point in points}
    )

    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(100):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(20):
            assignment = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[assignment == label].mean(axis=0) for label in set(assignment)]
            )
        best_cost = min(best_cost, within_cluster_sum_of_squares(points, assignment))
    assert within_cluster_sum_of_squares(points, labels) <= 1.25 * best_cost


def test_k_distinct_profiles_get_separate_clusters_even_when_similar(spark):
    def make_caller_events(arn, read_count):
        return [
            make_event(identity_arn=arn, read_only=i < read_count) for i in range(100)
        ]

    same_profile_events = [
        make_event(30_000, identity_arn=f"crowd-{i}") for i in range(200)
    ]
    events_df = events(
        spark,
        *make_caller_events("a", 0),
        *make_caller_events("b", 1),
        *make_caller_events("c", 2),
        *make_caller_events("d", 100),
        *same_profile_events,
    )
    assert (
        within_cluster_sum_of_squares(
            *get_features_and_labels(behavior.caller_behavior_clusters(events_df))
        )
        == 0
    )


def test_templates_are_recovered_from_synthetic_messages(spark):
    # The messages are synthetic. Their variables are IDs, which are masked by pattern, and plain words, which are not.
    rng = random.Random(5)
    words = ["amber", "birch", "cedar", "dune", "elm"]
    ids = [
        "arn:aws:iam::001:role/App",
        "i-0abc",
        "10.0.0.7",
        "s3:GetObject",
        "CreateBucket",
        "zoë@example.org",
    ]
    template_variables = {
        "<*> has no grant for <*>.": (ids, ids),
        "Queue <*> in zone <*> is full": (words, words),
        "The target of <*> was not found": (ids + ["Query"],),
        "Zugriff für '<*>' gesperrt": (ids,),
        "The bucket is empty": (),
        "The bucket is locked": (),
    }
    source_templates = [rng.choice(list(template_variables)) for _ in range(900)]
    messages = [
        template.replace("<*>", "{}").format(
            *map(rng.choice, template_variables[template])
        )
        for template in source_templates
    ]
    events_df = events(
        spark,
        *(
            make_event(error_code="Failed", error_message=message)
            for message in messages
        ),
    )
    assert dict(
        values(error_message_templates(events_df), "template", "occurrences")
    ) == Counter(source_templates)


def test_every_failure_is_counted_under_one_template(spark):
    trace = "Worker stopped" + "".join(
        f"\n  at job.step:{line}" for line in range(3_000)
    )
    failures = [
        ("Crash", trace),
        ("crash", trace[:49]),
        ("Crash", None),
        ("Other", ""),
        ("Other", "x" * 50_000),
    ]
    events_df = events(
        spark,
        make_event(),
        *(
            make_event(error_code=code, error_message=message)
            for code, message in failures
        ),
    )
    assert values(
        error_message_templates(events_df),
        "error_code",
        "template",
        "occurrences",
        "example",
    ) == [
        ("Crash", None, 1, None),
        ("Crash", "Worker stopped at <*>", 2, trace[:49]),
        ("Other", "", 1, ""),
        ("Other", "x" * 50_000, 1, "x" * 50_000),
    ]


def test_templates_generalize_to_held_out_messages(spark, data_dir):
    events_df = read_events(spark, data_dir).filter("error_message is not null")
    is_held_out = F.hash("event_id") < 0
    templates = values(
        error_message_templates(events_df.filter(~is_held_out)), "template"
    )
    patterns = [
        re.compile(re.escape(template).replace(re.escape(MASK), r"\S+"))
        for template in templates
    ]
    held_out = [
        " ".join(message.split())
        for message in values(events_df.filter(is_held_out), "error_message")
    ]
    matched = [
        message
        for message in held_out
        if any(pattern.fullmatch(message) for pattern in patterns)
    ]
    assert len(matched) >= 0.95 * len(held_out)
    assert len(templates) < len(set(held_out)) / 3


def test_template_job_counts_every_failure(spark, data_dir):
    failures_df = read_events(spark, data_dir).filter(
        "error_code is not null or error_message is not null"
    )
    assert (
        sum(values(models.error_message_templates(spark, data_dir), "occurrences"))
        == failures_df.count()
    )
