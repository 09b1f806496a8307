"""Test the generic operators against brute-force reference implementations."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditloom.operators.graphs import (
    connected_components,
    find_roots,
    find_nearest_goals,
    shortest_paths,
)
from auditloom.operators.intervals import join_band, join_intervals
from auditloom.operators.pruning import (
    coalesce_ranges,
    find_covering_ranges,
    filter_time_ranges,
)
from auditloom.operators.skew import find_hot_keys, null_safe_join, salted_join
from auditloom.operators.timelines import (
    RunningAggregate,
    with_running_aggregates,
    running_row_number,
)
from auditloom.session import using_settings
from tests.support import (
    timestamp_at,
    make_df,
    collect_in_order,
    get_physical_plan,
    values,
)

POINTS_SCHEMA = "key string, event_id int, event_time timestamp, amount int"


def random_points(count: int, seconds: int) -> list[dict]:
    rng = random.Random(count)
    return [
        {
            "key": rng.choice(["hot"] * 6 + [None] * 3 + list("abcdefghi")),
            "event_id": i,
            "event_time": timestamp_at(rng.randint(-seconds, seconds)),
            "amount": rng.choice([None, rng.randint(-50, 50)]),
        }
        for i in range(count)
    ]


def make_skewed_df(spark, count: int = 90_000):
    """Build a DataFrame with one row per second, where a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(count).select(
        "id", key.alias("key"), F.timestamp_seconds("id").alias("event_time")
    )


def largest_partition_fraction(df) -> float:
    sizes = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("include_current", [False, True])
@pytest.mark.parametrize(
    ("sliced", "seconds"),
    [(False, 200), (True, 400), (True, 2)],
    ids=["cold", "hot", "burst"],
)
def test_running_aggregates(
    spark, request, backwards, include_current, sliced, seconds
):
    if sliced:
        request.getfixturevalue("small_keys_are_hot")
    points = random_points(400, seconds)
    amount = F.col("amount")
    result = with_running_aggregates(
        make_df(spark, POINTS_SCHEMA, points),
        ["key"],
        ties=["event_id"],
        backwards=backwards,
        include_current=include_current,
        total=RunningAggregate(F.sum, amount),
        least=RunningAggregate(F.min, amount),
        greatest=RunningAggregate(F.max, amount),
    )

    expected, preceding_by_key = [], defaultdict(list)
    for point in sorted(
        points,
        key=lambda p: (
            p["event_time"].timestamp() * (-1 if backwards else 1),
            p["event_id"],
        ),
    ):
        frame = [
            a
            for a in preceding_by_key[point["key"]]
            + [point["amount"]] * include_current
            if a is not None
        ]
        expected.append(
            (
                point["event_id"],
                *((sum(frame), min(frame), max(frame)) if frame else [None] * 3),
            )
        )
        preceding_by_key[point["key"]].append(point["amount"])
    assert values(result, "event_id", "total", "least", "greatest") == sorted(expected)
    assert ("_slice" in get_physical_plan(result)) == sliced
    assert any("-runs-" in path for path in result.inputFiles()) == (seconds == 2)


def test_running_aggregates_spread_hot_key_across_partitions(spark):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_running_aggregates(
            make_skewed_df(spark), ["key"], step=running_row_number()
        )
        assert largest_partition_fraction(numbered_df) < 0.16
        assert numbered_df.filter("key = 0 and step != id / 3 + 1").isEmpty()


def test_running_aggregates_spread_identical_rows_across_partitions(spark):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_running_aggregates(
            make_skewed_df(spark).select(
                "key", F.lit(timestamp_at(0)).alias("event_time")
            ),
            ["key"],
            n=running_row_number(),
        )
        assert largest_partition_fraction(numbered_df) < 0.2
        assert values(numbered_df.filter("key = 0"), "n") == list(range(1, 30_001))


def test_hot_keys_are_detected_only_in_skewed_columns(spark):
    skewed_df = make_skewed_df(spark)
    flagged_df = skewed_df.filter(find_hot_keys(skewed_df, ["key"]).includes(["key"]))
    assert flagged_df.filter("key = 0").count() == 30_000
    assert flagged_df.count() < 31_000
    assert not find_hot_keys(skewed_df, ["id"])


def test_salted_join_spreads_hot_key_across_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(spark, settings):
        skewed_df = make_skewed_df(spark)
        key_counts_df = skewed_df.groupBy("key").count()
        assert (
            largest_partition_fraction(
                null_safe_join(skewed_df, key_counts_df, ["key"])
            )
            > 1 / 3
        )
        assert (
            largest_partition_fraction(
                salted_join(skewed_df, key_counts_df, ["key"], salt_by=["id"])
            )
            < 0.2
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("small_keys_are_hot")
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = make_df(spark, POINTS_SCHEMA, random_points(200, seconds=10))
    right_df = make_df(
        spark,
        "key string, n int",
        [{"key": key, "n": n} for n, key in enumerate(["hot", "hot", None, "a"])],
    )
    salted_df = salted_join(left_df, right_df, ["key"], how, salt_by=["event_id"])
    assert "_salt" in get_physical_plan(salted_df)
    assert values(salted_df) == values(null_safe_join(left_df, right_df, ["key"], how))


def test_null_safe_join_matches_null_to_null_but_not_empty_string(spark):
    left_df = make_df(spark, "key string", [{"key": None}, {"key": ""}])
    right_df = make_df(spark, "key string, found int", [{"key": None, "found": 1}])
    assert values(null_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, 1),
        ("", None),
    ]


@pytest.mark.parametrize(("earliest", "latest"), [(-5, 5), (1, 59), (0, 0), (1, 0)])
def test_band_join(spark, earliest, latest):
    points = random_points(300, seconds=100)
    anchors_df = make_df(spark, POINTS_SCHEMA, points[:60]).toDF(
        "key", "anchor_id", "anchor_time", "other"
    )
    result = join_band(
        anchors_df,
        make_df(spark, POINTS_SCHEMA, points),
        ["key"],
        "anchor_time",
        earliest,
        latest,
    )
    assert values(result, "anchor_id", "event_id") == [
        (anchor["event_id"], point["event_id"])
        for anchor in points[:60]
        for point in points
        if anchor["key"] is not None
        and anchor["key"] == point["key"]
        and earliest
        <= (point["event_time"] - anchor["event_time"]).total_seconds()
        <= latest
    ]


def test_interval_join_handles_empty_to_multi_year_intervals(spark):
    points = random_points(300, seconds=100) + random_points(600, seconds=40_000)[300:]
    rng = random.Random(1)
    intervals = [
        {
            "number": i,
            "key": point["key"],
            "start": timestamp_at(offset),
            "end": timestamp_at(offset + length),
        }
        for i, point in enumerate(points[::5])
        for length in [rng.choice([-1, 0, 1, 15, 16, 127, 128, 129, 20_000, 10**8])]
        for offset in [
            (point["event_time"] - timestamp_at(0)).total_seconds()
            - rng.choice([0, length])
        ]
    ]
    intervals_df = make_df(
        spark, "number int, key string, start timestamp, end timestamp", intervals
    )
    result = join_intervals(
        intervals_df, make_df(spark, POINTS_SCHEMA, points), ["key"], "start", "end"
    )
    assert values(result, "number", "event_id") == [
        (interval["number"], point["event_id"])
        for interval in intervals
        for point in points
        if interval["key"] is not None
        and interval["key"] == point["key"]
        and interval["start"] <= point["event_time"] <= interval["end"]
    ]


@given(st.lists(st.integers(0, 1_000), unique=True), st.integers(1, 5))
def test_coalesced_ranges_respect_limit_and_cover_input(bounds, limit):
    ranges = list(zip(sorted(bounds)[::2], sorted(bounds)[1::2]))
    merged = coalesce_ranges(ranges, limit)
    assert len(merged) == min(limit, len(ranges))
    assert all(
        any(low <= start and end <= high for low, high in merged)
        for start, end in ranges
    )


def test_covering_ranges_exclude_gap_between_late_and_recent_rows(spark):
    def make_times_df(*seconds):
        return make_df(
            spark,
            "event_time timestamp",
            [{"event_time": timestamp_at(second)} for second in seconds],
        )

    filtered_df = filter_time_ranges(
        make_times_df(-900_000, -400_000, -1, 0, 5, 10, 11),
        find_covering_ranges(make_times_df(-900_000, 0, 10)),
    )
    assert values(filtered_df) == [
        timestamp_at(-900_000),
        timestamp_at(0),
        timestamp_at(5),
        timestamp_at(10),
    ]


def test_timestamps_scattered_over_years_are_covered_by_single_range(spark):
    scattered_df = spark.range(20_001).select(
        F.timestamp_seconds(F.col("id") * 3_600).alias("event_time")
    )
    assert find_covering_ranges(scattered_df) == [(0, 20_000 * 3_600 * 10**6)]


def test_find_roots_handles_long_chains_trees_and_cycles(spark):
    parents = {node: node - 1 for node in range(70)}
    parents |= {100: None, **dict.fromkeys(range(101, 120), 100)}
    parents |= {200: 200, 201: 202, 202: 203, 203: 201, 204: 203}
    edges_df = make_df(
        spark,
        "node int, parent int",
        [{"node": node, "parent": parent} for node, parent in parents.items()],
    )
    expected = (
        [(n, 0, n + 1) for n in range(70)]
        + [(100, 100, 1)]
        + [(n, 100, 2) for n in range(101, 120)]
    )
    assert values(find_roots(edges_df)) == expected


def test_shortest_paths(spark):
    rng = random.Random(2)
    edges = [("ring", n, (n + 1) % 21) for n in range(21)]
    edges += [("random", rng.randrange(30), rng.randrange(30)) for _ in range(50)]
    rows = [dict(zip(("graph", "source", "target"), edge)) for edge in edges]

    expected = []
    for graph, start in {edge[:2] for edge in edges}:
        visited, frontier, hops = {start}, {start}, 0
        while frontier:
            frontier, hops = {
                t for g, s, t in edges if g == graph and s in frontier
            } - visited, hops + 1
            visited |= frontier
            expected += [(graph, start, node, hops) for node in frontier]
    paths_df = shortest_paths(
        make_df(spark, "graph string, source int, target int", rows), ["graph"]
    )
    assert values(paths_df) == sorted(expected)


def test_nearest_goals_minimize_hops_and_break_ties_by_smallest_goal(spark):
    edges = ["aY", "bX", "ca", "cb", "dc", "dY", "ed", "de", "XY", "Xz", "ff"]
    edges_df = make_df(
        spark,
        "source string, target string",
        [dict(zip(("source", "target"), edge)) for edge in edges],
    )
    result = find_nearest_goals(
        edges_df, make_df(spark, "node string", [{"node": goal} for goal in "XYX"])
    )
    assert values(result) == [
        ("X", 0, "X", "X"),
        ("Y", 0, "Y", "Y"),
        ("a", 1, "Y", "Y"),
        ("b", 1, "X", "X"),
        ("c", 2, "X", "b"),
        ("d", 1, "Y", "Y"),
        ("e", 2, "Y", "d"),
    ]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1_000, n) for n in range(1_001, 1_300)]
        + [(5_000, 5_000)]
    )
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(160)
    ]
    expected: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    nodes_by_label = defaultdict(list)
    edges_df = make_df(
        spark,
        "source int, target int",
        [{"source": source, "target": target} for source, target in edges],
    )
    for node, label in collect_in_order(connected_components(edges_df)):
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(map(sorted, expected))
