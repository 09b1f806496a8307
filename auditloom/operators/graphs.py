"""Graph algorithms implemented with iterative joins.

Each algorithm runs to convergence, with no depth limit. Every iteration is materialized to shared storage to truncate
lineage, so losing an executor costs at most one iteration. A node's neighbours are never collected in one place.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.operators.skew import HotKeys, find_hot_keys, salted_join
from auditloom.sources.workspace import Scratch, materialize

EDGE_COLUMNS = ("source", "target")


def find_roots(links: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping, which doubles the distance covered in each iteration.

    Args:
        links: one row per non-null ``node`` with its ``parent``. A node whose parent is null or unknown is a root.

    Returns:
        ``node``, its ``root`` and its ``depth``, which is 1 for a root. Nodes that lead into a cycle are excluded.
    """
    is_root = F.isnull("_known")
    known_nodes = links.select(
        F.col("node").alias("parent"), F.lit(True).alias("_known")
    )
    pointers = salted_join(
        links, known_nodes, ["parent"], "left", salt_by=["node"]
    ).select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
        F.when(is_root, 0).otherwise(1).cast("long").alias("distance"),
        is_root.alias("settled"),
    )
    with Scratch(links.sparkSession, "ancestors") as scratch:
        resolved_batches: list[DataFrame] = []
        while True:
            pointers = scratch.materialize(pointers)
            all_pointers = reduce(DataFrame.unionByName, resolved_batches, pointers)
            # Each iteration resolves the shallowest pending node that has a root; if none resolved, only cycles remain.
            converged = len(pointers.select("settled").distinct().collect()) < 2
            if converged:
                break
            resolved_batches.append(pointers.filter("settled"))
            pointers = _jump_pointers(pointers.filter("not settled"), all_pointers)
        node_roots = all_pointers.filter("settled").select(
            "node", "ancestor", (F.col("distance") + 1).cast("int")
        )
        return materialize(node_roots.toDF("node", "root", "depth"), "roots")


def shortest_paths(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Compute the minimum ``hops`` from each ``source`` to every other reachable ``target`` in a directed graph.

    Edges with different ``graph_keys`` belong to different graphs. Once all distances up to ``n`` are known, each new
    shortest path of up to ``2n`` hops is an ``n``-hop path followed by a known one, so each iteration doubles ``n``.
    """
    pair_keys = [*graph_keys, *EDGE_COLUMNS]
    join_keys = [*graph_keys, "via"]
    is_self_loop = F.col("source") == F.col("target")
    with Scratch(edges.sparkSession, "paths") as scratch:
        paths = scratch.materialize(
            edges.filter(~is_self_loop)
            .select(pair_keys)
            .distinct()
            .withColumn("hops", F.lit(1))
        )
        frontier, max_hops = paths, 1
        while not frontier.isEmpty():
            prefixes = frontier.drop("hops").withColumnRenamed("target", "via")
            candidates = (
                salted_join(
                    prefixes,
                    paths.withColumnRenamed("source", "via"),
                    join_keys,
                    salt_by=["source"],
                )
                .filter(~is_self_loop)
                .groupBy(pair_keys)
                .agg((F.min("hops") + max_hops).alias("hops"))
            )
            new_paths = scratch.materialize(
                candidates.join(paths, pair_keys, "left_anti")
            )
            max_hops *= 2
            paths, frontier = paths.unionByName(new_paths), new_paths.filter(
                F.col("hops") == max_hops
            )
        return materialize(paths, "paths")


def find_nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Run a breadth-first search from every ``node`` in ``goals``, following ``source`` to ``target`` edges in reverse.

    Returns:
        One row per ``node`` that is or can reach a goal, with the nearest ``goal``, the ``hops`` to it and the
        ``next`` node on the path. Ties are broken by the smallest goal, then the smallest next node.
    """
    initial_frontier = goals.select(
        "node",
        F.lit(0).alias("hops"),
        F.col("node").alias("goal"),
        F.col("node").alias("next"),
    )
    with Scratch(edges.sparkSession, "frontiers") as scratch:
        edges = scratch.materialize(edges.select(*EDGE_COLUMNS).dropna().distinct())
        hot_keys = find_hot_keys(edges, ["target"])
        visited = frontier = scratch.materialize(initial_frontier.distinct())
        while not frontier.isEmpty():
            neighbours = (
                salted_join(
                    edges,
                    frontier.withColumnRenamed("node", "target"),
                    ["target"],
                    salt_by=EDGE_COLUMNS,
                    hot=hot_keys,
                )
                .groupBy(F.col("source").alias("node"))
                .agg(F.min(F.struct("hops", "goal", "target")).alias("way"))
                .join(visited.select("node", "hops"), "node", "left")
            )
            unvisited = neighbours.filter(F.isnull("hops")).select(
                "node", F.col("way.hops") + 1, "way.goal", "way.target"
            )
            frontier = scratch.materialize(unvisited.toDF(*initial_frontier.columns))
            visited = visited.unionByName(frontier)
        return materialize(visited, "nearest-goals")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of an undirected graph with edges between ``source`` and ``target``.

    Each iteration contracts every node into the lowest-hash node within two hops. A star collapses in one iteration,
    and any other graph shrinks by a constant factor (Łącki, Mirrokni and Włodarczyk, 2018).

    Returns:
        One row per ``node`` that is connected to another, with a ``label`` unique to its component.
    """
    with Scratch(edges.sparkSession, "merges") as scratch:
        contractions: list[DataFrame] = []
        edges = scratch.materialize(_canonicalize_edges(edges))
        while not edges.isEmpty():
            symmetric_edges = _symmetrize_edges(edges)
            hot_keys = find_hot_keys(symmetric_edges, ["target"])
            contractions.append(
                scratch.materialize(
                    _min_label_within_two_hops(
                        symmetric_edges, hot_keys, seed=len(contractions)
                    )
                )
            )
            for endpoint in EDGE_COLUMNS:
                edges = salted_join(
                    edges,
                    contractions[-1].toDF(endpoint, f"new_{endpoint}"),
                    [endpoint],
                    salt_by=EDGE_COLUMNS,
                    hot=hot_keys,
                )
            edges = scratch.materialize(
                _canonicalize_edges(
                    edges.drop(*EDGE_COLUMNS).toDF(*EDGE_COLUMNS)
                ).distinct()
            )
        labels = (
            reduce(_propagate_labels, reversed(contractions))
            if contractions
            else edges.toDF("node", "label")
        )
        return materialize(labels, "labels")


def _jump_pointers(pointers: DataFrame, all_pointers: DataFrame) -> DataFrame:
    """Advance each pointer to its ancestor's ancestor, accumulating the distance."""
    ancestor_pointers = all_pointers.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "distance", "settled").alias("next"),
    )
    return salted_join(
        pointers, ancestor_pointers, ["ancestor"], salt_by=["node"]
    ).select(
        "node",
        "next.ancestor",
        (F.col("distance") + F.col("next.distance")).alias("distance"),
        "next.settled",
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``source < target``."""
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(F.least(*EDGE_COLUMNS), F.greatest(*EDGE_COLUMNS))
        .toDF(*EDGE_COLUMNS)
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (
        F.struct(F.col(src).alias("source"), F.col(dst).alias("target"))
        for src, dst in (EDGE_COLUMNS, EDGE_COLUMNS[::-1])
    )
    return edges.select(F.inline(F.array(*directions)))


def _min_label_within_two_hops(
    edges: DataFrame, hot_keys: HotKeys, seed: int
) -> DataFrame:
    def select_min_label(candidates: DataFrame) -> DataFrame:
        sort_key = F.struct(F.xxhash64(F.lit(seed), "label"), "label")
        return candidates.groupBy(F.col("source").alias("node")).agg(
            F.min(sort_key)["label"].alias("label")
        )

    one_hop_labels = select_min_label(
        edges.withColumn("label", F.explode(F.array(*EDGE_COLUMNS)))
    )
    return select_min_label(
        salted_join(
            edges,
            one_hop_labels.toDF("target", "label"),
            ["target"],
            salt_by=["source"],
            hot=hot_keys,
        )
    )


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Relabel nodes from an earlier iteration with the final labels of the nodes they were contracted into."""
    relabelled = salted_join(
        earlier, later.toDF("label", "final"), ["label"], "left", salt_by=["node"]
    )
    return relabelled.select("node", F.coalesce("final", "label").alias("label"))
