"""Graph algorithms over ``source`` and ``target`` edge lists, with no depth limit.

None of them materializes the transitive closure: intermediate data stays within a small multiple of the
size of the edges and the result. Chains and cycles take a logarithmic number of iterations. Each iteration
is checkpointed to bound both the query plan and the recomputation needed after an executor failure.
"""

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.operators.keyed import null_safe_join
from tallybox.session import checkpoint, pickle_module_by_value
from tallybox.sizing import drop_size_estimate

pickle_module_by_value(__name__)

# Maximum number of Arrow batches of edges that a task buffers at once.
_BATCHES_IN_MEMORY = 50
# Processing more edges per task reduces the number of iterations.
_EDGES_PER_TASK = 500_000

# Maximum unresolved out-degree for path compression, and the edge growth factor beyond which that limit drops to 1.
_MOST_LINKS_SKIPPED, _MOST_GROWTH = 4, 2
# Most graphs are so shallow that building shortcut edges would cost more than the iterations they save.
_PASSES_WITHOUT_SHORTCUTS = 6


def _checkpoint_without_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and drop Spark's size estimate, whose digit count would otherwise double with each join."""
    return drop_size_estimate(checkpoint(rows))


def aggregate_path_weights(
    edges: DataFrame,
    terminal_weights: DataFrame,
    combine_fn: Callable[[Column, Column], Column],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate the weights of all paths starting at each node, without enumerating the paths.

    ``edges`` have a ``weight``; ``terminal_weights`` assigns a ``weight`` to each ``source`` node where a path
    may end. ``combine_fn`` combines weights along a path and ``agg_fn`` aggregates them across paths, grouped
    by any extra columns of ``terminal_weights``. A node that reaches a cycle gets a row flagged ``circular``
    with a null weight. Nodes from which no path starts are omitted.

    Resolved paths are stored as edges to a null target. Each iteration replaces the edges into a node with
    that node's outgoing edges. Hubs (nodes with many unresolved edges) are deferred until their descendants
    are resolved. Once an iteration resolves no new node, the remaining nodes can never be resolved.
    """
    group_cols = [
        column
        for column in terminal_weights.columns
        if column not in ("source", "weight")
    ]
    is_unresolved = F.col("target").isNotNull()
    paths = _checkpoint_without_stats(
        edges.unionByName(terminal_weights, allowMissingColumns=True)
    )
    prev_n_unresolved = n_initial_edges = None
    while True:
        out_degrees = (
            paths.where(is_unresolved).groupBy(F.col("source").alias("via")).count()
        )
        n_unresolved, n_edges = out_degrees.agg(F.count("*"), F.sum("count")).first()
        if n_unresolved in (0, prev_n_unresolved):
            break
        prev_n_unresolved = n_unresolved
        n_initial_edges = n_initial_edges or n_edges
        hubs = out_degrees.where(
            F.col("count")
            > (_MOST_LINKS_SKIPPED if n_edges <= _MOST_GROWTH * n_initial_edges else 1)
        )
        suffixes = (
            paths.selectExpr(
                "source AS via",
                "target",
                *group_cols,
                "weight AS tail",
                "false AS waits",
            )
            .join(hubs, "via", "left_anti")
            .unionByName(
                hubs.selectExpr("via", "via AS target", "true AS waits"),
                allowMissingColumns=True,
            )
        )
        weight = F.when(F.col("waits"), F.col("head")).otherwise(
            combine_fn(F.col("head"), F.col("tail"))
        )
        prefixes = paths.where(is_unresolved).selectExpr(
            "source", "target AS via", "weight AS head"
        )
        extended = null_safe_join(prefixes, suffixes, ["via"]).select(
            "source", "target", *group_cols, weight.alias("weight")
        )
        grouped = (
            paths.where(~is_unresolved)
            .unionByName(extended)
            .groupBy("source", "target", *group_cols)
        )
        paths = _checkpoint_without_stats(
            grouped.agg(agg_fn(F.col("weight")).alias("weight"))
        )
    reaches_cycle = F.bool_or(is_unresolved)
    weight = F.when(~reaches_cycle, F.max("weight"))
    return paths.groupBy("source", *group_cols).agg(
        reaches_cycle.alias("circular"), weight.alias("weight")
    )


def compute_heights(edges: DataFrame) -> DataFrame:
    """Return each node (``source``) with its longest path length (``weight``), or ``circular`` if it reaches a cycle."""
    terminal_weights = edges.select(
        F.col("target").alias("source"), F.lit(0).alias("weight")
    ).distinct()
    return aggregate_path_weights(
        edges.withColumn("weight", F.lit(1)),
        terminal_weights,
        lambda head, tail: head + tail,
        F.max,
    )


def propagate_min_values(
    edges: DataFrame,
    initial_values: DataFrame,
    apply_distance: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the minimum ``value`` per ``source`` and ``item``, over the node itself and all nodes it reaches.

    ``apply_distance`` adjusts a value for the number of edges traversed. Updated values propagate backward
    along the edges, and all values along :func:`_iter_shortcut_edges`, until convergence.
    """
    unit_edges = edges.select("source", "target", F.lit(1).alias("length"))

    def propagate(values: DataFrame, weighted_edges: DataFrame) -> DataFrame:
        joined = null_safe_join(
            weighted_edges, values.withColumnRenamed("source", "target"), ["target"]
        )
        return joined.select(
            "source",
            "item",
            apply_distance(F.col("value"), F.col("length")),
            F.lit(True),
        )

    state = _checkpoint_without_stats(
        initial_values.selectExpr("source", "item", "value", "true AS is_new")
    )
    shortcuts = _iter_shortcut_edges(edges)
    for iteration in itertools.count():
        if (frontier := state.where("is_new")).isEmpty():
            return state.drop("is_new")
        candidates = state.withColumn("is_new", F.lit(False)).union(
            propagate(frontier, unit_edges)
        )
        if iteration >= _PASSES_WITHOUT_SHORTCUTS:
            candidates = candidates.union(propagate(state, next(shortcuts)))
        min_values = candidates.groupBy("source", "item").agg(
            F.min(F.struct("value", "is_new")).alias("best")
        )
        state = _checkpoint_without_stats(min_values.select("source", "item", "best.*"))


def _iter_shortcut_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts of ``length`` 2, 4, 8, ... by pointer jumping: at most one per node, along its longest path."""
    with_heights = null_safe_join(
        edges, compute_heights(edges).withColumnRenamed("source", "target"), ["target"]
    )
    highest_target = F.max_by("target", F.struct("circular", "weight")).alias("target")
    shortcuts = _checkpoint_without_stats(
        with_heights.groupBy("source").agg(highest_target, F.lit(1).alias("length"))
    )
    n_edges = edges.count()
    while True:
        next_hops = shortcuts.selectExpr("source AS target", "target AS beyond")
        doubled = null_safe_join(
            shortcuts.where(F.col("length") <= n_edges // 2), next_hops, ["target"]
        )
        shortcuts = _checkpoint_without_stats(
            doubled.selectExpr("source", "beyond AS target", "2 * length AS length")
        )
        yield shortcuts


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``source`` node that lies on a cycle.

    Each node is labelled with its minimum-rank descendant and its minimum-rank ancestor, itself included.
    An edge on a cycle has the same labels at both endpoints, so all other edges are pruned. If both labels
    are the same node, the edge is confirmed to be on a cycle. The rest are relabelled with a new ranking.
    """
    cycle_nodes, remaining = edges.select("source").limit(0), _checkpoint_without_stats(
        edges.select("source", "target")
    )
    for iteration in itertools.count():
        if remaining.isEmpty():
            return cycle_nodes.distinct()
        # Treat the forward and reversed edges as disjoint graphs so that one traversal labels both directions.
        forward, backward = (
            remaining.select(
                _directed_node(src_col, direction).alias("source"),
                _directed_node(dst_col, direction).alias("target"),
            )
            for direction, (src_col, dst_col) in enumerate(
                (("source", "target"), ("target", "source"))
            )
        )
        nodes = remaining.select(
            F.explode(F.array("source", "target")).alias("node")
        ).distinct()
        initial_labels = nodes.select(
            F.explode(
                F.array(_directed_node("node", 0), _directed_node("node", 1))
            ).alias("source"),
            F.lit(0).alias("item"),
            F.struct(F.xxhash64(F.lit(iteration), "node"), "node").alias("value"),
        )
        labels = (
            propagate_min_values(
                forward.union(backward), initial_labels, lambda value, length: value
            )
            .groupBy("source.node")
            .agg(
                F.array(
                    F.min_by("value.node", "source.way"),
                    F.max_by("value.node", "source.way"),
                )
            )
        )
        for endpoint in ("source", "target"):
            remaining = null_safe_join(
                remaining, labels.toDF(endpoint, f"{endpoint}_labels"), [endpoint]
            )
        candidates = remaining.where("source_labels = target_labels")
        classified = _checkpoint_without_stats(
            candidates.selectExpr(
                "source", "target", "source_labels[0] = source_labels[1] AS is_sure"
            )
        )
        cycle_nodes = cycle_nodes.union(classified.where("is_sure").select("source"))
        remaining = classified.where("NOT is_sure").drop("is_sure")


def _directed_node(node: str, direction: int) -> Column:
    return F.struct(F.lit(direction).alias("way"), F.col(node).alias("node"))


def components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that is connected to another with its connected component's ``leader``.

    In each iteration, tasks compute the components of their local edges, each node takes the minimum-rank
    leader proposed for it, and the graph is contracted to those leaders. Leaders are ranked by a hash that
    is reseeded every iteration, so the graph shrinks by a constant factor regardless of its topology.
    """
    leaders_by_iteration = []
    node_type = edges.schema["source"].dataType.simpleString()
    remaining = _checkpoint_without_stats(edges.where("source <> target"))
    while n_edges := remaining.count():
        proposals = remaining.coalesce(
            math.ceil(n_edges / _EDGES_PER_TASK)
        ).mapInPandas(
            _make_label_proposer(len(leaders_by_iteration)),
            f"node {node_type}, leader {node_type}, rank bigint",
        )
        leaders = _checkpoint_without_stats(
            proposals.groupBy("node").agg(
                F.min(F.struct("rank", "leader"))["leader"].alias("leader")
            )
        )
        leaders_by_iteration.append(leaders)
        for endpoint in ("source", "target"):
            with_leaders = null_safe_join(
                remaining, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            remaining = with_leaders.drop(endpoint).withColumnRenamed(
                "leader", endpoint
            )
        remaining = _checkpoint_without_stats(
            remaining.where("source <> target").distinct()
        )

    final_leaders = (
        leaders_by_iteration.pop()
        if leaders_by_iteration
        else remaining.selectExpr("source AS node", "target AS leader")
    )
    for leaders in reversed(leaders_by_iteration):
        joined = null_safe_join(
            leaders, final_leaders.toDF("leader", "last_leader"), ["leader"], "left"
        )
        final_leaders = joined.select(
            "node", F.coalesce("last_leader", "leader").alias("leader")
        )
    return final_leaders


def _make_label_proposer(
    iteration: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def propose_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered := list(itertools.islice(batches, _BATCHES_IN_MEMORY)):
            edges = pd.concat(buffered)
            endpoint_ids, nodes = pd.factorize(
                np.concatenate([edges["source"], edges["target"]])
            )
            ranks = pd.util.hash_array(
                pd.util.hash_array(nodes, categorize=False) + iteration
            ).view(np.int64)
            rank_order = np.argsort(ranks)
            leaders = rank_order[
                _label_connected_components(
                    *np.split(np.argsort(rank_order)[endpoint_ids], 2), len(nodes)
                )
            ]
            yield pd.DataFrame(
                {
                    "node": nodes[rank_order],
                    "leader": nodes[leaders],
                    "rank": ranks[leaders],
                }
            )

    return propose_labels


def _label_connected_components(
    first: np.ndarray, second: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component. IDs start at 0."""
    labels = np.arange(n_nodes)
    while ((left := labels[first]) != (right := labels[second])).any():
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
