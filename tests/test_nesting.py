"""Tests for nested and overlapping aggregates, including long dependency chains and high-degree nodes."""

import itertools
import random
from decimal import Decimal

import pytest

from tallybox.operators import graphs, nesting, overlap
from tallybox.operators.equations import get_latest_equations, select_simple_aggregates
from tallybox.operators.graphs import components, find_cycle_nodes
from tallybox.session import checkpoint
from tests.support.build import box, make_equation_rows, make_df, make_position
from tests.support.compare import collect_sorted_tuples

LENGTH = 150


def _make_simple_aggregates(spark, definitions):
    return select_simple_aggregates(
        get_latest_equations(
            make_df(spark, "equation_list", make_equation_rows(definitions))
        )
    )


@pytest.fixture(scope="module")
def chain_and_circle(spark):
    chain = [
        ("link0", "A1"),
        *((f"link{n}", f"link{n - 1} + A1") for n in range(1, LENGTH)),
    ]
    cycle = [(f"ring{n}", f"ring{(n + 1) % 21}") for n in range(21)]
    return _make_simple_aggregates(
        spark, [*chain, *cycle, ("above1", "ring3 + link7"), ("link0", "B1")]
    )


def test_execution_order_has_no_depth_limit(chain_and_circle):
    actual = set(
        collect_sorted_tuples(
            nesting.execution_order(chain_and_circle),
            "aggregate_name",
            "status",
            "level",
        )
    )
    expected_chain = {(f"link{n}", "OK", n) for n in range(LENGTH)}
    assert actual == expected_chain | {
        (f"ring{n}", "CYCLE", None) for n in range(21)
    } | {("above1", "BLOCKED", None)}


def test_flattening_has_no_depth_limit(chain_and_circle):
    depths = dict(
        collect_sorted_tuples(
            nesting.flatten(chain_and_circle).filter("boxc = 'B1'"),
            "aggregate_name",
            "depth",
        )
    )
    assert depths == {**{f"link{n}": n for n in range(LENGTH)}, "above1": 8}


def test_shared_dependency_counts_once_per_path_without_enumerating_paths(spark):
    layered_dag = [
        (f"{side}{n}", f"left{n - 1} + right{n - 1}")
        for n in range(1, 61)
        for side in ("left", "right")
    ]
    aggregates_df = _make_simple_aggregates(
        spark, [("left0", "A1"), ("right0", "A1"), *layered_dag]
    )
    input_dfs = make_df(spark, "box_mapping", [box("A1")]), make_df(
        spark, "box_positions", [make_position(1, box("A1"), "0.01")]
    )
    totals = dict(
        collect_sorted_tuples(
            nesting.values(aggregates_df, *input_dfs), "aggregate_name", "total"
        )
    )
    assert totals["left60"] == Decimal(2**60) / 100


@pytest.fixture
def checkpoint_sizes(monkeypatch):
    row_counts = []

    def checkpoint_spy(df):
        row_counts.append((checkpointed_df := checkpoint(df)).count())
        return checkpointed_df

    monkeypatch.setattr(graphs, "checkpoint", checkpoint_spy)
    return row_counts


def test_cycle_and_hub_avoid_quadratic_space_and_linear_iteration_count(
    spark, checkpoint_sizes
):
    n = 1000
    cycle = [(f"ring{i}", f"ring{(i + 1) % n}") for i in range(n)] + [
        ("ring0", "ring1 + A1")
    ]
    hub = [("hub1", " + ".join(f"leaf{i}" for i in range(n)))]
    hub += [
        definition
        for i in range(n)
        for definition in ((f"user{i}", "hub1"), (f"leaf{i}", "A1"))
    ]
    aggregates_df = checkpoint(_make_simple_aggregates(spark, [*cycle, *hub]))
    input_dfs = make_df(spark, "box_mapping", [box("A1")]), make_df(
        spark, "box_positions", [make_position(1, box("A1"), 1)]
    )

    level_counts = collect_sorted_tuples(
        nesting.execution_order(aggregates_df).groupBy("status", "level").count()
    )
    assert level_counts == [
        ("CYCLE", None, n),
        ("OK", 0, n),
        ("OK", 1, 1),
        ("OK", 2, n),
    ]
    depths = dict(
        collect_sorted_tuples(nesting.flatten(aggregates_df), "aggregate_name", "depth")
    )
    assert (len(depths), depths["ring1"], depths["user7"]) == (3 * n + 1, n - 1, 2)
    assert (
        dict(
            collect_sorted_tuples(
                nesting.values(aggregates_df, *input_dfs), "aggregate_name", "total"
            )
        )["user7"]
        == n
    )
    assert max(checkpoint_sizes) <= 6 * n
    assert len(checkpoint_sizes) < 100


def test_query_planning_does_not_slow_down_across_iterations(spark):
    # Shortest and longest paths differ here, so no shortcut applies and flattening takes one iteration per two levels.
    definitions = [
        (f"rung{n}", f"rung{n - 1} + rung{max(n - 2, 0)}") for n in range(1, 60)
    ]
    depths = collect_sorted_tuples(
        nesting.flatten(
            _make_simple_aggregates(spark, [("rung0", "A1"), *definitions])
        ),
        "aggregate_name",
        "depth",
    )
    assert dict(depths) == {f"rung{n}": (n + 1) // 2 for n in range(60)}


def test_cycle_detection_excludes_nodes_between_cycles(spark):
    rng = random.Random(0)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(75)} | {
        (70, 70),
        (70, 71),
        (71, 72),
    }
    edges |= {(72, 73), (73, 72)}
    transitive_closure = set(edges)
    while (
        new_pairs := {(a, d) for a, b in transitive_closure for c, d in edges if b == c}
        - transitive_closure
    ):
        transitive_closure |= new_pairs
    cycle_nodes_df = find_cycle_nodes(
        spark.createDataFrame(list(edges), "source int, target int")
    )
    assert {node for (node,) in cycle_nodes_df.collect()} == {
        a for a, b in transitive_closure if a == b
    }


def test_connected_components_merge_across_partitions(spark, settings, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_TASK", 50)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    edges_df = (
        spark.range(600)
        .repartition(4)
        .selectExpr("string(id) AS source", "string(id + 3) AS target")
    )
    component_sizes_df = (
        components(edges_df)
        .selectExpr("int(node) % 3 AS chain", "leader")
        .groupBy("chain", "leader")
        .count()
    )
    assert collect_sorted_tuples(component_sizes_df, "chain", "count") == [
        (0, 201),
        (1, 201),
        (2, 201),
    ]


def test_box_shared_by_all_aggregates_does_not_create_overlaps(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_BLOCK_SIZE", 4)
    duplicates = [(f"copy{n:02}", "Hub1 + P0 + Q0") for n in range(15)]
    aggregates_df = _make_simple_aggregates(
        spark,
        [*((f"spoke{n}", f"Hub1 + P{n} + Q{n}") for n in range(1, 400)), *duplicates],
    )
    box_codes = ["Hub1", *(f"{letter}{n}" for letter in "PQ" for n in range(400))]
    overlaps_df = overlap.find_overlaps(
        aggregates_df, make_df(spark, "box_mapping", map(box, box_codes))
    )
    assert collect_sorted_tuples(overlaps_df) == [
        (a, b, 3, 3, "EQUAL")
        for (a, _), (b, _) in itertools.combinations(duplicates, 2)
    ]
