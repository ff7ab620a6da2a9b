"""Nested aggregates: simple aggregates whose equations reference other simple aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.operators.equations import explode_box_codes
from tallybox.operators.graphs import (
    aggregate_path_weights,
    compute_heights,
    propagate_min_values,
    find_cycle_nodes,
)
from tallybox.operators.keyed import null_safe_join
from tallybox.operators.simple import compute_totals
from tallybox.session import checkpoint
from tallybox.vocabulary import BOX, MONEY, NAME

# Data type for the number of paths from one aggregate to another.
PATH_COUNT_TYPE = "decimal(38,0)"


def _names_as_codes(aggregates: DataFrame) -> DataFrame:
    return aggregates.select(F.col(NAME).alias(BOX))


def build_dependency_edges(aggregates: DataFrame) -> DataFrame:
    """Build an edge from each aggregate to every aggregate its equation references."""
    references = null_safe_join(
        explode_box_codes(aggregates), _names_as_codes(aggregates), [BOX], "left_semi"
    )
    return references.select(F.col(NAME).alias("source"), F.col(BOX).alias("target"))


def _get_direct_boxes(aggregates: DataFrame) -> DataFrame:
    return null_safe_join(
        explode_box_codes(aggregates), _names_as_codes(aggregates), [BOX], "left_anti"
    )


def flatten(aggregates: DataFrame) -> DataFrame:
    """Return the box codes reachable from each aggregate; ``depth`` is the minimum number of intermediate aggregates."""
    aggregates = checkpoint(aggregates.select(NAME, "codes"))
    edges = checkpoint(build_dependency_edges(aggregates))
    direct_boxes = (
        _get_direct_boxes(aggregates)
        .withColumn("depth", F.lit(0))
        .toDF("source", "item", "value")
    )
    # Most aggregates have no dependencies or dependents, so exclude them from the iterative traversal.
    connected_nodes = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    reachable_boxes = propagate_min_values(
        edges,
        direct_boxes.join(connected_nodes, "source", "left_semi"),
        lambda depth, length: depth + length,
    )
    return reachable_boxes.union(
        direct_boxes.join(connected_nodes, "source", "left_anti")
    ).toDF(NAME, BOX, "depth")


def parts(aggregates: DataFrame) -> DataFrame:
    """Expand each aggregate into flat sums: the ``scope`` and direct ``codes`` of itself and its transitive dependencies.

    ``weight`` is the multiplicity of each sum, or null if it overflows 38 digits. The dependency graph must be acyclic.
    """
    codes = (
        _get_direct_boxes(aggregates)
        .groupBy(NAME)
        .agg(F.sort_array(F.collect_list(BOX)).alias("codes"))
    )
    unit_weight = F.lit(1).cast(PATH_COUNT_TYPE).alias("weight")
    terminal_weights = (
        aggregates.select(NAME, "scope", unit_weight)
        .join(codes, NAME)
        .withColumnRenamed(NAME, "source")
    )
    edges = build_dependency_edges(aggregates).select("*", unit_weight)
    path_counts = _sum_path_weights(edges, terminal_weights, PATH_COUNT_TYPE)
    return path_counts.select(F.col("source").alias(NAME), "scope", "codes", "weight")


def execution_order(aggregates: DataFrame) -> DataFrame:
    """Assign each aggregate a topological ``level`` so that it is computed after its dependencies.

    Aggregates on a cycle have status ``CYCLE``; those that only depend on a cycle have status ``BLOCKED``.
    """
    edges = checkpoint(build_dependency_edges(aggregates))
    levels = compute_heights(edges)

    # An edge can only lie on a cycle if its target reaches a cycle and its source is itself referenced.
    candidate_edges = null_safe_join(
        edges,
        levels.filter("circular").selectExpr("source AS target"),
        ["target"],
        "left_semi",
    )
    cycle_nodes = find_cycle_nodes(
        candidate_edges.join(
            edges.selectExpr("target AS source").distinct(), "source", "left_semi"
        )
    )
    dependency_stats = (
        edges.groupBy("source")
        .agg(F.count("*").cast("int").alias("n_references"))
        .join(levels, "source")
        .join(
            cycle_nodes.select("source", F.lit(True).alias("on_circle")),
            "source",
            "left",
        )
        .withColumnRenamed("source", NAME)
    )
    return aggregates.join(dependency_stats, NAME, "left").select(
        NAME,
        F.zeroifnull("n_references").alias("n_references"),
        F.when(F.col("on_circle"), "CYCLE")
        .when(F.col("circular"), "BLOCKED")
        .otherwise("OK")
        .alias("status"),
        F.when(F.isnull("circular"), 0).otherwise(F.col("weight")).alias("level"),
    )


def values(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute each aggregate's total, including the aggregates it references; null if it is ``circular``."""
    # If a code matches both an aggregate name and a box, the aggregate takes precedence.
    box_mapping = null_safe_join(
        mapping, _names_as_codes(aggregates), [BOX], "left_anti"
    )
    direct_totals = (
        compute_totals(aggregates, box_mapping, positions)
        .filter("total <> 0")
        .selectExpr(f"{NAME} AS source", "total AS weight")
    )
    edges = build_dependency_edges(aggregates).withColumn(
        "weight", F.lit(1).cast(MONEY)
    )
    totals = _sum_path_weights(edges, direct_totals, MONEY).withColumnRenamed(
        "source", NAME
    )
    return aggregates.join(totals, NAME, "left").select(
        NAME,
        F.when(F.isnull("circular"), 0).otherwise(F.col("weight")).alias("total"),
        F.coalesce("circular", F.lit(False)).alias("circular"),
    )


def _sum_path_weights(
    edges: DataFrame, terminal_weights: DataFrame, data_type: str
) -> DataFrame:
    """Sum the weight products of all paths. Decimal overflow (e.g. around a cycle) yields null instead of an error."""

    def multiply_or_null(head: Column, tail: Column) -> Column:
        return F.try_multiply(head, tail).try_cast(data_type)

    def sum_or_null(weight: Column) -> Column:
        return F.when(F.bool_and(weight.isNotNull()), F.try_sum(weight))

    return aggregate_path_weights(
        edges, terminal_weights, multiply_or_null, sum_or_null
    )
