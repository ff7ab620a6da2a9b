"""Joining filters to positions returns the same matches for every code path and join strategy."""

import random

import pytest

from tallybox.operators import matching
from tallybox.operators.filters import FULL, TEMPLATE
from tallybox.operators.matching import FilterMatcher
from tallybox.plans import (
    positions,
    positions_sql,
    scripts,
    scripts_sql,
    values,
    values_sql,
)
from tallybox.sizing import BROADCAST_LIMIT_CONF
from tallybox.skew import SALT
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    run_duckdb_query,
    collect_sorted_tuples,
)


def _make_struct_df(spark, rows, id_col, struct_col, field_names, field_type):
    fields_ddl = ",".join(f"{name}:{field_type}" for name in field_names)
    return spark.createDataFrame(
        list(enumerate(rows)), f"{id_col} int, {struct_col} struct<{fields_ddl}>"
    )


def _random_case(spark, columns):
    """Return random filters, random signatures and their expected matches, computed by brute force.

    Filters vary in selectivity. Some columns are unconstrained (null) or match nothing (empty array).
    """
    rng = random.Random(len(columns))

    def make_random_filter():
        size_options = rng.choice(
            [[1, 1, 1, 2], [1, 2, 5], [5], [1, 2, None], [0, *[4] * 9]]
        )
        sizes = [rng.choice(size_options) for _ in columns]
        sizes[rng.randrange(len(columns))] = 2
        return [None if size is None else list("abcde"[:size]) for size in sizes]

    filters = [make_random_filter() for _ in range(150)]
    signatures = [
        rng.choices("abcf", [30, 4, 1, 1], k=len(columns)) for _ in range(300)
    ]
    expected = [
        (filter_no, row_no)
        for filter_no, allowed in enumerate(filters)
        for row_no, signature in enumerate(signatures)
        if all(
            allowed_values is None or value in allowed_values
            for allowed_values, value in zip(allowed, signature, strict=True)
        )
    ]
    return (
        _make_struct_df(
            spark, filters, "filter_no", "allowed", columns, "array<string>"
        ),
        _make_struct_df(spark, signatures, "row_no", "signature", columns, "string"),
        sorted(expected, key=repr),
    )


@pytest.mark.parametrize("signature", [TEMPLATE, FULL], ids=["template", "full"])
@pytest.mark.parametrize("crowded", [False, True], ids=["coarse", "fine"])
def test_every_strategy_returns_each_match_exactly_once(
    spark, monkeypatch, signature, crowded
):
    if crowded:
        monkeypatch.setattr(matching, "MAX_FILTERS_PER_KEY", 10)
    filters_df, signatures_df, expected = _random_case(spark, signature.columns)
    matcher = FilterMatcher(filters_df)
    assert matcher.is_crowded == crowded
    assert (
        collect_sorted_tuples(
            matcher.match(signatures_df, detailed=True), "filter_no", "row_no"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_filters_are_broadcast_only_within_the_limit(spark, settings, limit, join):
    settings({BROADCAST_LIMIT_CONF: limit})
    filters_df, signatures_df, expected = _random_case(spark, TEMPLATE.columns)
    matches_df = FilterMatcher(filters_df).match(signatures_df)
    (filter_join_node,) = [
        line
        for line in get_executed_plan(matches_df).splitlines()
        if "Join" in line and "allowed" in line
    ]
    assert join in filter_join_node
    assert (SALT in filter_join_node) == (join == "SortMergeJoin")
    assert collect_sorted_tuples(matches_df, "filter_no", "row_no") == expected


def test_filter_with_billions_of_combinations_is_not_exploded(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_FILTERS_PER_KEY", 0)
    allowed_values = [str(value) for value in range(40)]
    filters_df = _make_struct_df(
        spark,
        [[allowed_values] * 9],
        "filter_no",
        "allowed",
        TEMPLATE.columns,
        "array<string>",
    )
    signatures_df = _make_struct_df(
        spark,
        [allowed_values[:9], [*allowed_values[:8], "other"]],
        "row_no",
        "signature",
        TEMPLATE.columns,
        "string",
    )
    assert collect_sorted_tuples(
        FilterMatcher(filters_df).match(signatures_df), "row_no"
    ) == [(0,)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            values.aggregate_bank_group_split, values_sql.BANK_GROUP_SPLIT, id="cells"
        ),
        pytest.param(
            values.matching_positions, values_sql.MATCHING_POSITIONS, id="rows"
        ),
        pytest.param(
            scripts.reconcile_published_values,
            scripts_sql.RECONCILED_VALUES,
            id="scripts",
        ),
        pytest.param(
            positions.validate_positions, positions_sql.POSITION_PROBLEMS, id="faults"
        ),
    ],
)
def test_large_data_plans_match_sql_reference(
    spark, awkward_dir, settings, monkeypatch, query, statement
):
    monkeypatch.setattr(matching, "MAX_FILTERS_PER_KEY", 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_same_rows(
        collect_dicts(query(spark, awkward_dir)),
        run_duckdb_query(awkward_dir, statement),
    )


def test_positions_are_scanned_once_with_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(values.aggregate_country_shares(spark, awkward_dir))
    (scan_node,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "sum_numeric_position" in line
    ]
    assert not any(
        unused_col in scan_node
        for unused_col in ("position_id", "reporter_id", "row_map", "tya")
    )
