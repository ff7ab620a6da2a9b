"""Test that rendered scripts, run individually as Spark SQL, match the set-based queries."""

import pytest

from tallybox.operators.rendering import with_sum_scripts
from tallybox.plans import inputs, positions, scripts, values_sql
from tests.support import plain_equations
from tests.support.compare import run_duckdb_query, collect_sorted_tuples

# Together, these aggregates cover labels with quotes and backslashes, nulls, bank groups and many values.
SIMPLE_NAMES = ("pair", "both", "hsbb", "nulls", "wide", "idle")


@pytest.fixture(autouse=True)
def position_view(table):
    table("box_positions").createOrReplaceTempView("box_positions")


def _query_totals(awkward_dir, statement):
    return {
        row["aggregate_name"]: row["total"]
        for row in run_duckdb_query(awkward_dir, statement)
    }


def test_template_scripts_select_report_rows_for_each_aggregate(spark, awkward_dir):
    positions.build_position_report(spark, awkward_dir)
    statements = dict(
        collect_sorted_tuples(scripts.render_template_scripts(spark, awkward_dir))
    )
    expected = _query_totals(awkward_dir, values_sql.SIMPLE_VALUES)
    for name in SIMPLE_NAMES:
        assert (
            spark.sql(statements[name]).groupBy().sum("sum_numeric_position").first()[0]
            == expected[name]
        )


def test_sum_scripts_match_full_signature_values(spark, awkward_dir, table):
    scripts_df = with_sum_scripts(
        inputs.load_simple_aggregates(spark, awkward_dir), table("box_mapping")
    )
    statements = dict(collect_sorted_tuples(scripts_df, "aggregate_name", "sql_query"))
    expected = _query_totals(awkward_dir, values_sql.FULL_SIGNATURE_VALUES)
    for name, statement in statements.items():
        # Sum scripts use standard SQL, where a backslash is not an escape character.
        (total,) = (
            run_duckdb_query(awkward_dir, statement)[0].values()
            if statement
            else [None]
        )
        assert total == expected[name]
    assert spark.sql(statements["wide"]).first()[0] == expected["wide"]


def test_medium_scripts_match_reference_values(spark, awkward_dir):
    statements = dict(
        collect_sorted_tuples(
            scripts.render_medium_scripts(spark, awkward_dir),
            "aggregate_name",
            "sql_query",
        )
    )
    for expected in plain_equations.medium_aggregate_values(awkward_dir):
        statement = statements.pop(expected["aggregate_name"])
        assert (statement is None) == (expected["status"] == "INVALID")
        assert (statement and spark.sql(statement).first().value) == pytest.approx(
            expected["value"]
        )
    assert not statements
