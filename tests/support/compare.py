"""Helpers for comparing results regardless of row order."""

import contextlib
import datetime
import io
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tallybox.sources.tables import SCHEMAS


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=repr,
    )


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against the tables in a data directory and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def _normalize_value(value):
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.timezone.utc).isoformat()
    if isinstance(value, Decimal):
        return f"{value:.2f}"
    return value


def _sort_rows(rows):
    normalized_rows = [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]
    return sorted(
        normalized_rows,
        key=lambda row: repr(
            [value for value in row.values() if not isinstance(value, float)]
        ),
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts have the same columns and rows, including duplicates, ignoring row order."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=False
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]
