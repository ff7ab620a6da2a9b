"""Generation and parsing of the SQL statement formats used to publish aggregates."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybox.functions.text import (
    NULL_SENTINEL,
    WHITESPACE,
    ColumnOrName,
    find_all,
    is_full_match,
    quote_text,
    quoted_pattern,
    unquoted,
)
from tallybox.vocabulary import (
    AMOUNT,
    BOX,
    MAPPING_COLUMNS,
    MAPPING_TABLE,
    POSITION_TABLE,
)

SELECT_ALL = "SELECT *"
SELECT_SUM = f"SELECT SUM({AMOUNT})"

_IDENTIFIER_PATTERN = r"(?:[A-Za-z0-9_]+|`[^`\\]+`)"


class TableNameError(ValueError):
    """Raised when a string is not a valid table name."""


def _token_pattern(*tokens: str) -> str:
    """Build a regex for a token sequence, allowing whitespace before each token and enforcing word boundaries."""
    return "".join(
        f"{WHITESPACE}*+" + (rf"\b{token}\b" if token.isidentifier() else token)
        for token in tokens
    )


_SINGLE_QUOTED_PATTERN = quoted_pattern("'")
_STRING_LITERAL_PATTERN = (
    "(?:" + _SINGLE_QUOTED_PATTERN + "|" + quoted_pattern('"') + ")"
)
_PREDICATE_PATTERN = (
    f"(?:{_token_pattern('=', _STRING_LITERAL_PATTERN)}|{_token_pattern('IS', 'NULL')})"
)
_FIRST_COLUMN_PATTERN = rf"\b(?<column>(?i:{'|'.join(MAPPING_COLUMNS)}))\b"
_SAME_COLUMN_PATTERN = r"\b(?i:\k<column>)\b"
_PREDICATE_GROUP_PATTERN = _token_pattern(
    r"\(",
    _FIRST_COLUMN_PATTERN,
    _PREDICATE_PATTERN,
    f"(?:{_token_pattern('OR', _SAME_COLUMN_PATTERN, _PREDICATE_PATTERN)})*+",
    r"\)",
)
_SUM_FROM_PATTERN = _token_pattern("SELECT", "SUM", r"\(", AMOUNT, r"\)", "FROM")
_SUM_PREFIX_PATTERN = _SUM_FROM_PATTERN + _token_pattern(POSITION_TABLE, "WHERE")
_SUM_SCRIPT_PATTERN = (
    _SUM_PREFIX_PATTERN
    + f"(?:{_PREDICATE_GROUP_PATTERN}(?:{_token_pattern('AND', '(?=[(])')}|{_token_pattern('(?=;)')}))++;{WHITESPACE}*+"
)
_LOOKUP_PATTERN = _token_pattern(
    *("SELECT", r"\*", "FROM", MAPPING_TABLE, "WHERE", BOX, "IN"),
    *(
        r"\(",
        _SINGLE_QUOTED_PATTERN,
        f"(?:{_token_pattern(',', _SINGLE_QUOTED_PATTERN)})*+",
        r"\)",
        ";",
    ),
)


def build_or_predicate(column_sql: str, values_col: str) -> Column:
    """Build ``(col = 'a' OR col IS NULL)`` from an array column of filter values, sorted by code point."""
    escaped_column = column_sql.replace("'", "\\'")
    # Single-quote the value, doubling embedded quotes. Using SQL means each of a script's many groups costs one call.
    literal = r"concat('\'', replace(value, '\'', '\'\''), '\'')"
    predicates = f"transform(sort_array({values_col}), value -> IF(value = '{NULL_SENTINEL}', ' IS NULL', ' = ' || {literal}))"
    return F.expr(
        f"concat('({escaped_column}', array_join({predicates}, ' OR {escaped_column}'), ')')"
    )


def build_where_clause(column_sql_by_field: Mapping[str, str]) -> Column:
    """Build one :func:`build_or_predicate` group per given field of ``allowed``, joined by AND."""
    return F.concat_ws(
        " AND ",
        *[
            build_or_predicate(column_sql, f"allowed.{field}")
            for field, column_sql in column_sql_by_field.items()
        ],
    )


def build_literal_list(values: ColumnOrName) -> Column:
    """Format an array of strings as a list of SQL literals, such as ``'a', 'b'``."""
    return F.array_join(F.transform(values, lambda value: quote_text(value, "'")), ", ")


def build_lookup_statement(codes: ColumnOrName) -> Column:
    """Build the statement that selects the mapping rows for the given codes; null if there are no codes."""
    statement = F.format_string(
        f"{SELECT_ALL} FROM {MAPPING_TABLE} WHERE {BOX} IN (%s);",
        build_literal_list(codes),
    )
    return F.when(F.size(codes) > 0, statement)


def to_sum_statement(statement: ColumnOrName) -> Column:
    """Rewrite a statement that selects positions into one that sums their amounts."""
    return F.replace(statement, F.lit(SELECT_ALL), F.lit(SELECT_SUM))


def validate_table_name(name: str) -> str:
    """Validate that an optionally qualified table name is safe to interpolate into SQL, and return it."""
    if not re.fullmatch(rf"{_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN})*", name):
        raise TableNameError(f"{name!r} is not the name of a table")
    return name


def to_spark_sql(script: ColumnOrName, table: str | None) -> Column:
    """Rewrite a sum script to run in Spark SQL against ``table``; return it unchanged if ``table`` is None.

    Sum scripts are standard SQL, but Spark treats a backslash as an escape character. Other input is unchanged.
    """
    if table is None:
        return F.coalesce(script)
    conditions = F.regexp_replace(script, rf"\A{_SUM_PREFIX_PATTERN}", "")
    spark_sql = F.concat(
        F.lit(f"{SELECT_SUM} FROM {validate_table_name(table)} WHERE"),
        escape_backslashes(conditions),
    )
    return F.coalesce(F.when(is_sum_script(script), spark_sql), script)


def to_standard_sql(script: Column, table: Column) -> Column:
    """Invert :func:`to_spark_sql` using each row's ``table``, which may be null."""
    prefix = F.concat(F.lit(f"{SELECT_SUM} FROM "), table, F.lit(" WHERE"))
    conditions = F.replace(
        F.substr(script, F.length(prefix) + 1), F.lit("\\\\"), F.lit("\\")
    )
    standard_sql = F.concat(
        F.lit(f"{SELECT_SUM} FROM {POSITION_TABLE} WHERE"), conditions
    )
    return F.when(script.startswith(prefix), standard_sql).otherwise(script)


def escape_backslashes(statement: Column) -> Column:
    """Escape a statement's backslashes for Spark SQL. They can only occur inside its string literals."""
    return F.replace(statement, F.lit("\\"), F.lit("\\\\"))


def is_lookup(statement: ColumnOrName) -> Column:
    """Return whether a statement matches the format produced by :func:`build_lookup_statement`."""
    return is_full_match(statement, _LOOKUP_PATTERN)


def extract_lookup_codes(statement: ColumnOrName) -> Column:
    """Extract the distinct codes from a lookup; null if the statement is not a lookup."""
    return F.when(
        is_lookup(statement),
        F.array_distinct(
            F.transform(find_all(statement, _SINGLE_QUOTED_PATTERN), unquoted)
        ),
    )


def is_sum_script(script: ColumnOrName) -> Column:
    """Return whether a script sums positions filtered by predicate groups, each on a single mapping column."""
    return is_full_match(script, _SUM_SCRIPT_PATTERN)


def extract_predicate_groups(script: ColumnOrName) -> Column:
    """Extract a sum script's predicate groups as structs of ``column_name`` and filter ``values``.

    ``IS NULL`` maps to the null sentinel. The result is null if the script is malformed.
    """

    def parse_literal(literal: Column) -> Column:
        return F.when(literal == "NULL", NULL_SENTINEL).otherwise(unquoted(literal))

    def parse_group(group: Column) -> Column:
        return F.struct(
            F.lower(F.regexp_extract(group, r"\w+", 0)).alias("column_name"),
            F.transform(
                find_all(group, rf"{_STRING_LITERAL_PATTERN}|\bNULL\b"), parse_literal
            ).alias("values"),
        )

    groups = find_all(
        script,
        rf"(?:WHERE|AND){WHITESPACE}*+\(((?:{_STRING_LITERAL_PATTERN}|[^'\")]++)++)\)",
        1,
    )
    return F.when(is_sum_script(script), F.transform(groups, parse_group))
