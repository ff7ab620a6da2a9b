"""SQL script generation for aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.functions.equations import MEDIUM, SIMPLE, scope_to_bank_groups
from tallybox.functions.sql_text import (
    SELECT_SUM,
    build_lookup_statement,
    validate_table_name,
    build_literal_list,
    build_where_clause,
    escape_backslashes,
)
from tallybox.functions.text import NULL_SENTINEL, quote_text
from tallybox.operators.filters import FULL, TEMPLATE, Signature, build_box_filters
from tallybox.operators.formulas import build_medium_formulas
from tallybox.vocabulary import (
    ALL_BANKS,
    AMOUNT,
    BOX,
    DIMENSIONS,
    NAME,
    POSITION_TABLE,
    REPORT_COLUMNS,
    REPORT_TABLE,
    SHEET,
    TEMPLATE_DIMENSIONS,
)

# The order of the predicate groups in a sum script.
SCRIPT_COLUMNS = ("table_c", BOX, *DIMENSIONS[1:])

# The predicate that the report template appends for each bank-group marker.
TEMPLATE_BANK_RULES = {
    "BSOC": " AND (Bank_Group ='BSOC' OR Bank_Group = 'BKSX')",
    "HSBB": " AND (Bank_Group ='HSBB')",
}

# SQL expressions that formula scripts use to strip the label from each position dimension.
_BARE_VALUE_SQL = {
    name: f"trim(split_part({name}, '(', 1))" for name in TEMPLATE_DIMENSIONS
}


def _with_script(
    aggregates: DataFrame, mapping: DataFrame, signature: Signature, script: Column
) -> DataFrame:
    filters = build_box_filters(
        aggregates.select(NAME, "scope", "codes"), mapping, signature
    )
    return aggregates.join(
        filters.select(NAME, script.alias("sql_query")), NAME, "left"
    )


def with_lookups(aggregates: DataFrame) -> DataFrame:
    """Add ``sql_query``: the statement that selects the mapping rows for the aggregate's codes."""
    return aggregates.withColumn("sql_query", build_lookup_statement("codes"))


def with_sum_scripts(aggregates: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``sql_query``: the script that sums a simple aggregate, filtering on all columns with labels included.

    The script is null if none of the codes is mapped.
    """
    conditions = build_where_clause({column: column for column in SCRIPT_COLUMNS})
    script = F.concat(
        F.lit(f"{SELECT_SUM} FROM {POSITION_TABLE} WHERE "), conditions, F.lit(";")
    )
    return _with_script(aggregates, mapping, FULL, script)


def with_template_scripts(
    aggregates: DataFrame, mapping: DataFrame, table: str = REPORT_TABLE
) -> DataFrame:
    """Add ``sql_query``: the statement that selects a simple aggregate's rows from the position report ``table``."""
    bank_rules = [
        F.when(F.col("scope") == marker, rule)
        for marker, rule in TEMPLATE_BANK_RULES.items()
    ]
    conditions = build_where_clause(REPORT_COLUMNS)
    script = F.concat_ws(
        "",
        F.lit(f"select * from {validate_table_name(table)} where "),
        conditions,
        *bank_rules,
    )
    return _with_script(aggregates, mapping, TEMPLATE, script)


def with_medium_scripts(
    aggregates: DataFrame,
    mapping: DataFrame,
    country_groups: DataFrame,
    table: str = POSITION_TABLE,
) -> DataFrame:
    """Add ``sql_query``: the :func:`formula_script` of a medium aggregate; null if the equation is malformed."""
    formulas = build_medium_formulas(aggregates, mapping, country_groups)
    return aggregates.join(
        formulas.select(NAME, formula_script(table).alias("sql_query")), NAME, "left"
    )


def formula_script(table: str = POSITION_TABLE) -> Column:
    """Render Spark SQL that computes the ``value`` of each row's ``formula`` in one scan of the positions in ``table``.

    Each term is a conditional sum with its bank groups and countries inlined. Division by zero yields null.
    """
    factors = F.col("formula.factors")
    rule = F.col("formula.rule")
    source_table = F.lit(validate_table_name(table))
    terms = F.flatten(factors["terms"])
    sheets = F.array_distinct(F.flatten(F.array_compact(terms["allowed"][SHEET])))
    sheet_predicate = F.when(
        F.size(sheets) > 0, _render_or_group(_BARE_VALUE_SQL[SHEET], sheets)
    ).otherwise("FALSE")

    def render_factor_reference(factor: Column, index: Column) -> Column:
        operator = factor["operator"]
        template = (
            F.when(index == 0, "f%2$d")
            .when(operator == "/", "/ nullif(f%2$d, 0)")
            .otherwise("%s f%d")
        )
        return F.printf(template, operator, index + 1)

    def render_factor_definition(factor: Column, index: Column) -> Column:
        template = F.when(rule == MEDIUM, "    CAST(%s AS DOUBLE) AS f%d").otherwise(
            "    %s AS f%d"
        )
        return F.printf(
            template,
            F.array_join(F.transform(factor["terms"], render_weighted_term), ""),
            index + 1,
        )

    def render_weighted_term(term: Column, index: Column) -> Column:
        sign = F.when(term["weight"] < 0, " - ").when(index > 0, " + ")
        coefficient = F.when(
            F.abs(term["weight"]) != 1,
            F.concat(F.abs(term["weight"]).cast("string"), F.lit(" * ")),
        )
        sum_sql = f"SUM({AMOUNT}) FILTER (WHERE %s)"
        # A simple aggregate with no amounts is null on its own, but counts as 0 within a larger formula.
        template = F.when(rule == SIMPLE, sum_sql).otherwise(f"coalesce({sum_sql}, 0)")
        return F.concat_ws(
            "", sign, coefficient, F.printf(template, _render_term_condition(term))
        )

    script = F.format_string(
        "SELECT %s AS value\nFROM (\n  SELECT\n%s\n  FROM %s\n  WHERE %s\n) AS factors;",
        F.array_join(F.transform(factors, render_factor_reference), " "),
        F.array_join(F.transform(factors, render_factor_definition), ",\n"),
        source_table,
        sheet_predicate,
    )
    return escape_backslashes(script)


def _render_term_condition(term: Column) -> Column:
    """Render a term's filter condition. Unmapped codes and unknown country groups match no positions."""
    dimension_predicates = [
        _render_or_group(column_sql, term["allowed"][column])
        for column, column_sql in _BARE_VALUE_SQL.items()
    ]
    bank_predicate = F.when(
        term["scope"] != ALL_BANKS,
        _render_or_group("bank_group", scope_to_bank_groups(term["scope"])),
    )
    country_predicate = F.concat(
        F.lit("country IN ("), build_literal_list(term["countries"]), F.lit(")")
    )
    selects_nothing = F.isnull(term["allowed"]) | (F.array_size(term["countries"]) == 0)
    return F.when(selects_nothing, "FALSE").otherwise(
        F.concat_ws(" AND ", *dimension_predicates, bank_predicate, country_predicate)
    )


def _render_or_group(column_sql: str, values: Column) -> Column:
    def render_comparison(value: Column) -> Column:
        return F.when(value == NULL_SENTINEL, " IS NULL").otherwise(
            F.concat(F.lit(" = "), quote_text(value, "'"))
        )

    comparisons = F.array_join(
        F.transform(F.sort_array(values), render_comparison), f" OR {column_sql}"
    )
    return F.concat(F.lit(f"({column_sql}"), comparisons, F.lit(")"))
