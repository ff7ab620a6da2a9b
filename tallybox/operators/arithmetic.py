"""Evaluate arbitrarily nested equations as plain arithmetic over the reported totals per box code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybox.functions.arithmetic import (
    exact_value,
    is_native_formula,
    evaluate_native,
)
from tallybox.functions.equations import (
    extract_bank_scope,
    bank_group_to_marker,
    scope_includes,
)
from tallybox.functions.grammar import to_formula, is_expression, extract_scoped_codes
from tallybox.operators.countries import get_distinct_memberships
from tallybox.operators.keyed import null_safe_join
from tallybox.operators.simple import roll_up_cells, sum_positions, total_where
from tallybox.session import checkpoint
from tallybox.vocabulary import BOX, NAME


def box_totals(positions: DataFrame, country_groups: DataFrame) -> DataFrame:
    """Sum positions by box, bank-group ``marker`` and set of country groups (``member_of``)."""
    group_names = F.sort_array(F.collect_list("group_name"))
    memberships = (
        get_distinct_memberships(country_groups)
        .groupBy("country")
        .agg(group_names.alias("member_of"))
    )
    country_totals = sum_positions(
        positions,
        BOX,
        bank_group_to_marker(F.col("bank_group")).alias("marker"),
        "country",
    )
    member_of = F.coalesce("member_of", F.array()).alias("member_of")
    return roll_up_cells(
        null_safe_join(country_totals, memberships, ["country"], "left"),
        BOX,
        "marker",
        member_of,
    )


def values(
    aggregates: DataFrame, positions: DataFrame, country_groups: DataFrame
) -> DataFrame:
    """Compute each equation's ``value``, with a status of ``OK``, ``DIV_ZERO`` or ``INVALID``."""
    is_valid = is_expression("equation")
    occurrences = aggregates.select(
        NAME,
        extract_bank_scope("equation").alias("scope"),
        F.posexplode(F.when(is_valid, extract_scoped_codes("equation"))).alias(
            "place", "code"
        ),
    ).select(NAME, "scope", "place", "code.*")
    in_scope = scope_includes(F.col("scope"), F.col("marker")) & (
        F.size(F.array_except("groups", "member_of")) == 0
    )
    operands = (
        occurrences.join(box_totals(positions, country_groups), BOX, "left")
        .groupBy(NAME, "place")
        .agg(total_where(in_scope).alias("total"))
        .groupBy(NAME)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias(
                "operands"
            )
        )
    )
    formulas = aggregates.select(
        NAME, F.when(is_valid, to_formula("equation")).alias("formula")
    )
    formulas = checkpoint(formulas.join(operands, NAME, "left"))
    formula_col = F.col("formula")
    native_results = formulas.filter(
        formula_col.isNull() | is_native_formula(formula_col)
    ).withColumn("value", evaluate_native(formula_col, F.col("operands")))
    compound_results = formulas.filter(~is_native_formula(formula_col)).withColumn(
        "value", exact_value(formula_col, "operands")
    )
    status = (
        F.when(formula_col.isNull(), "INVALID")
        .when(F.isnull("value"), "DIV_ZERO")
        .otherwise("OK")
    )
    return native_results.union(compound_results).select(
        NAME, "value", status.alias("status")
    )
