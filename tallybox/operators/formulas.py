"""Intermediate representation of scripts: equations with their codes resolved through a mapping.

A ``formula`` has a ``rule`` (``simple``, ``nested`` or ``medium``) and ``factors``, each with its preceding
``operator`` and the ``terms`` that it sums. A term applies ``weight`` to the positions that match its
``allowed`` filter, its bank-group ``scope`` and, if not null, its ``countries``. Scripts are rendered from
formulas, and a registry entry that stores a formula can be evaluated without parsing its script.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.functions.equations import MEDIUM, SIMPLE
from tallybox.operators import medium, nesting
from tallybox.operators.countries import get_distinct_memberships
from tallybox.operators.filters import TEMPLATE, build_box_filters
from tallybox.operators.keyed import null_safe_join
from tallybox.operators.simple import Selection, sum_positions, template_keys
from tallybox.vocabulary import MONEY, NAME

NESTED = "nested"


def build_simple_formulas(aggregates: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build the ``formula`` for each simple aggregate with at least one mapped code."""
    filters = build_box_filters(
        aggregates.select(NAME, "scope", "codes"), mapping, TEMPLATE
    )
    return _assemble_formulas(
        _as_single_factor(filters).withColumn("weight", F.lit(1)), SIMPLE
    )


def build_nested_formulas(parts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build the ``formula`` for each aggregate in :func:`tallybox.operators.nesting.parts`."""
    return _assemble_formulas(_as_single_factor(_with_filters(parts, mapping)), NESTED)


def build_medium_formulas(
    aggregates: DataFrame, mapping: DataFrame, country_groups: DataFrame
) -> DataFrame:
    """Build the ``formula`` for each well-formed medium aggregate."""
    countries_by_group = (
        get_distinct_memberships(country_groups)
        .groupBy("group_name")
        .agg(F.sort_array(F.collect_list("country")).alias("listed"))
    )
    terms = null_safe_join(
        _with_filters(medium.parse_terms(aggregates), mapping),
        countries_by_group,
        ["group_name"],
        "left",
    )
    countries = F.when(F.isnotnull("group_name"), F.coalesce("listed", F.array()))
    return _assemble_formulas(
        terms.withColumns({"countries": countries, "weight": F.col("sign")}), MEDIUM
    )


def evaluate_formulas(formulas: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the result of each formula's script: ``value``, its monetary amount ``total``, and ``n_positions``.

    A position is counted once for each term that it matches.
    """
    factor_keys = [NAME, "rule", "place", "operator"]
    factors = formulas.select(
        NAME, "formula.rule", F.posexplode("formula.factors").alias("place", "factor")
    )
    factors = factors.select("*", "factor.*")
    terms = factors.select(*factor_keys, F.inline("terms")).filter(
        F.isnotnull("allowed")
    )
    weighted_amounts = (
        Selection(terms)
        .matches(sum_positions(positions, *template_keys(), "country"), detailed=True)
        .filter("countries IS NULL OR array_contains(countries, country)")
        .select(
            *factor_keys,
            "n_positions",
            (F.col("total") * F.col("weight")).cast(MONEY).alias("total"),
        )
    )
    factor_totals = (
        weighted_amounts.unionByName(
            factors.select(factor_keys), allowMissingColumns=True
        )
        .groupBy(factor_keys)
        .agg(
            F.zeroifnull(F.sum("n_positions")).alias("n_positions"),
            F.sum("total").alias("total"),
        )
        .withColumn("value", F.zeroifnull("total").cast("double"))
    )
    formula_value = medium.evaluate_factors(
        F.sort_array(F.collect_list(F.struct("place", "operator", "value")))
    )
    rule, total = F.col("rule"), F.sum("total")
    return (
        factor_totals.groupBy(NAME, "rule")
        .agg(
            F.sum("n_positions").alias("n_positions"),
            _by_rule(
                rule, total, F.zeroifnull(total), formula_value.try_cast(MONEY)
            ).alias("total"),
            _by_rule(rule, total.cast("double"), formula_value, formula_value).alias(
                "value"
            ),
        )
        .drop("rule")
    )


def _by_rule(
    rule: Column, if_simple: Column, if_nested: Column, if_medium: Column
) -> Column:
    return (
        F.when(rule == SIMPLE, if_simple)
        .when(rule == NESTED, if_nested)
        .otherwise(if_medium)
    )


def _with_filters(terms: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the filter built from each term's ``codes``, or null if none of them is mapped."""
    code_sets = terms.select("codes").distinct().withColumn("code_set", F.col("codes"))
    filters = build_box_filters(code_sets, mapping, TEMPLATE).withColumnRenamed(
        "code_set", "codes"
    )
    return null_safe_join(terms, filters, ["codes"], "left")


def _as_single_factor(terms: DataFrame) -> DataFrame:
    return terms.selectExpr(
        "*", "0 AS place", "'+' AS operator", "CAST(NULL AS array<string>) AS countries"
    )


def _assemble_formulas(terms: DataFrame, rule: str) -> DataFrame:
    # Sort all arrays so that identical definitions produce identical formulas and scripts.
    allowed = F.when(
        F.isnotnull("allowed"),
        TEMPLATE.struct(lambda column: f"sort_array(allowed.{column})"),
    )
    weight = F.col("weight").cast(nesting.PATH_COUNT_TYPE).alias("weight")
    term = F.struct(weight, "scope", "countries", allowed.alias("allowed"))
    factors = terms.groupBy(NAME, "place", "operator").agg(
        F.sort_array(F.collect_list(term), asc=False).alias("terms")
    )
    ordered_factors = F.sort_array(
        F.collect_list(F.struct("place", F.struct("operator", "terms").alias("factor")))
    )["factor"]
    return factors.groupBy(NAME).agg(
        F.struct(F.lit(rule).alias("rule"), ordered_factors.alias("factors")).alias(
            "formula"
        )
    )
