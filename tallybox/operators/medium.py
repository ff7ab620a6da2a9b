"""Medium aggregates: differences, products and quotients of sums, optionally restricted to a country group.

``aggregates`` has the columns ``aggregate_name`` and ``equation``. A factor's added codes and its
subtracted codes each form one *term*, which selects positions in the same way as a simple aggregate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybox.functions.equations import (
    OPERATOR_PATTERN,
    extract_bank_scope,
    scope_includes,
)
from tallybox.functions.grammar import (
    CODE_PATTERN,
    CONTEXT_PATTERN,
    FACTOR_PATTERN,
    normalize_equation,
    extract_context_group,
    is_factor_chain,
)
from tallybox.functions.text import find_all
from tallybox.operators.countries import get_distinct_memberships
from tallybox.operators.filters import TEMPLATE, build_box_filters
from tallybox.operators.keyed import null_safe_join
from tallybox.operators.matching import DIGEST_KEY, FilterMatcher
from tallybox.operators.simple import roll_up_cells, sum_positions, template_keys
from tallybox.vocabulary import AMOUNT, BOX, MONEY, NAME, PERIOD


def _negative_sign_if(condition: Column) -> Column:
    return F.when(condition, -1).otherwise(1)


def parse_factors(aggregates: DataFrame) -> DataFrame:
    """Parse each well-formed equation into factors with an index (``place``), preceding ``operator`` and ``group_name``.

    ``signed_codes`` lists the factor's codes in order, with subtracted codes prefixed by a minus sign.
    """
    factor_chain = F.when(
        is_factor_chain("equation"),
        F.concat(F.lit("+"), normalize_equation("equation")),
    )
    raw_factors = aggregates.select(
        NAME,
        extract_bank_scope("equation").alias("scope"),
        F.posexplode(find_all(factor_chain, OPERATOR_PATTERN + FACTOR_PATTERN)).alias(
            "place", "text"
        ),
    )
    inner_sum = F.regexp_replace(F.substr("text", F.lit(2)), CONTEXT_PATTERN, "")
    return raw_factors.select(
        NAME,
        "scope",
        "place",
        F.substring("text", 1, 1).alias("operator"),
        extract_context_group("text").alias("group_name"),
        find_all(inner_sum, f"-?{CODE_PATTERN}").alias("signed_codes"),
    )


def parse_terms(aggregates: DataFrame) -> DataFrame:
    """Split each factor from :func:`parse_factors` into one term per ``sign``, with its distinct ``codes``."""
    added = F.filter("signed_codes", lambda code: ~code.startswith("-"))
    subtracted = F.transform(
        F.array_except("signed_codes", added), lambda code: F.substr(code, F.lit(2))
    )
    codes_by_sign = F.create_map(
        F.lit(1), F.array_distinct(added), F.lit(-1), subtracted
    )
    terms = parse_factors(aggregates).select(
        "*", F.explode(codes_by_sign).alias("sign", "codes")
    )
    return terms.filter(F.size("codes") > 0).drop("signed_codes")


def decompose(aggregates: DataFrame) -> DataFrame:
    """Return one row per code with its addend and factor numbers, signs and exponent."""
    codes = parse_factors(aggregates).select(
        "*", F.posexplode("signed_codes").alias("index", "code")
    )
    running_window = (
        Window.partitionBy(NAME)
        .orderBy("place", "index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_addend_start = F.col("operator").isin("+", "-") & (F.col("index") == 0)
    addend_start = F.last(
        F.when(is_addend_start, F.struct("place", "operator")), ignorenulls=True
    ).over(running_window)
    return codes.withColumn("opening", addend_start).select(
        NAME,
        F.row_number().over(running_window).alias("code_no"),
        F.replace("code", F.lit("-")).alias(BOX),
        F.count_if(is_addend_start).over(running_window).cast("int").alias("addend_no"),
        _negative_sign_if(F.col("opening.operator") == "-").alias("addend_sign"),
        (F.col("place") - F.col("opening.place") + 1).alias("factor_no"),
        _negative_sign_if(F.col("operator") == "/").alias("exponent"),
        _negative_sign_if(F.col("code").startswith("-")).alias("code_sign"),
        F.col("group_name").alias("country_group"),
    )


def values(
    aggregates: DataFrame,
    mapping: DataFrame,
    positions: DataFrame,
    country_groups: DataFrame,
) -> DataFrame:
    """Compute each aggregate's ``value``, with a status of ``OK``, ``DIV_ZERO`` or ``INVALID``."""
    results = _evaluate(
        parse_factors(aggregates),
        _compute_contributions(aggregates, mapping, positions, country_groups),
    )
    status = (
        F.when(F.isnotnull("value"), "OK")
        .when(is_factor_chain("equation"), "DIV_ZERO")
        .otherwise("INVALID")
    )
    return aggregates.join(results, NAME, "left").select(
        NAME, "value", status.alias("status")
    )


def evaluate_by_period(
    aggregates: DataFrame,
    mapping: DataFrame,
    positions: DataFrame,
    country_groups: DataFrame,
) -> DataFrame:
    """Compute each well-formed aggregate's ``value`` per reported period. Division by zero yields null."""
    periods = positions.select(PERIOD).distinct().agg(F.collect_list(PERIOD)).scalar()
    period_factors = parse_factors(aggregates).withColumn(PERIOD, F.explode(periods))
    dated_positions = positions.filter(F.isnotnull(PERIOD))
    return _evaluate(
        period_factors,
        _compute_contributions(
            aggregates, mapping, dated_positions, country_groups, PERIOD
        ),
        PERIOD,
    )


def _compute_contributions(
    aggregates: DataFrame,
    mapping: DataFrame,
    positions: DataFrame,
    country_groups: DataFrame,
    *group_cols: str,
) -> DataFrame:
    """Compute the signed ``amount`` that each cell of pre-aggregated positions contributes to each factor.

    Only terms restricted to a country group are joined to per-country cells. There are nearly as many of those
    cells as positions, so terms are matched against distinct signatures and cells carry only a digest.
    """
    matcher = FilterMatcher(
        build_box_filters(parse_terms(aggregates), mapping, TEMPLATE)
    )
    digest_rows, term_matches = matcher.digested(
        positions.select(*template_keys(), "country", *group_cols, AMOUNT)
    )

    def match_terms(cells: DataFrame, term_filter: Column) -> DataFrame:
        return matcher.match_digested(cells, term_matches.filter(term_filter)).filter(
            scope_includes(F.col("scope"), F.col("marker"))
        )

    country_cells = sum_positions(
        digest_rows, *DIGEST_KEY, "marker", "country", *group_cols
    )
    unrestricted_matches = match_terms(
        roll_up_cells(country_cells, *DIGEST_KEY, "marker", *group_cols),
        F.isnull("group_name"),
    )
    # A plain join would push a not-null filter down to the scan, preventing shuffle reuse between the two branches.
    group_matches = null_safe_join(
        match_terms(country_cells, F.isnotnull("group_name")),
        get_distinct_memberships(country_groups),
        ["group_name", "country"],
    )
    columns = (
        NAME,
        *group_cols,
        "place",
        "operator",
        (F.col("total") * F.col("sign")).cast(MONEY).alias("amount"),
    )
    return unrestricted_matches.select(*columns).union(group_matches.select(*columns))


def _evaluate(
    factors: DataFrame, contributions: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum each factor in decimal arithmetic so that zero totals are exact, then evaluate the factors in order."""
    factor_keys = [NAME, *group_cols, "place", "operator"]
    zeros = factors.select(*factor_keys, F.lit(0).cast(MONEY).alias("amount"))
    return (
        contributions.unionByName(zeros)
        .groupBy(*factor_keys)
        .agg(F.sum("amount").cast("double").alias("value"))
        .groupBy(NAME, *group_cols)
        .agg(
            evaluate_factors(
                F.sort_array(F.collect_list(F.struct("place", "operator", "value")))
            ).alias("value")
        )
    )


def evaluate_factors(sorted_factors: Column) -> Column:
    """Evaluate an array of (``operator``, ``value``) structs with standard precedence. Division by zero yields null."""

    def make_state(subtotal: Column, product: Column) -> Column:
        return F.struct(subtotal.alias("finished"), product.alias("product"))

    def apply_factor(acc: Column, factor: Column) -> Column:
        subtotal = acc["finished"]
        product = acc["product"]
        operator = factor["operator"]
        value = factor["value"]
        return (
            F.when(operator == "*", make_state(subtotal, product * value))
            .when(operator == "/", make_state(subtotal, F.try_divide(product, value)))
            .otherwise(
                make_state(
                    subtotal + product, _negative_sign_if(operator == "-") * value
                )
            )
        )

    return F.aggregate(
        sorted_factors,
        make_state(F.lit(0.0), F.lit(0.0)),
        apply_factor,
        lambda acc: acc["finished"] + acc["product"],
    )
