"""Evaluation of formulas with a ``?`` placeholder for each operand.

Nearly all formulas are sums, or products and quotients of sums. These are evaluated with native Spark
functions: the sums exactly, the rest in doubles, where cancellation errors can no longer occur. However,
neither doubles nor fixed-scale decimals can determine whether a divisor such as ``(A / 3 * 3 - A)`` is
zero, and Spark has no rational type. The remaining formulas therefore fall back to a Python UDF.
"""

import math
import re
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallybox.functions.text import find_all, is_full_match
from tallybox.session import pickle_module_by_value
from tallybox.vocabulary import MONEY

pickle_module_by_value(__name__)

_SUM_PATTERN = r"\?(?:[+-]\?)*+"
# Longer literals or chains could overflow or underflow an intermediate double even if the result is in range.
_FACTOR_PATTERN = rf"(?:\?|[0-9]{{1,18}}+(?:\.[0-9]{{1,18}}+)?+|\({_SUM_PATTERN}\)|\(\({_SUM_PATTERN}\)\))"
_PRODUCT_PATTERN = rf"{_FACTOR_PATTERN}(?:[*/]{_FACTOR_PATTERN}){{0,7}}+"
_SINGLE_SUM_PATTERN = rf"{_SUM_PATTERN}|[?+()]++"


def is_native_formula(formula: Column) -> Column:
    """Return whether :func:`evaluate_native` supports the formula."""
    return is_full_match(formula, f"{_SINGLE_SUM_PATTERN}|{_PRODUCT_PATTERN}")


def evaluate_native(formula: Column, operands: Column) -> Column:
    """Evaluate a formula accepted by :func:`is_native_formula`, returning null on division by zero."""
    parenthesized = F.concat(F.lit("("), F.translate(formula, "()", ""), F.lit(")"))
    factor_chain = F.concat(
        F.lit("*"),
        F.when(is_full_match(formula, _SINGLE_SUM_PATTERN), parenthesized).otherwise(
            formula
        ),
    )

    def make_state(n_used: Column, product: Column) -> Column:
        return F.struct(n_used.alias("n_used"), product.alias("product"))

    def apply_factor(acc: Column, factor: Column) -> Column:
        factor_text = F.substr(factor, F.lit(2))
        placeholders = find_all(factor_text, r"-?\?")
        amounts = F.slice(operands, acc["n_used"] + 1, F.size(placeholders))
        signed_amounts = F.zip_with(
            placeholders,
            amounts,
            lambda placeholder, amount: F.when(placeholder == "?", amount).otherwise(
                -amount
            ),
        )
        total = F.aggregate(
            signed_amounts,
            F.lit(0).cast(MONEY),
            lambda subtotal, amount: (subtotal + amount).cast(MONEY),
        )
        value = F.when(F.size(placeholders) > 0, total.cast("double")).otherwise(
            factor_text.cast("double")
        )
        product = acc["product"]
        product = F.when(factor.startswith("*"), product * value).otherwise(
            F.try_divide(product, value)
        )
        return make_state(acc["n_used"] + F.size(placeholders), product)

    factors = find_all(factor_chain, f"[*/]{_FACTOR_PATTERN}")
    # Adding zero normalizes -0.0 to 0.0.
    return F.aggregate(
        factors,
        make_state(F.lit(0), F.lit(1.0)),
        apply_factor,
        lambda acc: acc["product"] + 0.0,
    )


def evaluate(formula: str, operands: Iterable[Decimal]) -> float | None:
    """Evaluate a well-formed formula with one operand per ``?``, returning None on division by zero."""
    operand_iter = iter(operands)
    stack = []
    total, term, operator = 0, 0, "+"
    for token in re.findall(r"[0-9.]+|.", formula):
        if token in "+-*/":
            operator = token
            continue
        if token == "(":
            stack.append((total, term, operator))
            total, term, operator = 0, 0, "+"
            continue
        if token == ")":
            value = total + term
            total, term, operator = stack.pop()
        else:
            value = Fraction(next(operand_iter) if token == "?" else Decimal(token))
        if operator in "+-":
            total = total + term
            term = value if operator == "+" else -value
        elif operator == "*":
            term *= value
        elif value:
            term /= value
        else:
            return None
    try:
        return float(total + term)
    except OverflowError:
        return math.inf if total + term > 0 else -math.inf


@F.arrow_udf(DoubleType())
def exact_value(formulas: pa.Array, operands: pa.Array) -> pa.Array:
    """Apply :func:`evaluate` to each row's formula and operands."""
    rows = zip(formulas.to_pylist(), operands.to_pylist(), strict=True)
    return pa.array(
        [evaluate(formula, values or ()) for formula, values in rows], pa.float64()
    )
