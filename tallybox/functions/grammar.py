"""The equation grammar, validated with regular expressions and array folds.

An expression is operands joined by ``+ - * /``. An operand is a code, a number, an expression in
``()``, ``[]`` or ``{}``, or a country context ``[CountryGroup: G(expression)]``. Bank-group markers
are allowed wherever whitespace is.

A medium equation is the flat special case: factors joined by operators, where a factor is a code,
``(sum)`` or ``[CountryGroup: G(sum)]`` and a sum is codes joined by ``+`` or ``-``.

The patterns use possessive quantifiers so that long equations cannot cause a stack overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybox.functions.equations import OPERATOR_PATTERN
from tallybox.functions.text import (
    NON_WHITESPACE,
    WHITESPACE,
    ColumnOrName,
    find_all,
    is_full_match,
)
from tallybox.vocabulary import BANK_SCOPES

# Expressions also accept legacy codes, such as AB£41 and ABU6Q.
CODE_PATTERN = "[A-Za-z£]+[0-9]+[A-Z]?"
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

_OPTIONAL_WHITESPACE = f"{WHITESPACE}*+"
_MARKER_PATTERN = f"(?<![A-Za-z0-9£])(?:{'|'.join(BANK_SCOPES)})(?![A-Za-z0-9£])"
_PADDED_OPERATOR_PATTERN = (
    f"{_OPTIONAL_WHITESPACE}{OPERATOR_PATTERN}{_OPTIONAL_WHITESPACE}"
)

# Matches the start of a country context; the only capture group is the country group name.
CONTEXT_PATTERN = rf"\[{_OPTIONAL_WHITESPACE}CountryGroup{_OPTIONAL_WHITESPACE}:{_OPTIONAL_WHITESPACE}([A-Za-z0-9]+){_OPTIONAL_WHITESPACE}\("

_OPERAND_PATTERN = rf"(?:(?:{CONTEXT_PATTERN}|[(\[{{]){_OPTIONAL_WHITESPACE})*+(?:{CODE_PATTERN}|{NUMBER_PATTERN})(?:{_OPTIONAL_WHITESPACE}[)\]}}])*+"
_SUM_PATTERN = f"{_OPTIONAL_WHITESPACE}{CODE_PATTERN}(?:{_OPTIONAL_WHITESPACE}[+-]{_OPTIONAL_WHITESPACE}{CODE_PATTERN})*+{_OPTIONAL_WHITESPACE}"
FACTOR_PATTERN = rf"(?:{CODE_PATTERN}|\({_SUM_PATTERN}\)|{CONTEXT_PATTERN}{_SUM_PATTERN}\){_OPTIONAL_WHITESPACE}\])"


def _strip_markers(equation: ColumnOrName) -> Column:
    return F.regexp_replace(equation, _MARKER_PATTERN, " ")


def _is_chain_of(item_pattern: str, equation: ColumnOrName) -> Column:
    return is_full_match(
        _strip_markers(equation),
        f"{_OPTIONAL_WHITESPACE}{item_pattern}(?:{_PADDED_OPERATOR_PATTERN}{item_pattern})*+{_OPTIONAL_WHITESPACE}",
    )


def _is_balanced(brackets: Column, pairs: list[str]) -> Column:
    """Return whether an array of single-character brackets is balanced, given the allowed ``pairs``."""

    def update_stack(stack: Column, bracket: Column) -> Column:
        closes_pair = F.concat(stack.substr(1, 1), bracket).isin(pairs)
        return F.when(closes_pair, F.substr(stack, F.lit(2))).otherwise(
            F.concat(bracket, stack)
        )

    return F.aggregate(brackets, F.lit(""), update_stack) == ""


def has_balanced_brackets(equation: ColumnOrName) -> Column:
    """Return whether all brackets form properly nested pairs."""
    return _is_balanced(find_all(equation, r"[()\[\]{}]"), ["()", "[]", "{}"])


def is_expression(equation: ColumnOrName) -> Column:
    """Return whether the equation is a well-formed expression; null for a null equation."""
    # A context must end in ")]". Encoding its "(" as "<", and any ")" before "]" as ">", lets the
    # bracket-matching check enforce this.
    encoded = F.regexp_replace(
        F.regexp_replace(_strip_markers(equation), CONTEXT_PATTERN, "[<"),
        rf"\){_OPTIONAL_WHITESPACE}\]",
        ">]",
    )
    is_balanced = _is_balanced(
        find_all(encoded, r"[()\[\]{}<>]"), ["()", "(>", "<>", "[]", "{}"]
    )
    return _is_chain_of(_OPERAND_PATTERN, equation) & is_balanced


def is_factor_chain(equation: ColumnOrName) -> Column:
    """Return whether the equation has the flat form required of medium equations."""
    return _is_chain_of(FACTOR_PATTERN, equation)


def normalize_equation(equation: ColumnOrName) -> Column:
    """Strip bank-group markers and whitespace from a well-formed equation."""
    return F.regexp_replace(equation, f"{_MARKER_PATTERN}|{WHITESPACE}+", "")


def tokenize_equation(equation: ColumnOrName) -> Column:
    """Tokenize an expression into codes, numbers, operators, brackets and context openings."""
    return find_all(
        _strip_markers(equation),
        f"{CONTEXT_PATTERN}|{CODE_PATTERN}|{NUMBER_PATTERN}|{NON_WHITESPACE}",
    )


def extract_context_group(text: ColumnOrName) -> Column:
    """Extract the country group of the first context in the text, or null if there is none."""
    return F.get(find_all(text, CONTEXT_PATTERN, 1), 0)


def extract_scoped_codes(equation: ColumnOrName) -> Column:
    """Extract an expression's codes in order, as structs of ``boxc`` and its enclosing country ``groups``."""

    def make_state(scope_stack: Column, codes: Column) -> Column:
        return F.struct(scope_stack.alias("enclosing"), codes.alias("found"))

    def consume_token(acc: Column, token: Column) -> Column:
        # One stack entry per open bracket: the country group for a context's parenthesis, otherwise null.
        scope_stack = acc["enclosing"]
        codes = acc["found"]
        pushed_stack = F.concat(scope_stack, F.array(F.lit(None)))
        code = F.struct(
            token.alias("boxc"), F.array_compact(scope_stack).alias("groups")
        )
        return (
            F.when(token.isin("(", "[", "{"), make_state(pushed_stack, codes))
            .when(
                token.isin(")", "]", "}"),
                make_state(F.slice(scope_stack, 1, F.size(scope_stack) - 1), codes),
            )
            .when(
                token.endswith("("),
                make_state(
                    F.array_append(pushed_stack, extract_context_group(token)), codes
                ),
            )
            .when(
                is_full_match(token, CODE_PATTERN),
                make_state(scope_stack, F.concat(codes, F.array(code))),
            )
            .otherwise(acc)
        )

    initial_state = make_state(
        F.array().cast("array<string>"),
        F.array().cast("array<struct<boxc:string,groups:array<string>>>"),
    )
    return F.aggregate(tokenize_equation(equation), initial_state, consume_token)[
        "found"
    ]


def to_formula(equation: ColumnOrName) -> Column:
    """Convert an expression to a formula with a ``?`` placeholder per code and parentheses as the only brackets."""
    formula = F.regexp_replace(
        F.regexp_replace(normalize_equation(equation), CONTEXT_PATTERN, "[("),
        CODE_PATTERN,
        "?",
    )
    return F.translate(formula, "[]{}", "()()")
