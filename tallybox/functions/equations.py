"""Column expressions that extract metadata from equation text, whether or not it is well-formed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybox.functions.text import ColumnOrName, find_all, has_match
from tallybox.vocabulary import ALL_BANKS, BANK_SCOPES

SIMPLE = "simple"
MEDIUM = "medium"

# Patterns for a box code, any operator, and the operators that classify an equation as medium,
# followed by the execution order recorded with a parsed equation.
BOX_CODE_PATTERN = "[A-Za-z]+[0-9]+"
OPERATOR_PATTERN = r"[+\-*/]"
MEDIUM_PATTERN = "[*/-]"
EXECUTION_ORDER = "summation"


def box_codes(equation: ColumnOrName) -> Column:
    """Extract all box codes in order, including duplicates. A null equation yields an empty array."""
    return find_all(F.coalesce(equation, F.lit("")), BOX_CODE_PATTERN)


def extract_distinct_codes(equation: ColumnOrName) -> Column:
    """Extract the distinct box codes in order of first appearance."""
    return F.array_distinct(box_codes(equation))


def sorted_distinct(values: ColumnOrName) -> Column:
    """Deduplicate and sort an array so that equal sets produce equal arrays."""
    return F.sort_array(F.array_distinct(values))


def parse_equation(equation: Column) -> Column:
    """Parse an equation into the struct used by the registry and the JSON batches."""
    return F.struct(
        equation.alias("original_equation"),
        sorted_distinct(
            find_all(F.coalesce(equation, F.lit("")), OPERATOR_PATTERN)
        ).alias("operators"),
        box_codes(equation).alias("box_codes"),
        F.lit(EXECUTION_ORDER).alias("execution_order"),
    )


def is_medium(equation: ColumnOrName) -> Column:
    """Return whether the equation multiplies, divides or subtracts; null for a null equation."""
    return has_match(equation, MEDIUM_PATTERN)


def classify_equation(equation: ColumnOrName) -> Column:
    """Classify an equation as ``medium`` or ``simple``; null for a null equation."""
    return F.when(is_medium(equation), MEDIUM).when(F.isnotnull(equation), SIMPLE)


def has_brackets(equation: ColumnOrName) -> Column:
    """Return whether the equation contains a bracket of any kind."""
    return has_match(equation, r"[()\[\]{}]")


def extract_bracket_content(equation: Column) -> Column:
    """Extract the text between the first opening and last closing bracket, falling back to the whole equation."""
    content = F.get(find_all(equation, r"(?s)[(\[{](.*)[)\]}]", 1), 0)
    return F.coalesce(F.trim(content), equation)


def extract_bank_scope(equation: ColumnOrName) -> Column:
    """Extract the bank-group marker that applies to an equation, defaulting to ``ALL``."""
    markers = [
        F.when(F.contains(equation, F.lit(marker)), marker) for marker in BANK_SCOPES
    ]
    return F.coalesce(*markers, F.lit(ALL_BANKS))


def scope_to_bank_groups(scope: Column) -> Column:
    """Return the bank groups included in a scope; an empty array means all banks."""
    cases = [
        F.when(scope == marker, F.lit(list(groups)))
        for marker, groups in BANK_SCOPES.items()
    ]
    return F.coalesce(*cases, F.array())


def bank_group_to_marker(bank_group: Column) -> Column:
    """Return the marker for a bank group, or null if only unmarked equations include the group."""
    return F.coalesce(
        *[
            F.when(bank_group.isin(*groups), marker)
            for marker, groups in BANK_SCOPES.items()
        ]
    )


def scope_includes(scope: Column, marker: Column) -> Column:
    """Return whether an equation's ``scope`` includes positions whose bank group has ``marker``."""
    return (scope == ALL_BANKS) | scope.eqNullSafe(marker)
