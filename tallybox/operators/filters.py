"""Position filters derived from box mappings.

A *filter* defines a set of allowed values for each of several columns, and a position matches if all of its
values are allowed: OR within a column, AND across columns. A filter is a row with an ``allowed`` struct
of arrays, where a null array allows any value. A position is a row with a ``signature`` struct of the
same fields. Both encode null values as :data:`~tallybox.functions.text.NULL_SENTINEL`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.functions.text import NULL_SENTINEL, dimension_code_sql, sentinel_to_null
from tallybox.vocabulary import BOX, SHEET


@dataclass(frozen=True)
class Signature:
    """The columns used to match boxes to positions, in evaluation order."""

    columns: tuple[str, ...]
    ignore_labels: bool

    def of_row(self) -> Column:
        """Build the ``signature`` struct for a mapping row or position."""
        return self.struct(self._compared).alias("signature")

    def struct(self, field_sql: Callable[[str], str]) -> Column:
        """Build a struct with one field per column, using the SQL expression returned by ``field_sql``."""
        return F.expr(
            f"struct({', '.join(f'{field_sql(column)} AS {column}' for column in self.columns)})"
        )

    def _compared(self, column: str) -> str:
        value_sql = (
            dimension_code_sql(column)
            if self.ignore_labels and column != BOX
            else column
        )
        return f"coalesce({value_sql}, '{NULL_SENTINEL}')"


# The report template compares nine codes without labels; published scripts compare all columns verbatim.
# The columns that vary most within a sheet come first, so that mismatches short-circuit early.
TEMPLATE = Signature(
    ("mcy", "cps", "cud", "rpr", "rcp", "met", "mcb", "bas", SHEET), ignore_labels=True
)
FULL = Signature(
    ("row_map", "col", BOX, *TEMPLATE.columns, "z", "tya"), ignore_labels=False
)
FULL_WITHOUT_LABELS = Signature(FULL.columns, ignore_labels=True)

# Two hashes (128 bits combined) that replace the full signature in large shuffles.
DIGEST_COLUMNS = ("_digest", "_second_digest")


def compute_digest(signature: Column) -> list[Column]:
    """Hash a signature into the :data:`DIGEST_COLUMNS`."""
    return [F.xxhash64(F.lit(name), signature).alias(name) for name in DIGEST_COLUMNS]


def get_box_signatures(mapping: DataFrame, signature: Signature) -> DataFrame:
    """Return the distinct ``signature`` values of each mapped box."""
    return mapping.filter(F.isnotnull(BOX)).select(BOX, signature.of_row()).distinct()


def collect_filter(signature: Signature) -> Column:
    """Return an aggregate expression that collects a group's ``signature`` values into a filter."""
    return signature.struct(lambda column: f"collect_set(signature.{column})").alias(
        "allowed"
    )


def build_box_filters(
    df: DataFrame, mapping: DataFrame, signature: Signature
) -> DataFrame:
    """Replace each row's ``codes`` with the filter built from their mapping rows.

    The remaining columns must form a unique key. Rows with no mapped codes are dropped.
    Allowed values are deduplicated per column, regardless of the number of mapping rows.
    """
    keys = [column for column in df.columns if column != "codes"]
    exploded = df.select(*keys, F.explode("codes").alias(BOX))
    return (
        exploded.join(get_box_signatures(mapping, signature), BOX)
        .groupBy(*keys)
        .agg(collect_filter(signature))
    )


def get_filter_columns(filters: DataFrame) -> list[str]:
    """Return the names of the columns that the filters can restrict."""
    return filters.schema["allowed"].dataType.names


def explode_allowed_values(filters: DataFrame, *keys: str) -> DataFrame:
    """Unpivot filters to one row per filter and ``column_name``, with the allowed ``values``."""
    struct_exprs = [
        f"struct('{column}' AS column_name, allowed.{column} AS values)"
        for column in get_filter_columns(filters)
    ]
    return filters.selectExpr(*keys, f"inline(array({', '.join(struct_exprs)}))")


def diff_filter_values(first: DataFrame, second: DataFrame, *keys: str) -> DataFrame:
    """Return the symmetric difference of the values of filters joined on ``keys``; ``in_first`` marks the side."""
    joined = first.selectExpr(*keys, "allowed AS first").join(
        second.select(*keys, "allowed"), list(keys), "full"
    )
    struct_exprs = [
        f"struct('{column}' AS column_name, first.{column} AS ours, allowed.{column} AS theirs)"
        for column in get_filter_columns(first)
    ]
    first_values = F.coalesce("ours", F.array())
    second_values = F.coalesce("theirs", F.array())
    diff_by_side = F.create_map(
        F.lit(True),
        F.array_except(first_values, second_values),
        F.lit(False),
        F.array_except(second_values, first_values),
    )
    return (
        joined.selectExpr(*keys, f"inline(array({', '.join(struct_exprs)}))")
        .filter(first_values != second_values)
        .select(
            *keys, "column_name", F.explode(diff_by_side).alias("in_first", "values")
        )
        .select(*keys, "column_name", "in_first", F.explode("values").alias("value"))
        .withColumn("value", sentinel_to_null("value"))
    )
