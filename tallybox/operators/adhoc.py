"""Ad hoc queries for a single user-supplied equation."""

import functools
import operator
import re

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallybox.functions.equations import (
    MEDIUM_PATTERN,
    bank_group_to_marker,
    scope_includes,
)
from tallybox.functions.text import NULL_SENTINEL, bare_value
from tallybox.operators.equations import explode_box_codes, with_codes
from tallybox.operators.filters import TEMPLATE, Signature, collect_filter
from tallybox.operators.keyed import null_safe_join
from tallybox.operators.mapping import PROFILE_SIGNATURE, without_labels
from tallybox.operators.rendering import with_template_scripts
from tallybox.operators.simple import roll_up_cells, sum_positions
from tallybox.vocabulary import BOX, DIMENSIONS, MONEY, NAME, REPORT_TABLE, SHEET

# Above this many sheets, predicate pushdown would skip almost no data.
_MAX_PUSHED_SHEETS = 50


class MediumEquationError(ValueError):
    """Raised when an equation multiplies, divides or subtracts, so summing its boxes would be wrong."""


def build_adhoc_aggregate(spark: SparkSession, equation: str) -> DataFrame:
    """Build a single-row aggregate DataFrame from a simple equation, using the equation text as its name."""
    if re.search(MEDIUM_PATTERN, equation):
        raise MediumEquationError(
            f"{equation!r} is a medium equation and is not summed"
        )
    equation_col = F.lit(equation)
    return with_codes(
        spark.range(0, 1, 1, 1).select(
            equation_col.alias(NAME), equation_col.alias("equation")
        )
    )


def build_equation_script(
    equation: str, mapping: DataFrame, report_table: str = REPORT_TABLE
) -> str | None:
    """Return SQL that selects the equation's rows from the position report, or None if no code is mapped."""
    aggregate = build_adhoc_aggregate(mapping.sparkSession, equation)
    return with_template_scripts(aggregate, mapping, report_table).first().sql_query


def equation_value(
    equation: str, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return one row with the equation's mapped code count (``n_mapped``), ``n_positions`` and ``total``."""
    aggregate = build_adhoc_aggregate(positions.sparkSession, equation).first()
    allowed = _collect_allowed_values(aggregate, mapping)
    return sum_positions(_filter_positions(aggregate, allowed, positions)).select(
        F.lit(equation).alias("equation"),
        F.lit(len(allowed[BOX])).alias("n_mapped"),
        "n_positions",
        F.col("total").cast(MONEY),
    )


def get_equation_boxes(
    equation: str, mapping: DataFrame, labels: bool = True
) -> DataFrame:
    """Return distinct mapping rows for the equation's codes. An unmapped code gets one row with ``mapped`` false."""
    aggregate = build_adhoc_aggregate(mapping.sparkSession, equation)
    mapping_rows = _get_mapping_rows(aggregate.first(), mapping)
    distinct_rows = (
        (mapping_rows if labels else without_labels(mapping_rows))
        .distinct()
        .withColumn("mapped", F.lit(True))
    )
    return (
        explode_box_codes(aggregate)
        .join(distinct_rows, BOX, "left")
        .fillna({"mapped": False})
        .select(BOX, "mapped", *DIMENSIONS)
    )


def equation_profile(
    equation: str, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Break down :func:`equation_value` into one row per ``dimension`` and ``bare_value`` of its boxes.

    Each row has the ``boxes`` with that value, its labelled ``spellings``, the dimension's distinct value
    count, and the ``n_positions`` and ``total`` that the value contributes to the result.
    """
    aggregate = build_adhoc_aggregate(positions.sparkSession, equation).first()
    keys = ["dimension", "bare_value"]

    def unpivot_dimensions(df: DataFrame, *id_columns: str) -> DataFrame:
        unpivoted = df.unpivot(
            list(id_columns), list(PROFILE_SIGNATURE.columns), "dimension", "text"
        )
        return unpivoted.withColumn("bare_value", bare_value("text"))

    boxes, spellings = (F.sort_array(F.collect_set(column)) for column in (BOX, "text"))
    grouped = unpivot_dimensions(_get_mapping_rows(aggregate, mapping), BOX).groupBy(
        keys
    )
    profile = grouped.agg(
        boxes.alias("boxes"), spellings.alias("spellings")
    ).withColumn(
        "n_distinct",
        F.count("bare_value").over(Window.partitionBy("dimension")).cast("int"),
    )
    cells = sum_positions(
        _filter_positions(
            aggregate, _collect_allowed_values(aggregate, mapping), positions
        ),
        *PROFILE_SIGNATURE.columns,
    )
    totals = roll_up_cells(unpivot_dimensions(cells, "n_positions", "total"), *keys)
    return null_safe_join(profile, totals, keys, "left").fillna({"n_positions": 0})


def _get_mapping_rows(aggregate: Row, mapping: DataFrame) -> DataFrame:
    return mapping.filter(F.col(BOX).isin(aggregate.codes)).select(BOX, *DIMENSIONS)


def _collect_allowed_values(aggregate: Row, mapping: DataFrame) -> Row:
    box_signature = Signature((BOX, *TEMPLATE.columns), ignore_labels=True)
    return (
        _get_mapping_rows(aggregate, mapping)
        .select(box_signature.of_row())
        .agg(collect_filter(box_signature))
        .first()[0]
    )


def _filter_positions(aggregate: Row, allowed: Row, positions: DataFrame) -> DataFrame:
    """Apply the filter as a predicate on the positions scan. A single filter is small enough to need no join."""
    signature = TEMPLATE.of_row()
    predicate = scope_includes(
        F.lit(aggregate.scope), bank_group_to_marker(F.col("bank_group"))
    )
    for column in TEMPLATE.columns:
        predicate &= signature[column].isin(allowed[column])
    return positions.filter(_sheet_pushdown_predicate(allowed[SHEET]) & predicate)


def _sheet_pushdown_predicate(sheets: list[str]) -> Column:
    """Build a coarse sheet filter. Unlike filtering on the extracted code, it lets Parquet skip row groups."""
    if len(sheets) > _MAX_PUSHED_SHEETS:
        return F.lit(True)
    predicates = [
        F.isnull(SHEET) if sheet == NULL_SENTINEL else F.col(SHEET).contains(sheet)
        for sheet in sheets
    ]
    return functools.reduce(operator.or_, predicates, F.lit(False))
