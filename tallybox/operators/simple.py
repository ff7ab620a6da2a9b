"""Compute the values of simple aggregates.

``aggregates`` has the columns ``aggregate_name``, ``codes`` and ``scope``. Positions are pre-aggregated into
*cells* (one row per grouping key), so a heavily reported box contributes only a few rows to the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.functions.equations import bank_group_to_marker, scope_includes
from tallybox.functions.text import ColumnOrName
from tallybox.operators.equations import explode_box_codes
from tallybox.operators.filters import (
    FULL,
    FULL_WITHOUT_LABELS,
    TEMPLATE,
    build_box_filters,
    get_box_signatures,
)
from tallybox.operators.keyed import null_safe_join
from tallybox.operators.matching import FilterMatcher
from tallybox.vocabulary import AMOUNT, BOX, NAME, SHEET


def sum_positions(
    positions: DataFrame, *group_cols: ColumnOrName, further: Sequence[Column] = ()
) -> DataFrame:
    """Group positions into cells with ``n_positions``, ``total`` and any extra aggregations in ``further``."""
    return positions.groupBy(*group_cols).agg(
        F.count("*").alias("n_positions"), F.sum(AMOUNT).alias("total"), *further
    )


def roll_up_cells(
    cells: DataFrame, *group_cols: ColumnOrName, further: Sequence[Column] = ()
) -> DataFrame:
    """Re-aggregate cells to the coarser grain given by ``group_cols``."""
    return cells.groupBy(*group_cols).agg(
        F.sum("n_positions").alias("n_positions"),
        F.sum("total").alias("total"),
        *further,
    )


def total_where(condition: Column) -> Column:
    """Return an expression that sums ``total`` where ``condition`` is true, defaulting to 0."""
    return F.zeroifnull(F.sum(F.when(condition, F.col("total"))))


def template_keys() -> list[Column]:
    """Return a position's template matching keys: its ``signature`` and bank-group ``marker``."""
    return [
        TEMPLATE.of_row(),
        bank_group_to_marker(F.col("bank_group")).alias("marker"),
    ]


class Selection:
    """Matches positions to aggregates using the report template and each aggregate's bank-group ``scope``."""

    def __init__(self, filters: DataFrame):
        self._matcher = FilterMatcher(filters)

    @classmethod
    def of(
        cls, aggregates: DataFrame, mapping: DataFrame, *extra_keys: str
    ) -> "Selection":
        """Build a selection from a mapping. ``extra_keys`` are columns that distinguish an aggregate's rows."""
        return cls(
            build_box_filters(
                aggregates.select(NAME, *extra_keys, "scope", "codes"),
                mapping,
                TEMPLATE,
            )
        )

    def matches(self, df: DataFrame, detailed: bool = False) -> DataFrame:
        """Join each aggregate to the rows whose :func:`template_keys` match it; see :meth:`FilterMatcher.match`."""
        return self._matcher.match(df, detailed).filter(
            scope_includes(F.col("scope"), F.col("marker"))
        )


def compute_totals(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame, *group_cols: str
) -> DataFrame:
    """Return ``n_positions`` and ``total`` per matched aggregate, grouped by the given position columns."""
    cells = sum_positions(positions, *template_keys(), *group_cols)
    return roll_up_cells(
        Selection.of(aggregates, mapping).matches(cells, detailed=bool(group_cols)),
        NAME,
        *group_cols,
    )


def values(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return each aggregate's total, unmapped box codes and completeness status."""
    unmapped = (
        null_safe_join(
            explode_box_codes(aggregates),
            mapping.select(BOX).distinct(),
            [BOX],
            "left_anti",
        )
        .groupBy(NAME)
        .agg(F.sort_array(F.collect_list(BOX)).alias("missing_boxes"))
    )
    missing_boxes = F.coalesce("missing_boxes", F.array())
    status = (
        F.when(F.size(missing_boxes) == F.col("n_codes"), "UNMAPPED")
        .when(F.col("n_positions").isNull(), "NO_FACTS")
        .when(F.size(missing_boxes) > 0, "PARTIAL")
        .otherwise("OK")
    )
    return (
        aggregates.select(NAME, F.size("codes").alias("n_codes"))
        .join(unmapped, NAME, "left")
        .join(compute_totals(aggregates, mapping, positions), NAME, "left")
        .select(
            NAME,
            "total",
            F.zeroifnull("n_positions").alias("n_positions"),
            missing_boxes.alias("missing_boxes"),
            status.alias("status"),
        )
    )


def compute_full_signature_values(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute each aggregate as its published script defines it, and again with labels ignored."""
    aggregate_codes = aggregates.select(NAME, "codes")
    cells = sum_positions(positions, *FULL.columns)
    result = aggregates.select(NAME)
    for signature, suffix in ((FULL, ""), (FULL_WITHOUT_LABELS, "_bare")):
        keyed_cells = cells.select(signature.of_row(), "n_positions", "total")
        totals = roll_up_cells(
            FilterMatcher(build_box_filters(aggregate_codes, mapping, signature)).match(
                keyed_cells
            ),
            NAME,
        )
        result = result.join(
            totals.toDF(NAME, f"n_positions{suffix}", f"total{suffix}"), NAME, "left"
        )
    return result.fillna({"n_positions": 0, "n_positions_bare": 0})


def split_exact_and_mixed(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Split each aggregate into exact box signature matches and matches that mix values across signatures."""
    box_signatures = (
        explode_box_codes(aggregates)
        .join(get_box_signatures(mapping, TEMPLATE), BOX)
        .select(NAME, "signature", F.lit(True).alias("own"))
        .distinct()
    )
    matches = Selection.of(aggregates, mapping).matches(
        sum_positions(positions, *template_keys())
    )
    measures = []
    for match_type, condition in (
        ("exact", F.isnotnull("own")),
        ("mixed", F.isnull("own")),
    ):
        measures.append(
            F.sum(F.when(condition, F.col("n_positions"))).alias(f"n_{match_type}")
        )
        measures.append(
            F.sum(F.when(condition, F.col("total"))).alias(f"{match_type}_total")
        )
    totals = (
        matches.join(box_signatures, [NAME, "signature"], "left")
        .groupBy(NAME)
        .agg(*measures)
    )
    return (
        aggregates.select(NAME)
        .join(totals, NAME, "left")
        .fillna({"n_exact": 0, "n_mixed": 0})
    )


def drill_down(
    aggregates: DataFrame,
    mapping: DataFrame,
    positions: DataFrame,
    output_cols: Sequence[str],
) -> DataFrame:
    """Return one row per aggregate and contributing position, with the position's ``output_cols``."""
    keyed_positions = positions.select(*template_keys(), *output_cols)
    return (
        Selection.of(aggregates, mapping)
        .matches(keyed_positions, detailed=True)
        .select(NAME, *output_cols)
    )


def compute_coverage(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Count, per sheet, the positions that match no aggregate and those that match more than one."""
    cells = sum_positions(positions, *template_keys(), SHEET)
    # Each cell appears once, plus once per match, so counting rows avoids joining the matches back.
    unioned = cells.unionByName(
        Selection.of(aggregates, mapping).matches(cells).select(cells.columns)
    )
    match_counts = unioned.groupBy(cells.columns).agg(
        (F.count("*") - 1).alias("n_aggregates")
    )
    is_uncovered = F.col("n_aggregates") == 0
    is_shared = F.col("n_aggregates") > 1
    return match_counts.groupBy(SHEET).agg(
        F.sum("n_positions").alias("n_positions"),
        F.sum(F.when(is_uncovered, F.col("n_positions")).otherwise(0)).alias(
            "n_uncovered"
        ),
        F.sum(F.when(is_shared, F.col("n_positions")).otherwise(0)).alias("n_shared"),
        F.sum(F.when(is_uncovered, F.col("total"))).alias("uncovered_total"),
    )
