"""Breakdowns of simple aggregates by reporter, box and counterparty country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybox.operators.countries import TOTAL_GROUP, get_distinct_memberships
from tallybox.operators.equations import explode_box_codes
from tallybox.operators.positions import SKETCH_BITS
from tallybox.operators.simple import (
    Selection,
    roll_up_cells,
    sum_positions,
    template_keys,
    compute_totals,
)
from tallybox.vocabulary import AMOUNT, BOX, NAME


def _share(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double")).alias(
        "share"
    )


def breakdown_by_bank_group(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute each bank group's reporter count, total and share per aggregate."""
    group_totals = (
        compute_totals(aggregates, mapping, positions, "bank_group", "reporter_id")
        .groupBy(NAME, "bank_group")
        .agg(F.count("reporter_id").alias("n_reporters"), F.sum("total").alias("total"))
    )
    return group_totals.select(
        "*", _share(F.col("total"), F.sum("total").over(Window.partitionBy(NAME)))
    )


def breakdown_by_country_group(
    aggregates: DataFrame,
    mapping: DataFrame,
    positions: DataFrame,
    country_groups: DataFrame,
) -> DataFrame:
    """Compute each country group's total per aggregate, and its share of the ``Total`` group."""
    group_totals = (
        compute_totals(aggregates, mapping, positions, "country")
        .join(get_distinct_memberships(country_groups), "country")
        .groupBy(NAME, "group_name")
        .agg(F.sum("total").alias("total"))
    )
    grand_total = F.max(
        F.when(F.col("group_name") == TOTAL_GROUP, F.col("total"))
    ).over(Window.partitionBy(NAME))
    return group_totals.select("*", _share(F.col("total"), grand_total))


def breakdown_by_reported_box(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute each reported box's contribution per aggregate, and flag whether the equation references it."""
    referenced_boxes = explode_box_codes(aggregates).withColumn("named", F.lit(True))
    return (
        compute_totals(aggregates, mapping, positions, BOX)
        .join(referenced_boxes, [NAME, BOX], "left")
        .select(NAME, BOX, F.isnotnull("named").alias("named"), "n_positions", "total")
    )


def top_reporters(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top banks by absolute total per aggregate, with each one's share of all absolute totals."""
    valid_positions = positions.filter(F.isnotnull("reporter_id") & F.isnotnull(AMOUNT))
    reporter_totals = compute_totals(
        aggregates, mapping, valid_positions, "reporter_id"
    ).drop("n_positions")
    # Compute the sum in a separate aggregation so that Spark can limit each task's rows to the
    # top N before shuffling them for the window.
    abs_totals = reporter_totals.groupBy(NAME).agg(
        F.sum(F.abs("total")).alias("weight")
    )
    rank = F.row_number().over(
        Window.partitionBy(NAME).orderBy(F.abs("total").desc(), "reporter_id")
    )
    top_ranked = reporter_totals.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    share = _share(F.abs("total"), F.col("weight"))
    return top_ranked.join(abs_totals, NAME).select(
        NAME, "place", "reporter_id", "total", share
    )


def estimate_reporter_counts(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Estimate the number of distinct reporting banks per aggregate by merging per-cell HyperLogLog sketches."""
    sketch = F.hll_sketch_agg("reporter_id", SKETCH_BITS).alias("reporters")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("reporters")).alias("n_reporters")
    cells = sum_positions(positions, *template_keys(), further=[sketch])
    matches = Selection.of(aggregates, mapping).matches(cells)
    return roll_up_cells(matches, NAME, further=[estimate]).drop("total")
