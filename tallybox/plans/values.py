"""Queries that compute aggregate values and their breakdowns from positions."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.jobs.values import (
    IncrementalAggregates,
    TimeSeries,
    publish_simple_values,
)
from tallybox.operators import (
    adhoc,
    arithmetic,
    breakdowns,
    medium,
    nesting,
    revisions,
    series,
    simple,
)
from tallybox.plans import inputs
from tallybox.session import new_run_folder
from tallybox.sources.stored import IdempotencyKey
from tallybox.sources.tables import read_table, read_tables
from tallybox.vocabulary import AMOUNT, BOX, PERIOD

EXAMPLE_EQUATION = "BSOC (HPHJLbox1 + HPHJLbox5)"
EXPLAINED_EQUATION = "BSOC (HPHJLbox1 + HPHJLbox5 + HPHJLbox900)"
SEPTEMBER_2025 = datetime.datetime(2025, 9, 1, tzinfo=datetime.timezone.utc)


def simple_aggregate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and status of each simple aggregate and write them to a result table."""
    tables = read_tables(spark, data_dir, "box_mapping", "box_positions")
    return publish_simple_values(
        inputs.current(spark, data_dir), *tables, new_run_folder(spark, "simple-values")
    )


def adhoc_equation_value(
    spark: SparkSession, data_dir: str, equation: str = EXAMPLE_EQUATION
) -> DataFrame:
    """Compute the total of an ad hoc simple equation."""
    return adhoc.equation_value(
        equation, *read_tables(spark, data_dir, "box_mapping", "box_positions")
    )


def explain_adhoc_equation(
    spark: SparkSession, data_dir: str, equation: str = EXPLAINED_EQUATION
) -> DataFrame:
    """Break down the total of an ad hoc simple equation by dimension value."""
    return adhoc.equation_profile(
        equation, *read_tables(spark, data_dir, "box_mapping", "box_positions")
    )


def medium_aggregate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each aggregate that uses subtraction, multiplication, division or country contexts."""
    return medium.values(*inputs.load_medium_inputs(spark, data_dir))


def medium_values_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each medium aggregate per period, computing ratios from that period's totals."""
    return medium.evaluate_by_period(*inputs.load_medium_inputs(spark, data_dir))


def equation_arithmetic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each equation, at any nesting depth, as arithmetic on the totals reported for its box codes."""
    tables = read_tables(spark, data_dir, "box_positions", "country_groups")
    return arithmetic.values(inputs.current(spark, data_dir), *tables)


def nested_aggregate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total of each simple aggregate, including the aggregates it references."""
    return nesting.values(*inputs.load_simple_inputs(spark, data_dir))


def full_signature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple aggregates on all mapping columns, with and without labels, to show how labels affect matching."""
    return simple.compute_full_signature_values(
        *inputs.load_simple_inputs(spark, data_dir)
    )


def exact_signature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each simple aggregate into exact matches on one of its boxes and matches only on a mix of them."""
    return simple.split_exact_and_mixed(*inputs.load_simple_inputs(spark, data_dir))


def matching_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions that match each simple aggregate."""
    output_columns = ["position_id", "reporter_id", "bank_group", PERIOD, BOX, AMOUNT]
    return simple.drill_down(
        *inputs.load_simple_inputs(spark, data_dir), output_columns
    )


def uncovered_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per sheet, the positions matched by no simple aggregate and those matched by several."""
    return simple.compute_coverage(*inputs.load_simple_inputs(spark, data_dir))


def aggregate_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each simple aggregate's totals and period-over-period changes to a table partitioned by period."""
    series_table = TimeSeries(spark, new_run_folder(spark, "series"))
    series_table.publish(*inputs.load_simple_inputs(spark, data_dir))
    return series_table.read()


def late_position_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = SEPTEMBER_2025
) -> DataFrame:
    """Merge late-arriving positions into the monthly totals stored as of ``cutoff`` and return the revisions."""
    aggregates_df, mapping_df, positions_df = inputs.load_simple_inputs(spark, data_dir)
    selection = simple.Selection.of(aggregates_df, mapping_df)
    totals_table = IncrementalAggregates(spark, new_run_folder(spark, "running-values"))
    is_on_time = F.col("received_at") < cutoff
    late_batch_key = IdempotencyKey("since cutoff")
    totals_table.merge(
        selection, positions_df.filter(is_on_time), IdempotencyKey("before cutoff")
    )
    totals_table.merge(selection, positions_df.filter(~is_on_time), late_batch_key)
    return totals_table.revisions(late_batch_key)


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's totals as of its release date, with revisions from late data and definition changes."""
    return revisions.compute_release_revisions(
        *read_tables(spark, data_dir, "equation_list", "box_mapping", "box_positions")
    )


def aggregate_trend_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each simple aggregate's latest total with its trend prediction, as a pre-release check."""
    return series.compare_to_trend(
        simple.compute_totals(*inputs.load_simple_inputs(spark, data_dir), PERIOD)
    )


def aggregate_bank_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank group's total and share per simple aggregate."""
    return breakdowns.breakdown_by_bank_group(
        *inputs.load_simple_inputs(spark, data_dir)
    )


def aggregate_country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country group's total per simple aggregate and its share of the ``Total`` group."""
    country_groups_df = read_table(spark, data_dir, "country_groups")
    return breakdowns.breakdown_by_country_group(
        *inputs.load_simple_inputs(spark, data_dir), country_groups_df
    )


def aggregate_box_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each simple aggregate by reported box, including boxes its equation does not reference."""
    return breakdowns.breakdown_by_reported_box(
        *inputs.load_simple_inputs(spark, data_dir)
    )


def aggregate_top_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing banks per simple aggregate, to detect dominance before release."""
    return breakdowns.top_reporters(*inputs.load_simple_inputs(spark, data_dir))


def approx_aggregate_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct banks contributing to each simple aggregate."""
    return breakdowns.estimate_reporter_counts(
        *inputs.load_simple_inputs(spark, data_dir)
    )
