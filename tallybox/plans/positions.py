"""Queries on the reported positions."""

from pyspark.sql import DataFrame, SparkSession

from tallybox.jobs.intake import check_positions
from tallybox.jobs.values import publish_position_report
from tallybox.operators import positions
from tallybox.session import new_run_folder
from tallybox.sources.tables import read_table, read_tables
from tallybox.vocabulary import BOX


def build_position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the aggregated report table that template scripts query."""
    return publish_position_report(
        read_table(spark, data_dir, "box_positions"), new_run_folder(spark, "report")
    )


def validate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the positions that would be summed incorrectly or omitted from totals."""
    tables = read_tables(spark, data_dir, "box_positions", "box_mapping")
    intake = check_positions(*tables, new_run_folder(spark, "positions"))
    return intake.quarantined().select("position_id", BOX, "problem", "n_copies")


def missing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets that a bank filed earlier but not in a later period, so a gap is not mistaken for a decrease."""
    return positions.find_missing_returns(read_table(spark, data_dir, "box_positions"))


def approx_dimension_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality per period to monitor drift in the reported data."""
    return positions.estimate_cardinalities(
        read_table(spark, data_dir, "box_positions")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per sheet, as thresholds for detecting unit errors."""
    return positions.compute_amount_ranges(read_table(spark, data_dir, "box_positions"))
