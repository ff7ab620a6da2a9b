"""Queries on equations and the relationships between them."""

from pyspark.sql import DataFrame, SparkSession

from tallybox.jobs.intake import check_equations
from tallybox.operators import equations, medium, nesting, overlap
from tallybox.plans import inputs
from tallybox.session import new_run_folder
from tallybox.sources.entry_json import encode_uploads
from tallybox.sources.tables import read_table, read_text_table
from tallybox.vocabulary import NAME


def parse_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the box codes and operators from each equation."""
    return equations.parse(read_table(spark, data_dir, "equation_list"))


def current_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aggregate's latest equation and the number of versions it supersedes."""
    return equations.summarize_superseded_rows(
        read_table(spark, data_dir, "equation_list")
    )


def classify_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each equation as simple or medium, and detect brackets and bank-group restrictions."""
    return equations.classify(read_table(spark, data_dir, "equation_list"))


def validate_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid equations, quarantine the rest, and return each equation's validation result."""
    intake = check_equations(
        read_text_table(spark, data_dir, "equation_list"),
        new_run_folder(spark, "equations"),
    )
    return intake.everything().select("row_id", NAME, "verdict")


def declutter_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the whitespace in each equation and extract the text inside its brackets."""
    return equations.normalize_equations(read_table(spark, data_dir, "equation_list"))


def decompose_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each medium equation into codes with their addend, factor, signs and country group."""
    return medium.decompose(
        equations.select_medium_aggregates(inputs.current(spark, data_dir))
    )


def equation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aggregate's revision history, with validity intervals and the codes added and removed."""
    return equations.revisions(read_table(spark, data_dir, "equation_list"))


def encode_entries_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each upload's parsed equations as a JSON batch for downstream stages."""
    return encode_uploads(read_table(spark, data_dir, "equation_list"))


def duplicate_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find simple aggregates that differ only in name, so that each definition is published once."""
    return overlap.find_duplicates(inputs.load_simple_aggregates(spark, data_dir))


def overlapping_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of simple aggregates that share at least half their boxes and would double-count if summed."""
    return overlap.find_overlaps(
        inputs.load_simple_aggregates(spark, data_dir),
        read_table(spark, data_dir, "box_mapping"),
    )


def aggregate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster simple aggregates connected by shared boxes; each cluster can be revised independently."""
    return overlap.cluster_by_shared_boxes(
        inputs.load_simple_aggregates(spark, data_dir),
        read_table(spark, data_dir, "box_mapping"),
    )


def flatten_nested_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each simple aggregate to box codes, following references to other aggregates transitively."""
    return nesting.flatten(inputs.load_simple_aggregates(spark, data_dir))


def aggregate_execution_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each simple aggregate's topological level, or flag it if a dependency cycle blocks it."""
    return nesting.execution_order(inputs.load_simple_aggregates(spark, data_dir))
