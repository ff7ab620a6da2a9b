"""Input table loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tallybox.jobs.registry import Registry
from tallybox.operators.equations import (
    get_latest_equations,
    select_medium_aggregates,
    select_simple_aggregates,
)
from tallybox.session import new_run_folder
from tallybox.sources.form_xml import parse_forms_eagerly, filter_valid_forms
from tallybox.sources.tables import read_table, read_tables, read_text_table


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest equation for each aggregate."""
    return get_latest_equations(read_table(spark, data_dir, "equation_list"))


def load_simple_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the simple aggregates with their codes and scope."""
    return select_simple_aggregates(current(spark, data_dir))


def load_simple_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the simple aggregates, mapping and positions."""
    return [
        load_simple_aggregates(spark, data_dir),
        *read_tables(spark, data_dir, "box_mapping", "box_positions"),
    ]


def load_medium_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the medium aggregates, mapping, positions and country groups."""
    tables = read_tables(
        spark, data_dir, "box_mapping", "box_positions", "country_groups"
    )
    return [select_medium_aggregates(current(spark, data_dir)), *tables]


def forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the XML forms once and return the valid ones."""
    return filter_valid_forms(
        parse_forms_eagerly(read_text_table(spark, data_dir, "mapping_forms"))
    )


def create_registry_copy(spark: SparkSession, data_dir: str) -> Registry:
    """Create a persistent registry seeded with the entries in the data directory."""
    return Registry(
        spark,
        new_run_folder(spark, "registry"),
        read_table(spark, data_dir, "script_registry"),
    )
