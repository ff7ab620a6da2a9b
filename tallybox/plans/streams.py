"""Queries that run a streaming job over all available data in a table and return its result."""

from pyspark.sql import DataFrame, SparkSession

from tallybox.plans import inputs
from tallybox.session import new_run_folder
from tallybox.sources.tables import read_table, read_tables, stream_table
from tallybox.streaming.equations import EquationStreamJob, ScriptStreamJob
from tallybox.streaming.forms import MappingStreamJob
from tallybox.streaming.notebooks import NotebookStreamJob
from tallybox.streaming.positions import ValueStreamJob, PositionIngestJob


def stream_equation_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest equation for each aggregate as files are uploaded."""
    job = EquationStreamJob(spark, new_run_folder(spark, "live-equations"))
    return job.catch_up(stream_table(spark, data_dir, "equation_files"))


def stream_publish_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile scripts for aggregates missing from the registry as their equations arrive."""
    tables = read_tables(spark, data_dir, "box_mapping", "script_registry")
    job = ScriptStreamJob(*tables, new_run_folder(spark, "live-scripts"))
    return job.catch_up(stream_table(spark, data_dir, "equation_list"))


def stream_form_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mapping rows from each form's latest file as files arrive."""
    job = MappingStreamJob(spark, new_run_folder(spark, "live-mapping"))
    return job.catch_up(stream_table(spark, data_dir, "mapping_forms"))


def stream_script_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each aggregate's notebook file as entries are appended to the registry."""
    job = NotebookStreamJob(spark, new_run_folder(spark, "live-notebooks"))
    return job.catch_up(stream_table(spark, data_dir, "script_registry"))


def stream_aggregate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per simple aggregate and period as positions arrive."""
    mapping_df = read_table(spark, data_dir, "box_mapping")
    job = ValueStreamJob(
        inputs.load_simple_aggregates(spark, data_dir),
        mapping_df,
        new_run_folder(spark, "live-values"),
    )
    return job.catch_up(stream_table(spark, data_dir, "box_positions"))


def stream_position_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store incoming positions, then report daily arrivals and late submissions by bank group."""
    job = PositionIngestJob(spark, new_run_folder(spark, "position-intake"))
    return job.catch_up(stream_table(spark, data_dir, "box_positions"))
