"""Queries on the box mapping and its source XML forms."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.jobs.forms import FormArchive, StoredMapping
from tallybox.operators import forms, mapping
from tallybox.operators.equations import with_codes
from tallybox.plans import inputs
from tallybox.session import new_run_folder
from tallybox.sources.catalog import folder_schemas, write_snapshot
from tallybox.sources.stored import store
from tallybox.sources.tables import read_table, read_tables, read_text_table
from tallybox.vocabulary import MAPPING_TABLE, POSITION_TABLE

MID_2025 = datetime.datetime(2025, 7, 1, tzinfo=datetime.timezone.utc)


def box_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping rows for every box in each aggregate's equation."""
    aggregates = with_codes(inputs.current(spark, data_dir))
    return mapping.get_aggregate_dimensions(
        aggregates, read_table(spark, data_dir, "box_mapping")
    )


def clean_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip labels from the mapping, write it to a separate table and return the result."""
    return store(
        mapping.without_labels(read_table(spark, data_dir, "box_mapping")),
        new_run_folder(spark, "clean-mapping"),
    )


def dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each dimension across each simple aggregate's boxes."""
    return mapping.profile_dimensions(
        inputs.load_simple_aggregates(spark, data_dir),
        read_table(spark, data_dir, "box_mapping"),
    )


def code_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels used for each dimension code and flag the preferred one."""
    return mapping.build_label_dictionary(
        *read_tables(spark, data_dir, "box_mapping", "box_positions")
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boxes mapped more than once, distinguishing harmless duplicates from conflicts that widen a filter."""
    return mapping.find_conflicts(read_table(spark, data_dir, "box_mapping"))


def indistinct_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boxes that share the same report template signature."""
    return mapping.find_shared_signatures(read_table(spark, data_dir, "box_mapping"))


def box_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count box usage across equations, mapping and positions, flagging unmapped, unused and unreported codes."""
    aggregates = with_codes(inputs.current(spark, data_dir))
    return mapping.count_box_usage(
        aggregates, *read_tables(spark, data_dir, "box_mapping", "box_positions")
    )


def propose_box_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a mapping row for each reported but unmapped box from its positions."""
    return mapping.propose_missing_rows(
        *read_tables(spark, data_dir, "box_mapping", "box_positions")
    )


def schema_snapshot(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[str] = (MAPPING_TABLE, POSITION_TABLE),
) -> DataFrame:
    """Return the schemas of the tables that scripts query, and write them as a single JSON document."""
    return write_snapshot(
        spark, folder_schemas(spark, data_dir, wanted), new_run_folder(spark, "schemas")
    )


def form_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boxes added, removed, relabelled or recoded in each new version of a form."""
    return forms.diff_form_versions(inputs.forms(spark, data_dir))


def form_attribute_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each form's attributes and their completeness to detect schema drift before loading."""
    return forms.profile_attributes(inputs.forms(spark, data_dir))


def mapping_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter values that merging the forms would add or remove for each simple aggregate."""
    box_mapping = read_table(spark, data_dir, "box_mapping")
    return forms.compute_filter_changes(
        inputs.load_simple_aggregates(spark, data_dir),
        box_mapping,
        inputs.forms(spark, data_dir),
    )


def mapping_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simple aggregates whose total would change if the forms were merged, with the difference."""
    aggregates, box_mapping, positions = inputs.load_simple_inputs(spark, data_dir)
    return forms.compute_total_changes(
        aggregates, box_mapping, inputs.forms(spark, data_dir), positions
    )


def merge_forms_into_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the boxes from the forms into a stored copy of the mapping and return the result."""
    stored_mapping = StoredMapping(spark, new_run_folder(spark, "mapping")).start_from(
        read_table(spark, data_dir, "box_mapping")
    )
    stored_mapping.merge(read_text_table(spark, data_dir, "mapping_forms"))
    return stored_mapping.read()


def resume_form_ingest(
    spark: SparkSession, data_dir: str, first_run_at: datetime.datetime = MID_2025
) -> DataFrame:
    """Ingest the form files modified before ``first_run_at``, then the rest, and return each file's status."""
    files = read_text_table(spark, data_dir, "mapping_forms")
    archive = FormArchive(spark, new_run_folder(spark, "forms"))
    archive.ingest(files.filter(F.col("modified_at") < first_run_at))
    archive.ingest(files)
    return archive.account().drop("reason")
