"""Queries that generate, publish, export and validate SQL scripts."""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.jobs.export import WorkspaceImport, export_registry
from tallybox.jobs.lookups import run_lookups
from tallybox.jobs.registry import (
    Registry,
    compact_and_recompile,
    publish_batches,
    publish_new_aggregates,
    publish_replies,
)
from tallybox.jobs.release import Release
from tallybox.operators import published, rendering, replies
from tallybox.operators.equations import (
    get_latest_equations,
    select_medium_aggregates,
    with_codes,
)
from tallybox.plans import inputs
from tallybox.plans.mapping import MID_2025
from tallybox.session import new_run_folder
from tallybox.sources.catalog import CatalogTable
from tallybox.sources.tables import (
    CATALOG_PREFIX,
    read_table,
    read_tables,
    read_text_table,
)
from tallybox.vocabulary import NAME


def render_lookup_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the SQL statement that fetches each aggregate's mapping rows."""
    lookups = rendering.with_lookups(with_codes(inputs.current(spark, data_dir)))
    return lookups.select(NAME, F.size("codes").alias("n_codes"), "sql_query")


def render_template_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the SQL statement that selects each simple aggregate's rows from the position report."""
    mapping = read_table(spark, data_dir, "box_mapping")
    return rendering.with_template_scripts(
        inputs.load_simple_aggregates(spark, data_dir), mapping
    ).select(NAME, "sql_query")


def render_medium_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an executable script for each medium aggregate, or null if its equation is malformed."""
    aggregates = select_medium_aggregates(inputs.current(spark, data_dir))
    scripts = rendering.with_medium_scripts(
        aggregates, *read_tables(spark, data_dir, "box_mapping", "country_groups")
    )
    return scripts.select(NAME, "equation", "sql_query")


def harvest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all SQL statements from the chat model's replies, including unrequested ones."""
    return replies.extract_statements(read_text_table(spark, data_dir, "model_replies"))


def reply_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by month, how often the chat model's statements were missing, extra or misaligned."""
    return replies.audit_pairing(read_text_table(spark, data_dir, "model_replies"))


def review_model_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model-generated script against the mapping before it is published."""
    mapping = read_table(spark, data_dir, "box_mapping")
    return published.review_drafts(
        read_text_table(spark, data_dir, "model_replies"), mapping
    )


def run_lookup_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each model-generated lookup against the mapping and return its result or failure reason."""
    mapping = read_table(spark, data_dir, "box_mapping")
    return run_lookups(
        read_text_table(spark, data_dir, "model_replies"),
        mapping,
        new_run_folder(spark, "lookups"),
    )


def publish_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the chat model's final replies to a stored copy of the registry and return the new entries."""
    registry = inputs.create_registry_copy(spark, data_dir)
    entries = publish_replies(
        read_text_table(spark, data_dir, "model_replies"),
        registry,
        [replies.FINAL_STAGE],
    )
    return entries.select(
        "reply_id", "entry_no", NAME, "equation.original_equation", "sql_query"
    )


def append_entry_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending JSON batches to a stored copy of the registry and return its contents."""
    registry = inputs.create_registry_copy(spark, data_dir)
    publish_batches(
        read_table(spark, data_dir, "entry_batches"),
        registry,
        new_run_folder(spark, "undecodable-batches"),
    )
    key_cols = ["entry_id", "batch_id", "entry_no", NAME]
    value_cols = [
        "equation.original_equation",
        "equation.box_codes",
        "sql_query",
        "prompt_version",
        "desk",
    ]
    return registry.read().select(*key_cols, *value_cols)


def publish_catalog_registry(
    spark: SparkSession,
    data_dir: str,
    position_table: str = "stats.positions",
    registry_table: str | None = None,
    first_run_at: datetime.datetime = MID_2025,
) -> DataFrame:
    """Publish scripts that query ``position_table`` to a catalog registry in two runs and return its contents.

    The first run processes equations uploaded before ``first_run_at``; the second processes all of them.
    If ``registry_table`` is not given, a new table is created with its files in the shared directory.
    """
    equations, mapping, entries = read_tables(
        spark, data_dir, "equation_list", "box_mapping", "script_registry"
    )
    if registry_table is None:
        registry_table = f"script_registry_{uuid.uuid4().hex}"
        CatalogTable(spark, registry_table, new_run_folder(spark, "registry")).append(
            entries
        )
    registry = Registry(spark, CATALOG_PREFIX + registry_table, entries, position_table)
    for snapshot in (equations.filter(F.col("uploaded_at") < first_run_at), equations):
        publish_new_aggregates(get_latest_equations(snapshot), mapping, registry)
    run_no = F.zeroifnull(F.col("append_no") - 1).alias("run_no")
    return spark.table(registry_table).select(
        NAME, run_no, "equation.original_equation", "sql_query"
    )


def upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stored copy of the registry, deduplicated by aggregate and upserted with recompiled scripts."""
    registry = inputs.create_registry_copy(spark, data_dir)
    compact_and_recompile(
        inputs.current(spark, data_dir),
        read_table(spark, data_dir, "box_mapping"),
        registry,
    )
    return registry.read().select(NAME, "action", "sql_query")


def release_all_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full release and return the category, value and script of every uploaded aggregate."""
    files = [
        read_text_table(spark, data_dir, name)
        for name in ("equation_files", "mapping_forms")
    ]
    tables = read_tables(
        spark, data_dir, "box_mapping", "box_positions", "country_groups"
    )
    return Release(
        *files,
        *tables,
        inputs.create_registry_copy(spark, data_dir),
        new_run_folder(spark, "release"),
    ).run()


def export_script_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each published aggregate and return its notebook file and import request."""
    return export_registry(
        read_table(spark, data_dir, "script_registry"), new_run_folder(spark, "export")
    ).notebooks()


def workspace_import_requests(
    spark: SparkSession,
    data_dir: str,
    workspace_folder: str = "/Workspace/Shared/Aggregate Scripts",
) -> DataFrame:
    """Build a workspace import request for each published aggregate, or report why none can be built."""
    workspace_import = WorkspaceImport(
        spark, workspace_folder, new_run_folder(spark, "import-requests")
    )
    return workspace_import.prepare(
        read_table(spark, data_dir, "script_registry")
    ).report()


def published_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each aggregate is in the registry and whether its boxes have changed since publication."""
    aggregates = with_codes(inputs.current(spark, data_dir))
    return published.get_publication_state(
        aggregates, read_table(spark, data_dir, "script_registry")
    )


def script_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the filter columns and values of stored scripts into a queryable table."""
    return published.extract_predicates(
        read_text_table(spark, data_dir, "script_registry")
    ).drop("entry_key")


def audit_registry_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored script is present, well-formed and consistent with its equation's boxes."""
    return published.audit_scripts(
        read_text_table(spark, data_dir, "script_registry")
    ).drop("entry_key")


def stale_script_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filter values that differ between a published script and the current mapping."""
    return published.find_stale_values(
        *read_tables(spark, data_dir, "script_registry", "box_mapping")
    )


def run_registry_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every published script and flag those that cannot run."""
    results = published.evaluate_scripts(
        *read_tables(spark, data_dir, "script_registry", "box_positions")
    )
    return results.drop("value", "entry_key")


def reconcile_published_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published script's result with its equation's value under the current mapping."""
    return published.reconcile_scripts(
        *read_tables(spark, data_dir, "script_registry", "box_mapping", "box_positions")
    )
