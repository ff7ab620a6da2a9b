"""Compare every query that has an exact result with a DuckDB or pure Python reference on full datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallybox.plans import (
    equations,
    equations_sql,
    mapping,
    mapping_sql,
    positions,
    positions_sql,
    scripts,
    scripts_sql,
    streams,
    streams_sql,
    values,
    values_sql,
)
from tests.support import plain_equations, plain_files
from tests.support.compare import assert_same_rows, collect_dicts, run_duckdb_query

SQL_REFERENCES = {
    equations.parse_equations: equations_sql.PARSED_EQUATIONS,
    equations.current_equations: equations_sql.CURRENT_EQUATIONS,
    equations.classify_equations: equations_sql.EQUATION_CATEGORIES,
    equations.declutter_equations: equations_sql.DECLUTTERED_EQUATIONS,
    equations.equation_revisions: equations_sql.EQUATION_REVISIONS,
    equations.duplicate_definitions: equations_sql.DUPLICATE_DEFINITIONS,
    equations.overlapping_aggregates: equations_sql.OVERLAPPING_AGGREGATES,
    equations.flatten_nested_aggregates: equations_sql.FLATTENED_AGGREGATES,
    equations.aggregate_execution_order: equations_sql.EXECUTION_ORDER,
    mapping.box_dimensions: mapping_sql.BOX_DIMENSIONS,
    mapping.clean_mapping: mapping_sql.CLEAN_MAPPING,
    mapping.dimension_profile: mapping_sql.DIMENSION_PROFILE,
    mapping.code_label_dictionary: mapping_sql.CODE_LABELS,
    mapping.mapping_conflicts: mapping_sql.MAPPING_CONFLICTS,
    mapping.indistinct_boxes: mapping_sql.INDISTINCT_BOXES,
    mapping.box_usage: mapping_sql.BOX_USAGE,
    mapping.propose_box_mappings: mapping_sql.PROPOSED_MAPPING_ROWS,
    positions.build_position_report: positions_sql.POSITION_REPORT,
    positions.validate_positions: positions_sql.POSITION_PROBLEMS,
    scripts.render_lookup_statements: scripts_sql.LOOKUP_STATEMENTS,
    scripts.render_template_scripts: scripts_sql.TEMPLATE_SCRIPTS,
    scripts.harvest_statements: scripts_sql.HARVESTED_STATEMENTS,
    scripts.reply_pairing_audit: scripts_sql.PAIRING_AUDIT,
    scripts.publish_model_replies: scripts_sql.PUBLISHED_REPLIES,
    scripts.run_lookup_statements: scripts_sql.LOOKUP_OUTCOMES,
    scripts.published_check: scripts_sql.PUBLICATION_STATE,
    scripts.upsert_registry: scripts_sql.COMPACTED_REGISTRY,
    scripts.script_predicates: scripts_sql.SCRIPT_PREDICATES,
    scripts.audit_registry_scripts: scripts_sql.SCRIPT_VERDICTS,
    scripts.run_registry_scripts: scripts_sql.SCRIPT_VALUES,
    scripts.reconcile_published_values: scripts_sql.RECONCILED_VALUES,
    scripts.stale_script_values: scripts_sql.STALE_VALUES,
    streams.stream_publish_scripts: streams_sql.UNPUBLISHED_SCRIPTS,
    streams.stream_script_export: streams_sql.LATEST_NOTEBOOKS,
    streams.stream_aggregate_values: streams_sql.RUNNING_VALUES,
    streams.stream_position_intake: streams_sql.DAILY_ARRIVALS,
    values.simple_aggregate_values: values_sql.SIMPLE_VALUES,
    values.adhoc_equation_value: values_sql.EXAMPLE_EQUATION_VALUE,
    values.full_signature_values: values_sql.FULL_SIGNATURE_VALUES,
    values.exact_signature_values: values_sql.EXACT_AND_MIXED_VALUES,
    values.matching_positions: values_sql.MATCHING_POSITIONS,
    values.uncovered_positions: values_sql.SHEET_COVERAGE,
    values.nested_aggregate_values: values_sql.NESTED_VALUES,
    values.aggregate_time_series: values_sql.TIME_SERIES,
    values.late_position_refresh: values_sql.REVISED_VALUES,
    values.aggregate_trend_check: values_sql.TREND_CHECK,
    values.aggregate_bank_group_split: values_sql.BANK_GROUP_SPLIT,
    values.aggregate_country_shares: values_sql.COUNTRY_SHARES,
    values.aggregate_box_contributions: values_sql.BOX_CONTRIBUTIONS,
    values.aggregate_top_reporters: values_sql.TOP_REPORTERS,
    values.explain_adhoc_equation: values_sql.EXAMPLE_EQUATION_PROFILE,
    values.release_revisions: values_sql.RELEASE_REVISIONS,
    positions.missing_returns: positions_sql.MISSING_RETURNS,
    scripts.publish_catalog_registry: scripts_sql.CATALOG_REGISTRY,
    scripts.workspace_import_requests: scripts_sql.IMPORT_REQUESTS,
}

PYTHON_REFERENCES = {
    equations.validate_equations: plain_equations.validate_equations,
    equations.decompose_equations: plain_equations.decompose_equations,
    equations.aggregate_families: plain_equations.aggregate_families,
    mapping.resume_form_ingest: plain_files.resume_form_ingest,
    mapping.form_version_diff: plain_files.form_version_diff,
    mapping.form_attribute_inventory: plain_files.form_attribute_inventory,
    mapping.mapping_change_impact: plain_files.mapping_change_impact,
    mapping.mapping_change_effect: plain_files.mapping_change_effect,
    mapping.merge_forms_into_mapping: plain_files.merge_forms_into_mapping,
    scripts.append_entry_batches: plain_files.append_entry_batches,
    streams.stream_equation_uploads: plain_files.stream_equation_uploads,
    streams.stream_form_ingest: plain_files.stream_form_ingest,
    values.medium_aggregate_values: plain_equations.medium_aggregate_values,
    values.medium_values_by_period: plain_equations.medium_values_by_period,
    values.equation_arithmetic_values: plain_equations.equation_arithmetic_values,
}


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Map each selected query to a future of its rows. Small Spark jobs are mostly idle, so run them concurrently."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(
            lambda query_fn: collect_dicts(query_fn(spark, data_dir)), query
        )
        for query in dict.fromkeys(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_query_matches_sql_reference(runs, data_dir, query):
    assert_same_rows(
        runs[query].result(), run_duckdb_query(data_dir, SQL_REFERENCES[query])
    )


@pytest.mark.parametrize("query", PYTHON_REFERENCES)
def test_query_matches_python_reference(runs, data_dir, query):
    assert_same_rows(runs[query].result(), list(PYTHON_REFERENCES[query](data_dir)))
