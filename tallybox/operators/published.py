"""Querying, auditing and evaluating the published scripts in the registry.

Stored scripts are never executed as Spark SQL. They are parsed into filters and evaluated together,
which scans the positions once and prevents arbitrary SQL execution.
An entry with a ``formula`` is evaluated from it, and one with a ``position_table`` may reference that table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.functions.equations import sorted_distinct, extract_distinct_codes
from tallybox.functions.sql_text import (
    to_sum_statement,
    to_standard_sql,
    extract_predicate_groups,
)
from tallybox.functions.text import NULL_SENTINEL, sentinel_to_null
from tallybox.operators.filters import FULL, build_box_filters, diff_filter_values
from tallybox.operators.formulas import evaluate_formulas
from tallybox.operators.keyed import null_safe_join, get_latest_per_key
from tallybox.operators.matching import FilterMatcher
from tallybox.operators.replies import (
    FINAL_STAGE,
    MEDIUM_STAGE,
    ORIGIN,
    pair_entries_with_statements,
    get_entry_key_columns,
)
from tallybox.operators.simple import roll_up_cells, sum_positions, total_where
from tallybox.session import checkpoint
from tallybox.vocabulary import BOX, NAME

# Entries are ordered by append number, then by whichever of the other columns are present.
_ORDER_COLUMNS = ("append_no", "entry_id", "batch_id", "reply_id", "entry_no")


def entry_order(registry: DataFrame) -> Column:
    """Return a sort key that orders entries from oldest to newest."""
    sort_columns = [_column_or_null(registry, name) for name in _ORDER_COLUMNS]
    return F.array(*sort_columns).cast("array<bigint>").alias("entry_order")


def entry_key(registry: DataFrame) -> Column:
    """Return a stable string key: the ID for initial entries, otherwise the append number and position in that append."""
    append_no = _column_or_null(registry, "append_no")
    entry_no = _column_or_null(registry, "entry_no")
    source_columns = [
        _column_or_null(registry, name).cast("string")
        for name in (ORIGIN, "entry_id", "batch_id", "reply_id")
    ]
    composite_key = F.concat_ws(
        "/",
        append_no.cast("string"),
        *source_columns,
        F.coalesce(entry_no.cast("string"), NAME),
    )
    return (
        F.when(append_no.isNull(), F.col("entry_id").cast("string"))
        .otherwise(composite_key)
        .alias("entry_key")
    )


def _column_or_null(registry: DataFrame, name: str) -> Column:
    return F.col(name) if name in registry.columns else F.lit(None)


def _parse_predicate_groups(registry: DataFrame) -> Column:
    """Parse the predicate groups of each entry's sum script, allowing for a custom ``position_table``."""
    return extract_predicate_groups(
        to_standard_sql(F.col("sql_query"), _column_or_null(registry, "position_table"))
    )


def get_latest_entries(registry: DataFrame) -> DataFrame:
    """Return the latest entry for each aggregate name."""
    return get_latest_per_key(
        registry.filter(F.isnotnull(NAME)), [NAME], [entry_order(registry)]
    )


def get_latest_scripts(registry: DataFrame) -> DataFrame:
    """Return the latest entry with a non-null script for each aggregate name."""
    return get_latest_entries(registry.filter(F.isnotnull("sql_query")))


def has_same_codes(stored_codes: str) -> Column:
    """Check whether an entry's stored box codes match the aggregate's current ``codes``."""
    return sorted_distinct(stored_codes).eqNullSafe(sorted_distinct("codes"))


def get_publication_state(aggregates: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify each aggregate as ``NEW``, ``SAME`` or ``CHANGED`` by comparing its box codes with the registry."""
    latest_entry = F.max_by(
        F.struct("entry_id", "equation.box_codes"), entry_order(registry)
    )
    published = registry.groupBy(NAME).agg(
        F.count("*").alias("n_entries"), latest_entry.alias("last")
    )
    state = (
        F.when(F.isnull("n_entries"), "NEW")
        .when(has_same_codes("last.box_codes"), "SAME")
        .otherwise("CHANGED")
    )
    return aggregates.join(published, NAME, "left").select(
        NAME,
        F.zeroifnull("n_entries").alias("n_entries"),
        F.col("last.entry_id").alias("last_entry_id"),
        state.alias("state"),
    )


def extract_predicates(registry: DataFrame) -> DataFrame:
    """Return one row per predicate in every well-formed sum script."""
    indexed_groups = F.posexplode(_parse_predicate_groups(registry)).alias(
        "group_index", "group"
    )
    groups = registry.select("entry_id", entry_key(registry), NAME, indexed_groups)
    predicates = groups.select(
        "*", F.posexplode("group.values").alias("test_index", "value")
    )
    return predicates.select(
        "entry_id",
        (F.col("group_index") + 1).alias("group_no"),
        (F.col("test_index") + 1).alias("test_no"),
        NAME,
        "group.column_name",
        sentinel_to_null("value").alias("tested_value"),
        "entry_key",
    )


def audit_scripts(registry: DataFrame) -> DataFrame:
    """Check that each entry's script exists, is well-formed and filters on its equation's box codes."""
    box_value_lists = F.expr(_value_lists_sql(BOX))
    verdict = (
        F.when(F.isnull("sql_query"), "NO_SCRIPT")
        .when(_column_or_null(registry, "formula").isNotNull(), "OK")
        .when(F.isnull("groups"), "MALFORMED")
        .when(F.isnull("equation.box_codes"), "NO_EQUATION")
        .when(F.size(box_value_lists) == 0, "NO_BOX_FILTER")
        .when(
            sorted_distinct(F.array_remove(F.flatten(box_value_lists), NULL_SENTINEL))
            != sorted_distinct("equation.box_codes"),
            "WRONG_BOXES",
        )
        .otherwise("OK")
    )
    parsed = registry.withColumn("groups", _parse_predicate_groups(registry))
    return parsed.select(
        "entry_id",
        NAME,
        "prompt_version",
        verdict.alias("verdict"),
        entry_key(registry),
    )


def evaluate_scripts(registry: DataFrame, positions: DataFrame) -> DataFrame:
    """Evaluate each aggregate's latest script, with status ``ERROR`` if it cannot be evaluated.

    ``total`` is the result as a monetary amount, and ``value`` as a double, which is needed for ratios.
    """
    scripts = _parse_latest_scripts(registry)
    sums = _sum_by_filter(
        _build_script_filters(scripts.filter(F.isnotnull("groups")), NAME),
        positions,
        NAME,
    )
    results = sums.withColumn("value", F.col("total").cast("double"))
    if "formula" in registry.columns:
        results = results.unionByName(
            evaluate_formulas(scripts.filter(F.isnotnull("formula")), positions)
        )
    is_evaluable = F.isnotnull("groups") | F.isnotnull("formula")
    return scripts.join(results, NAME, "left").select(
        NAME,
        "entry_id",
        F.when(is_evaluable, "OK").otherwise("ERROR").alias("status"),
        F.when(is_evaluable, F.zeroifnull("n_positions")).alias("n_positions"),
        "total",
        "value",
        "entry_key",
    )


def reconcile_scripts(
    registry: DataFrame, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compare each latest sum script's total, if it is well-formed, with its codes' total under the current mapping."""
    scripts = _parse_latest_scripts(registry).filter(F.isnotnull("groups"))
    script_filters = _build_script_filters(scripts, NAME).withColumn(
        "side", F.lit("script")
    )
    mapping_filters = build_box_filters(
        scripts.select(NAME, "codes"), mapping, FULL
    ).withColumn("side", F.lit("mapping"))
    sums = _sum_by_filter(
        script_filters.unionByName(mapping_filters), positions, NAME, "side"
    )
    side_totals = [
        total_where(F.col("side") == side).alias(f"{side}_total")
        for side in ("script", "mapping")
    ]
    comparison = (
        scripts.select(NAME).join(sums, NAME, "left").groupBy(NAME).agg(*side_totals)
    )
    return comparison.withColumn(
        "difference", F.col("script_total") - F.col("mapping_total")
    )


def find_stale_values(registry: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the filter values that differ between each aggregate's latest script and the current mapping."""
    scripts = _parse_latest_scripts(registry).dropna(subset=["groups", "codes"])
    script_filters = scripts.withColumn(
        "allowed", FULL.struct(lambda column: f"flatten({_value_lists_sql(column)})")
    )
    return diff_filter_values(
        script_filters,
        build_box_filters(scripts.select(NAME, "codes"), mapping, FULL),
        NAME,
    ).select(
        NAME,
        "column_name",
        F.col("value").alias("filter_value"),
        F.when(F.col("in_first"), "SCRIPT").otherwise("MAPPING").alias("only_in"),
    )


def review_drafts(replies: DataFrame, mapping: DataFrame) -> DataFrame:
    """Check that each model-generated script filters on exactly the mapped values of its entry's boxes.

    The verdict is ``NO_STATEMENT``, ``MALFORMED``, ``DIFFERS`` or ``OK``; medium scripts have no fixed structure
    and are ``UNCHECKED``. For a script that differs, ``n_missing`` counts the mapping values it excludes,
    ``n_invented`` counts the extra values it allows, and ``columns`` lists the affected columns.
    """
    entries = pair_entries_with_statements(
        replies.filter(F.col("stage").isin(FINAL_STAGE, MEDIUM_STAGE))
    )
    key_columns = get_entry_key_columns(entries)
    is_sum = F.col("stage") == FINAL_STAGE
    drafts = checkpoint(
        entries.select(
            *key_columns,
            "stage",
            NAME,
            F.isnotnull("statement").alias("answered"),
            extract_distinct_codes("equation").alias("codes"),
            F.when(
                is_sum, extract_predicate_groups(to_sum_statement("statement"))
            ).alias("groups"),
        )
    )
    is_parsed = F.isnotnull("groups")
    mapping_filters = build_box_filters(
        drafts.filter(is_parsed).select(*key_columns, "codes"), mapping, FULL
    )
    differences = (
        diff_filter_values(
            _build_script_filters(drafts.filter(is_parsed), *key_columns),
            mapping_filters,
            *key_columns,
        )
        .groupBy(key_columns)
        .agg(
            F.count_if(~F.col("in_first")).alias("n_missing"),
            F.count_if("in_first").alias("n_invented"),
            F.sort_array(F.collect_set("column_name")).alias("columns"),
        )
    )
    verdict = (
        F.when(~F.col("answered"), "NO_STATEMENT")
        .when(~is_sum, "UNCHECKED")
        .when(~is_parsed, "MALFORMED")
        .when(F.isnotnull("columns"), "DIFFERS")
        .otherwise("OK")
    )
    defaults = {"n_missing": F.lit(0), "n_invented": F.lit(0), "columns": F.array()}
    details = [
        F.when(is_parsed, F.coalesce(name, default)).alias(name)
        for name, default in defaults.items()
    ]
    return null_safe_join(drafts, differences, key_columns, "left").select(
        *key_columns, NAME, verdict.alias("verdict"), *details
    )


def _parse_latest_scripts(registry: DataFrame) -> DataFrame:
    codes = F.array_distinct("equation.box_codes").alias("codes")
    parsed_columns = _parse_predicate_groups(registry).alias("groups"), _column_or_null(
        registry, "formula"
    ).alias("formula")
    return checkpoint(
        get_latest_scripts(registry).select(
            NAME, "entry_id", entry_key(registry), codes, *parsed_columns
        )
    )


def _value_lists_sql(column: str) -> str:
    """Return a SQL expression for the value lists of the predicate ``groups`` that filter on ``column``."""
    return f"filter(groups, tested -> tested.column_name = '{column}').values"


def _build_script_filters(scripts: DataFrame, *keys: str) -> DataFrame:
    """Build each script's filter, intersecting the values of predicate groups on the same column."""

    def build_allowed_values_sql(column: str) -> str:
        value_lists = _value_lists_sql(column)
        return f"aggregate({value_lists}, get({value_lists}, 0), (so_far, listed) -> array_intersect(so_far, listed))"

    return scripts.select(*keys, FULL.struct(build_allowed_values_sql).alias("allowed"))


def _sum_by_filter(filters: DataFrame, positions: DataFrame, *keys: str) -> DataFrame:
    """Sum the positions that match each filter."""
    return roll_up_cells(
        FilterMatcher(filters).match(sum_positions(positions, FULL.of_row())), *keys
    )
