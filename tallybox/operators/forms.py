"""Derive mapping updates and diffs from parsed XML forms. ``forms`` holds valid forms, one row per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybox.operators.filters import (
    FULL_WITHOUT_LABELS,
    TEMPLATE,
    build_box_filters,
    diff_filter_values,
)
from tallybox.operators.keyed import (
    get_earliest_per_key,
    with_adjacent_rows,
    null_safe_join,
    get_latest_per_key,
)
from tallybox.operators.simple import (
    Selection,
    sum_positions,
    template_keys,
    total_where,
)
from tallybox.sources.form_xml import (
    BOX_TABLE_FIELDS,
    FILE_ORDER,
    explode_box_elements,
    to_mapping_rows,
)
from tallybox.vocabulary import BOX, DIMENSIONS, MAPPING_COLUMNS, NAME

# Bit flags for the two versions being compared.
_NEWER, _OLDER = 1, 2


def deduplicate_form_versions(forms: DataFrame) -> DataFrame:
    """Keep the earliest file per ``form_key``, ignoring later files for the same version."""
    return get_earliest_per_key(forms, ["form_key"], FILE_ORDER)


def newest_of_each_form(forms: DataFrame) -> DataFrame:
    """Return the latest file per ``form_name``, regardless of its declared version."""
    return get_latest_per_key(forms, ["form_name"], FILE_ORDER)


def get_latest_box_rows(forms: DataFrame) -> DataFrame:
    """Return each box's mapping rows from the latest file that contains it. Scans ``forms`` twice."""
    mapping_rows = (
        to_mapping_rows(forms, *FILE_ORDER).filter(F.isnotnull(BOX)).drop("row_no")
    )
    latest_files = get_latest_per_key(
        mapping_rows.select(BOX, *FILE_ORDER), [BOX], FILE_ORDER
    )
    return mapping_rows.join(latest_files, [BOX, *FILE_ORDER], "left_semi")


def upsert_form_boxes(mapping: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the mapping with the forms' boxes upserted, replacing any existing rows for those boxes."""
    unchanged_rows = null_safe_join(
        mapping, to_mapping_rows(forms).select(BOX).distinct(), [BOX], "left_anti"
    )
    return unchanged_rows.select(*MAPPING_COLUMNS).union(
        get_latest_box_rows(forms).select(*MAPPING_COLUMNS)
    )


def compute_total_changes(
    aggregates: DataFrame, mapping: DataFrame, forms: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the simple aggregates whose total would change if the forms were merged, with the difference."""
    aggregate_codes = aggregates.select(NAME, "scope", "codes")
    new_filters, old_filters = (
        build_box_filters(aggregate_codes, mapping_rows, TEMPLATE).withColumn(
            "side", F.lit(side)
        )
        for side, mapping_rows in (
            (_NEWER, upsert_form_boxes(mapping, forms)),
            (_OLDER, mapping),
        )
    )
    matches = Selection(new_filters.union(old_filters)).matches(
        sum_positions(positions, *template_keys())
    )
    totals = matches.groupBy(NAME).agg(
        total_where(F.col("side") == _OLDER).alias("total_before"),
        total_where(F.col("side") == _NEWER).alias("total_after"),
    )
    return totals.withColumn(
        "difference", F.col("total_after") - F.col("total_before")
    ).filter("difference <> 0")


def compute_filter_changes(
    aggregates: DataFrame, mapping: DataFrame, forms: DataFrame
) -> DataFrame:
    """Return the filter values that each simple aggregate would gain or lose if the forms were merged."""
    aggregate_codes = aggregates.select(NAME, "codes")
    new_filters, old_filters = (
        build_box_filters(aggregate_codes, mapping_rows, TEMPLATE)
        for mapping_rows in (upsert_form_boxes(mapping, forms), mapping)
    )
    return diff_filter_values(new_filters, old_filters, NAME).select(
        NAME,
        F.col("column_name").alias("dimension"),
        F.col("value").alias("bare_value"),
        F.when(F.col("in_first"), "GAINED").otherwise("LOST").alias("change"),
    )


def diff_form_versions(forms: DataFrame) -> DataFrame:
    """Return the boxes added, removed, relabelled or recoded in each form version. Scans ``forms`` twice."""
    versions = deduplicate_form_versions(forms.drop(*BOX_TABLE_FIELDS))
    version_pairs = with_adjacent_rows(
        versions, ["form_name", "root_tag"], FILE_ORDER, ["version", "file_name"]
    ).filter("place > 1")
    file_by_side = F.create_map(
        F.lit(_NEWER), "file_name", F.lit(_OLDER), "previous.file_name"
    )
    paired_files = version_pairs.select(
        "form_key",
        F.col("previous.version").alias("previous_version"),
        F.explode(file_by_side).alias("side", "file_name"),
    )
    paired_forms = paired_files.join(
        forms.select("file_name", *BOX_TABLE_FIELDS).hint("merge"), "file_name"
    )
    mapping_rows = to_mapping_rows(
        paired_forms.repartition("form_key"), "form_key", "previous_version", "side"
    ).filter(F.isnotnull(BOX))

    # Track which versions contain each exact row, then each row ignoring labels, then each box.
    box_keys = ["form_key", BOX, "previous_version"]
    side_mask = F.bit_or("side").alias("side")
    any_unmatched = F.bool_or(F.col("side") != _NEWER + _OLDER)
    box_diffs = (
        mapping_rows.groupBy(*box_keys, *DIMENSIONS)
        .agg(side_mask)
        .groupBy(*box_keys, FULL_WITHOUT_LABELS.of_row())
        .agg(side_mask, any_unmatched.alias("differs"))
        .groupBy(*box_keys)
        .agg(
            side_mask,
            any_unmatched.alias("recoded"),
            F.bool_or("differs").alias("differs"),
        )
    )
    change_type = (
        F.when(F.col("side") == _NEWER, "ADDED")
        .when(F.col("side") == _OLDER, "REMOVED")
        .when(F.col("recoded"), "RECODED")
        .otherwise("RELABELLED")
    )
    return box_diffs.filter("differs").select(*box_keys, change_type.alias("change"))


def profile_attributes(forms: DataFrame) -> DataFrame:
    """Profile each form's box attributes: completeness, cardinality and whether each is a known mapping column."""
    keys = ["form_name", "attribute"]
    file_counts = (
        forms.select("form_name", F.explode("attributes").alias("attribute"))
        .groupBy(keys)
        .count()
    )
    element_counts = forms.groupBy("form_name").agg(
        F.sum(F.size("boxes")).alias("n_elements")
    )
    value_counts = (
        explode_box_elements(forms)
        .select(
            "form_name",
            F.inline(F.arrays_zip("attributes", "values")).alias("attribute", "value"),
        )
        .groupBy(keys)
        .agg(
            F.count("value").alias("n_filled"),
            F.count_distinct("value").alias("n_values"),
        )
    )
    return null_safe_join(
        file_counts.join(value_counts, keys), element_counts, ["form_name"]
    ).select(
        *keys,
        F.col("count").alias("n_files"),
        "n_filled",
        (F.col("n_elements") - F.col("n_filled")).alias("n_unfilled"),
        "n_values",
        F.col("attribute").isin(*MAPPING_COLUMNS).alias("known"),
    )
