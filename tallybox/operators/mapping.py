"""Lookup, cleaning and validation of the mapping from box codes to dimension values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.functions.text import NULL_SENTINEL, bare_value, extract_dimension_label
from tallybox.operators.equations import explode_box_codes
from tallybox.operators.filters import (
    Signature,
    explode_allowed_values,
    build_box_filters,
)
from tallybox.operators.keyed import null_safe_join
from tallybox.vocabulary import (
    BOX,
    CODED_DIMENSIONS,
    DIMENSIONS,
    MAPPING_COLUMNS,
    NAME,
    TEMPLATE_DIMENSIONS,
)

PROFILE_SIGNATURE = Signature(("table_c", *CODED_DIMENSIONS), ignore_labels=True)


def _strip_labels(columns: Sequence[str]) -> list[Column]:
    return [bare_value(column).alias(column) for column in columns]


def _count_rows_by_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key in each table, with one count column named after each keyword argument."""
    combined, *other_counts = [
        df.groupBy(*keys).agg(
            *[
                (F.count("*") if column == name else F.lit(0)).alias(column)
                for column in tables
            ]
        )
        for name, df in tables.items()
    ]
    for counts in other_counts:
        combined = combined.unionByName(counts)
    return combined.groupBy(*keys).agg(
        *[F.sum(column).alias(column) for column in tables]
    )


def without_labels(mapping: DataFrame) -> DataFrame:
    """Strip the labels from all dimensions of the mapping, leaving only the codes."""
    return mapping.select(BOX, *_strip_labels(DIMENSIONS))


def get_aggregate_dimensions(aggregates: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the mapping rows for each aggregate's box codes."""
    return (
        explode_box_codes(aggregates).join(mapping, BOX).select(NAME, *MAPPING_COLUMNS)
    )


def profile_dimensions(aggregates: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct codes of each aggregate's boxes per dimension, and whether there is exactly one."""
    filters = build_box_filters(
        aggregates.select(NAME, "codes"), mapping, PROFILE_SIGNATURE
    )
    dimension_values = explode_allowed_values(filters, NAME).withColumn(
        "bare_values", F.sort_array(F.array_remove("values", NULL_SENTINEL))
    )
    n_distinct = F.size("bare_values")
    return dimension_values.select(
        NAME,
        F.col("column_name").alias("dimension"),
        n_distinct.alias("n_distinct"),
        "bare_values",
        (F.size("values") > n_distinct).alias("has_null"),
        F.when(n_distinct == 1, F.get("bare_values", 0)).alias("single_value"),
    )


def find_conflicts(mapping: DataFrame) -> DataFrame:
    """Classify duplicate boxes as ``REPEAT`` (identical rows), ``LABEL`` (labels differ) or ``CONFLICT`` (codes differ)."""

    def has_multiple_values(*columns: Column | str) -> Column:
        return F.min(F.struct(*columns)) != F.max(F.struct(*columns))

    conflicting_dims = F.array_compact(
        F.array(
            *[
                F.when(has_multiple_values(bare_value(name)), name)
                for name in sorted(DIMENSIONS)
            ]
        )
    )
    duplicate_boxes = (
        mapping.filter(F.isnotnull(BOX)).groupBy(BOX).count().filter("count > 1")
    )
    box_stats = (
        null_safe_join(mapping, duplicate_boxes, [BOX], "left_semi")
        .groupBy(BOX)
        .agg(
            F.count("*").alias("n_rows"),
            has_multiple_values(*DIMENSIONS).alias("differs"),
            conflicting_dims.alias("conflicting"),
        )
    )
    kind = (
        F.when(F.size("conflicting") > 0, "CONFLICT")
        .when(F.col("differs"), "LABEL")
        .otherwise("REPEAT")
    )
    return box_stats.select(BOX, "n_rows", kind.alias("kind"), "conflicting")


def find_shared_signatures(mapping: DataFrame) -> DataFrame:
    """Find template signatures shared by multiple boxes. Referencing any one of those boxes sums them all."""
    return (
        mapping.groupBy(*_strip_labels(TEMPLATE_DIMENSIONS))
        .agg(F.sort_array(F.collect_set(BOX)).alias("boxes"))
        .withColumn("n_boxes", F.size("boxes"))
        .filter("n_boxes > 1")
    )


def count_box_usage(
    aggregates: DataFrame, mapping: DataFrame, positions: DataFrame
) -> DataFrame:
    """Count aggregate references, mapping rows and positions per box code; ``status`` is the first failed check."""
    referenced_boxes = explode_box_codes(aggregates)
    counts = _count_rows_by_key(
        [BOX],
        n_aggregates=referenced_boxes,
        n_mapping_rows=mapping,
        n_positions=positions,
    )
    status = (
        F.when(F.col("n_mapping_rows") == 0, "UNMAPPED")
        .when(F.col("n_aggregates") == 0, "UNUSED")
        .when(F.col("n_positions") == 0, "UNREPORTED")
        .otherwise("OK")
    )
    return counts.filter(F.isnotnull(BOX)).withColumn("status", status)


def propose_missing_rows(mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """Propose a mapping row for each reported but unmapped box, using its most frequent combination of codes.

    ``support`` is the fraction of the box's ``n_positions`` that match the proposed row in every dimension.
    """
    position_counts = (
        positions.filter(F.isnotnull(BOX))
        .groupBy(BOX, *_strip_labels(DIMENSIONS))
        .count()
    )
    # An anti join would be pushed below the aggregation and shuffle every position.
    mapped_boxes = mapping.select(BOX, F.lit(True).alias("known")).distinct()
    unmapped = null_safe_join(position_counts, mapped_boxes, [BOX], "left").filter(
        F.isnull("known")
    )
    most_frequent = F.max(F.struct("count", *DIMENSIONS)).alias("usual")
    box_stats = unmapped.groupBy(BOX).agg(
        most_frequent, F.sum("count").alias("n_positions")
    )
    support = (F.col("usual.count") / F.col("n_positions")).alias("support")
    return box_stats.select(
        BOX, *[f"usual.{name}" for name in DIMENSIONS], "n_positions", support
    )


def build_label_dictionary(mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each code's labels with usage counts, flagging the most frequent in the mapping as ``preferred``."""

    def unpivot_dimensions(df: DataFrame) -> DataFrame:
        return df.unpivot([], list(CODED_DIMENSIONS), "dimension", "value").filter(
            F.isnotnull("value")
        )

    label_counts = (
        _count_rows_by_key(
            ["dimension", "value"],
            n_mapping_rows=unpivot_dimensions(mapping),
            n_positions=unpivot_dimensions(positions),
        )
        .groupBy(
            "dimension",
            bare_value("value").alias("code"),
            extract_dimension_label("value").alias("label"),
        )
        .agg(
            F.sum("n_mapping_rows").alias("n_mapping_rows"),
            F.sum("n_positions").alias("n_positions"),
        )
    )
    sort_key = F.when(
        F.col("label") != "",
        F.struct(-F.col("n_mapping_rows"), -F.col("n_positions"), "label"),
    )
    preferred_labels = label_counts.groupBy("dimension", "code").agg(
        F.min_by("label", sort_key).alias("best")
    )
    joined = null_safe_join(label_counts, preferred_labels, ["dimension", "code"])
    return joined.withColumn(
        "preferred", F.col("label").eqNullSafe(F.col("best"))
    ).drop("best")
