"""Parse, classify and validate equations.

``equations`` has the columns ``row_id``, ``uploaded_at``, ``aggregate_name`` and ``equation``, and may
contain multiple rows per name. ``latest_equations`` is deduplicated to one row per name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.functions.equations import (
    sorted_distinct,
    extract_bank_scope,
    box_codes,
    classify_equation,
    extract_distinct_codes,
    has_brackets,
    extract_bracket_content,
    is_medium,
    parse_equation,
    scope_to_bank_groups,
)
from tallybox.functions.grammar import has_balanced_brackets, is_expression
from tallybox.functions.text import is_blank, normalize_whitespace
from tallybox.operators.keyed import with_adjacent_rows, get_latest_per_key
from tallybox.vocabulary import BOX, NAME


def _filter_named(equations: DataFrame) -> DataFrame:
    return equations.filter(F.col(NAME).isNotNull())


def get_latest_equations(equations: DataFrame) -> DataFrame:
    """Return the latest ``row_id`` and ``equation`` for each aggregate name."""
    return get_latest_per_key(
        _filter_named(equations).select(NAME, "row_id", "equation"), [NAME], ["row_id"]
    )


def with_codes(latest_equations: DataFrame) -> DataFrame:
    """Add each equation's distinct box ``codes`` and its bank-group ``scope``."""
    return latest_equations.withColumns(
        {
            "codes": extract_distinct_codes("equation"),
            "scope": extract_bank_scope("equation"),
        }
    )


def select_simple_aggregates(latest_equations: DataFrame) -> DataFrame:
    """Select aggregates whose equation uses only addition, and apply :func:`with_codes`."""
    return with_codes(latest_equations.filter(~is_medium("equation")))


def select_medium_aggregates(latest_equations: DataFrame) -> DataFrame:
    """Select aggregates whose equation uses multiplication, division or subtraction."""
    return latest_equations.filter(is_medium("equation"))


def explode_box_codes(aggregates: DataFrame) -> DataFrame:
    """Explode ``codes`` into one row per aggregate and ``boxc``."""
    return aggregates.select(NAME, F.explode("codes").alias(BOX))


def parse(equations: DataFrame) -> DataFrame:
    """Parse each equation into its operators and box codes."""
    return equations.select(
        "row_id", NAME, parse_equation(F.col("equation")).alias("parsed")
    ).select("row_id", NAME, "parsed.*")


def classify(equations: DataFrame) -> DataFrame:
    """Return each equation's category, whether it has brackets, and the bank groups in its scope."""
    return equations.select(
        "row_id",
        NAME,
        classify_equation("equation").alias("category"),
        has_brackets("equation").alias("has_brackets"),
        F.when(
            F.col("equation").isNotNull(),
            scope_to_bank_groups(extract_bank_scope("equation")),
        ).alias("bank_groups"),
    )


def normalize_equations(equations: DataFrame) -> DataFrame:
    """Normalize each equation's whitespace and extract the text inside its outermost brackets."""
    normalized = equations.select(
        "row_id", normalize_whitespace("equation").alias("clean_equation")
    )
    return normalized.withColumn(
        "inner_text", extract_bracket_content(F.col("clean_equation"))
    )


def validation_status() -> Column:
    """Return ``OK``, or the first validation error for a row's name or equation."""
    return (
        F.when(is_blank(NAME), "NO_NAME")
        .when(is_blank("equation"), "EMPTY")
        .when(is_expression("equation"), "OK")
        .when(has_balanced_brackets("equation"), "SYNTAX")
        .otherwise("BRACKETS")
    )


def summarize_superseded_rows(equations: DataFrame) -> DataFrame:
    """Return the latest row per name, with counts of the rows it supersedes and of those whose equation differs."""
    latest_upload = F.max(F.struct("row_id", "uploaded_at"))
    variants = (
        _filter_named(equations)
        .groupBy(NAME, "equation")
        .agg(latest_upload.alias("last"), F.count("*").alias("n_rows"))
    )
    latest_variant = F.max_by(F.struct("last.*", "equation", "n_rows"), "last.row_id")
    summary = variants.groupBy(NAME).agg(
        latest_variant.alias("winner"), F.sum("n_rows").alias("n_rows")
    )
    return summary.select(
        NAME,
        "winner.row_id",
        "winner.uploaded_at",
        "winner.equation",
        (F.col("n_rows") - 1).alias("n_superseded"),
        (F.col("n_rows") - F.col("winner.n_rows")).alias("n_conflicting"),
    )


def revisions(equations: DataFrame) -> DataFrame:
    """Return each aggregate's revision history, with validity intervals and the codes added and removed."""
    versions = _filter_named(equations).select(
        "row_id",
        NAME,
        "uploaded_at",
        sorted_distinct(box_codes("equation")).alias("codes"),
    )
    previous_codes = F.coalesce("previous.codes", F.array())
    return with_adjacent_rows(
        versions, [NAME], ["row_id"], ["uploaded_at", "codes"]
    ).select(
        "row_id",
        NAME,
        F.col("place").cast("int").alias("revision"),
        F.col("uploaded_at").alias("valid_from"),
        F.col("following.uploaded_at").alias("valid_to"),
        F.array_except("codes", previous_codes).alias("added"),
        F.array_except(previous_codes, "codes").alias("removed"),
    )
