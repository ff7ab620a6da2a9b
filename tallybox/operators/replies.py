"""Parsing of chat model replies: free text expected to contain one SQL statement per requested entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.functions.dates import utc_date
from tallybox.functions.equations import extract_distinct_codes
from tallybox.functions.sql_text import extract_lookup_codes
from tallybox.functions.text import find_all, quote_text
from tallybox.operators.keyed import null_safe_join
from tallybox.vocabulary import BOX, MAPPING_COLUMNS, MAPPING_TABLE, NAME

LOOKUP_STAGE = "lookup"
FINAL_STAGE = "final"
# Medium scripts are not SELECT * statements, so their replies are kept separate from the final stage.
MEDIUM_STAGE = "medium"
ENTRY_KEY = ("reply_id", "entry_no")

# Replies to this package's own prompts record their source drafts table and prompt version.
ORIGIN = "origin"
_DRAFT_COLUMNS = (ORIGIN, "prompt_version")

# Statement patterns for lookup-stage and final-stage replies. A match ends at the first semicolon.
LOOKUP_STATEMENT_PATTERN = r"(?s)SELECT.*?;"
FINAL_STATEMENT_PATTERN = r"(?s)SELECT \*.*?;"

# This package's prompts specify quoting rules, so in their replies a quoted semicolon does not end a statement.
_TO_UNQUOTED_SEMICOLON = r"""(?:[^;'"]++|'[^']*+'|"[^"]*+")*+;"""


def get_entry_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a reply entry."""
    return [ORIGIN, *ENTRY_KEY] if ORIGIN in df.columns else list(ENTRY_KEY)


def _with_statements(replies: DataFrame) -> DataFrame:
    def find_statements(final_pattern: str, other_pattern: str) -> Column:
        reply = F.coalesce("reply", F.lit(""))
        is_final = F.col("stage") == FINAL_STAGE
        return F.when(is_final, find_all(reply, final_pattern)).otherwise(
            find_all(reply, other_pattern)
        )

    statements = find_statements(FINAL_STATEMENT_PATTERN, LOOKUP_STATEMENT_PATTERN)
    if "prompt_version" in replies.columns:
        draft_statements = find_statements(
            rf"SELECT \*{_TO_UNQUOTED_SEMICOLON}", f"SELECT{_TO_UNQUOTED_SEMICOLON}"
        )
        statements = F.when(F.isnull("prompt_version"), statements).otherwise(
            draft_statements
        )
    return replies.withColumn("statements", statements)


def _get_draft_columns(replies: DataFrame) -> list[str]:
    return [column for column in _DRAFT_COLUMNS if column in replies.columns]


def _zip_entries_and_statements(replies: DataFrame) -> DataFrame:
    """Pair each reply's entries and statements by index, padding the shorter array with nulls."""
    zipped = _with_statements(replies).select(
        "reply_id",
        "stage",
        *_get_draft_columns(replies),
        F.size("entries").alias("n_entries"),
        F.posexplode(F.arrays_zip("entries", "statements")).alias("index", "pair"),
    )
    return zipped.selectExpr(
        "reply_id",
        "stage",
        *_get_draft_columns(replies),
        "index + 1 AS number",
        "index < n_entries AS was_asked",
        "pair.entries.*",
        "pair.statements AS statement",
    )


def extract_statements(replies: DataFrame) -> DataFrame:
    """Return one row per statement, with the aggregate name of the entry at the same index, if any."""
    statements = _zip_entries_and_statements(replies).filter(F.isnotnull("statement"))
    return statements.select(
        "reply_id", F.col("number").alias("statement_no"), "statement", NAME
    )


def pair_entries_with_statements(replies: DataFrame) -> DataFrame:
    """Return each entry with its ``equation`` and its ``statement`` (null if the reply has too few statements)."""
    requested = (
        _zip_entries_and_statements(replies)
        .filter("was_asked")
        .withColumnRenamed("number", "entry_no")
    )
    return requested.select(
        *ENTRY_KEY, "stage", NAME, "equation", "statement", *_get_draft_columns(replies)
    )


def filter_complete_replies(replies: DataFrame) -> DataFrame:
    """Return the replies whose statement count equals the number of requested entries."""
    return (
        _with_statements(replies)
        .filter(F.size("statements") == F.size("entries"))
        .drop("statements")
    )


def _is_missing_code(equation: Column, statement: Column) -> Column:
    """Check whether any of the equation's codes is missing from the statement's quoted literals."""
    return F.exists(
        extract_distinct_codes(equation),
        lambda code: ~statement.contains(quote_text(code, "'")),
    )


def audit_pairing(replies: DataFrame) -> DataFrame:
    """Count statements that are missing, surplus or mismatched with their entry, per stage and UTC month."""
    shortfall = F.size("entries") - F.size("statements")
    mismatches = F.zip_with("entries.equation", "statements", _is_missing_code)
    counts = {
        "n_entries": F.size("entries"),
        "n_unanswered": F.greatest(shortfall, F.lit(0)),
        "n_surplus": F.greatest(-shortfall, F.lit(0)),
        "n_mismatched": F.size(F.filter(mismatches, lambda mismatched: mismatched)),
    }
    return (
        _with_statements(replies)
        .groupBy("stage", F.trunc(utc_date("replied_at"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_replies"),
            *[F.sum(count).alias(name) for name, count in counts.items()],
        )
    )


def parse_lookups(replies: DataFrame) -> DataFrame:
    """Return each lookup-stage entry with the ``codes`` parsed from its statement, or an ``error``."""
    is_missing = F.isnull("statement")
    is_malformed = F.isnull("codes")
    error_message = F.concat(
        F.lit(f"not a lookup of quoted codes in {MAPPING_TABLE}: "), "statement"
    )
    return (
        pair_entries_with_statements(replies.filter(F.col("stage") == LOOKUP_STAGE))
        .withColumn("codes", extract_lookup_codes("statement"))
        .select(
            *ENTRY_KEY,
            NAME,
            F.when(is_missing, "NO_STATEMENT")
            .when(is_malformed, "ERROR")
            .otherwise("OK")
            .alias("status"),
            "codes",
            F.when(is_missing, "the reply has no statement for this entry")
            .when(is_malformed, error_message)
            .alias("error"),
        )
    )


def resolve_lookups(entries: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the matching mapping rows for each entry from :func:`parse_lookups`."""
    lookup_codes = entries.select(*ENTRY_KEY, NAME, F.explode("codes").alias(BOX))
    return lookup_codes.join(mapping, BOX).select(*ENTRY_KEY, NAME, *MAPPING_COLUMNS)


def summarize_lookups(entries: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count the matching mapping rows and list the matched boxes for each entry from :func:`parse_lookups`."""
    matches = (
        null_safe_join(
            entries.select(*ENTRY_KEY, F.explode("codes").alias(BOX)),
            mapping.groupBy(BOX).count(),
            [BOX],
        )
        .groupBy(*ENTRY_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sort_array(F.collect_list(BOX)).alias("boxes"),
        )
    )
    is_valid = F.isnull("error")
    return entries.join(matches, list(ENTRY_KEY), "left").select(
        *ENTRY_KEY,
        NAME,
        "status",
        F.when(is_valid, F.zeroifnull("n_rows")).alias("n_rows"),
        F.when(is_valid, F.coalesce("boxes", F.array())).alias("boxes_found"),
        "error",
    )
