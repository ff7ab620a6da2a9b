"""The script registry and the jobs that publish to it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.functions.equations import classify_equation, parse_equation
from tallybox.functions.sql_text import to_sum_statement, to_spark_sql
from tallybox.jobs.intake import DISPOSITION, get_latest_complete_records
from tallybox.operators.equations import select_simple_aggregates
from tallybox.operators.keyed import find_unmatched_rows, null_safe_join
from tallybox.operators.published import (
    has_same_codes,
    get_latest_entries,
    review_drafts,
)
from tallybox.operators.rendering import with_sum_scripts
from tallybox.operators.replies import (
    ENTRY_KEY,
    FINAL_STAGE,
    MEDIUM_STAGE,
    ORIGIN,
    pair_entries_with_statements,
    get_entry_key_columns,
)
from tallybox.session import checkpoint
from tallybox.sources.entry_json import (
    explode_batch_entries,
    infer_field_columns,
    parse_payload,
)
from tallybox.sources.equation_csv import parse_equation_records, read_uploads
from tallybox.sources.stored import PART_COLUMN, StoredTable
from tallybox.sources.tables import SCHEMAS, get_append_table
from tallybox.vocabulary import NAME

# Increment whenever the text of compiled scripts changes.
SCRIPT_VERSION = 2

# Lineage columns that identify the source of an entry.
_LINEAGE_COLUMN_TYPES = {
    ORIGIN: "string",
    "batch_id": "bigint",
    "reply_id": "bigint",
    "entry_no": "int",
}

# Columns reserved by the registry; a batch cannot set them.
_RESERVED_COLUMNS = (
    *(
        "entry_id",
        "append_no",
        "created_at",
        "category",
        "action",
        "script_version",
        "position_table",
        "formula",
    ),
    *(PART_COLUMN, DISPOSITION, *_LINEAGE_COLUMN_TYPES),
)


class AppendOnlyError(RuntimeError):
    """Raised on an attempt to overwrite a catalog table registry, which this package treats as append-only."""


class Registry:
    """A table of published scripts. New entries are appended as new files and may add columns to the schema."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        initial: DataFrame | None = None,
        position_table: str | None = None,
    ):
        """Open the registry in a folder or ``table:NAME``, creating it with the ``initial`` entries if it is missing.

        If ``position_table`` is set, new scripts reference that table and run unmodified in Spark SQL.
        """
        self.position_table = position_table
        self.table = get_append_table(spark, location)
        self._receipts = (
            StoredTable(spark, f"{location}/receipts")
            if isinstance(self.table, StoredTable)
            else None
        )
        if not self.table.exists():
            self.table.append(
                spark.createDataFrame([], SCHEMAS["script_registry"])
                if initial is None
                else initial
            )

    def read(self) -> DataFrame:
        """Read all entries with their merged schema."""
        return self.table.read()

    def append(self, entries: DataFrame) -> DataFrame:
        """Append entries atomically and return them as stored."""
        append_no = self.table.version + 1
        self.table.append(self.stamped(entries))
        return self.read().filter(F.col("append_no") == append_no)

    def replace(self, entries: DataFrame) -> None:
        """Overwrite the registry with ``entries``. Previously published replies and batches still count as published."""
        if self._receipts is None:
            raise AppendOnlyError(
                f"{self.table.name} is a catalog table and only grows; keep a registry in a folder"
            )
        existing = self.read()
        missing_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _LINEAGE_COLUMN_TYPES.items()
            if name not in existing.columns
        }
        lineage = (
            existing.withColumns(missing_columns)
            .select(*_LINEAGE_COLUMN_TYPES)
            .filter(F.isnotnull("entry_no"))
        )
        self._receipts.append(
            self._receipts.unseen(lineage, list(_LINEAGE_COLUMN_TYPES))
        )
        self.table.replace(entries)

    def unpublished(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return the rows whose key, ``origin`` plus ``id_columns``, has never been published."""
        df = find_unmatched_rows(df, self.read(), [ORIGIN, *id_columns])
        return (
            df
            if self._receipts is None
            else self._receipts.unseen(df, [ORIGIN, *id_columns])
        )

    def stamped(self, entries: DataFrame) -> DataFrame:
        """Add the next append number, timestamp and category, and point scripts at ``position_table`` if it is set."""
        columns = {
            "append_no": F.lit(self.table.version + 1),
            "created_at": F.current_timestamp(),
            "category": classify_equation("equation.original_equation"),
        }
        if self.position_table:
            columns["position_table"] = F.lit(self.position_table)
            columns["sql_query"] = to_spark_sql("sql_query", self.position_table)
        return entries.withColumns(columns)


def compiled_entry_columns() -> list[Column]:
    """Return the registry columns for an aggregate whose ``sql_query`` was compiled by this package."""
    equation = parse_equation(F.col("equation")).alias("equation")
    return [
        F.col(NAME),
        equation,
        F.col("sql_query"),
        F.lit(SCRIPT_VERSION).alias("script_version"),
    ]


def publish_new_aggregates(
    current_equations: DataFrame, mapping: DataFrame, registry: Registry
) -> DataFrame:
    """Compile and publish the simple aggregates whose names are not in the registry; return the new entries."""
    new_aggregates = checkpoint(
        find_unmatched_rows(
            select_simple_aggregates(current_equations), registry.read(), [NAME]
        )
    )
    return registry.append(
        with_sum_scripts(new_aggregates, mapping).select(compiled_entry_columns())
    )


def publish_upload_folder(
    spark: SparkSession, folder: str, mapping: DataFrame, registry: Registry
) -> DataFrame:
    """Run :func:`publish_new_aggregates` on the equations in a folder of CSV files."""
    return publish_new_aggregates(
        get_latest_complete_records(
            parse_equation_records(read_uploads(spark, folder))
        ),
        mapping,
        registry,
    )


def publish_replies(
    replies: DataFrame,
    registry: Registry,
    stages: Sequence[str] = (FINAL_STAGE, MEDIUM_STAGE),
    reviewed_against: DataFrame | None = None,
) -> DataFrame:
    """Publish the statements in replies, rewriting those that select positions as sums; return the new entries.

    Each reply entry is published at most once. Replies are identified by their ID and, if present, their
    ``origin``. If a mapping is passed as ``reviewed_against``, only scripts consistent with it are published.
    """
    stage_replies = replies.filter(F.col("stage").isin(*stages))
    entries = pair_entries_with_statements(stage_replies)
    if reviewed_against is not None:
        approved = review_drafts(stage_replies, reviewed_against).filter(
            "verdict = 'OK'"
        )
        entries = null_safe_join(
            entries, approved, get_entry_key_columns(entries), "left_semi"
        )
    if ORIGIN not in entries.columns:
        entries = entries.withColumn(ORIGIN, F.lit(None).cast("string"))
    content_columns = {
        "equation": parse_equation(F.col("equation")),
        "sql_query": to_sum_statement("statement"),
    }
    return registry.append(
        registry.unpublished(entries, ENTRY_KEY)
        .withColumns(content_columns)
        .drop("stage", "statement")
    )


def publish_batches(
    batches: DataFrame,
    registry: Registry,
    quarantine_path: str,
    origin: str | None = None,
) -> DataFrame:
    """Publish the entries of any unpublished JSON batches; return the new entries.

    Fields not in the registry schema become string columns. Batches that fail to parse are quarantined.
    Producers that assign batch IDs independently must each use a distinct ``origin``.
    """
    origin_col = F.lit(origin).cast("string")
    new_batches = registry.unpublished(
        batches.withColumn(ORIGIN, origin_col), ["batch_id"]
    ).dropDuplicates(["batch_id"])
    decoded = checkpoint(
        new_batches.withColumn("objects", parse_payload(F.col("payload")))
    )
    quarantine = StoredTable(
        batches.sparkSession, quarantine_path, key=[ORIGIN, "batch_id"]
    )
    quarantine.upsert(decoded.filter(F.isnull("objects")).drop("objects"))

    registry_dtypes = dict(registry.read().dtypes)
    # String values cannot be written to nested columns.
    reserved = [
        *_RESERVED_COLUMNS,
        *(name for name, data_type in registry_dtypes.items() if "<" in data_type),
    ]
    entries = explode_batch_entries(
        decoded, infer_field_columns(decoded, registry_dtypes, reserved)
    )
    return registry.append(
        entries.withColumns(
            {"sql_query": to_sum_statement("sql_query"), ORIGIN: origin_col}
        )
    )


def compact_and_recompile(
    current_equations: DataFrame, mapping: DataFrame, registry: Registry
) -> None:
    """Compact the registry to one entry per name, compiling simple aggregates that are new, redefined or lack a script.

    Each entry's ``action`` records what this run did: ``INSERTED``, ``UPDATED`` or ``KEPT``.
    """
    latest_entries = get_latest_entries(registry.read())
    stored_state = latest_entries.selectExpr(
        NAME,
        "equation.box_codes AS stored_codes",
        "sql_query IS NOT NULL AS has_script",
    )
    outdated = checkpoint(
        select_simple_aggregates(current_equations)
        .join(stored_state, NAME, "left")
        .filter(~(has_same_codes("stored_codes") & F.col("has_script")))
    )
    action = (
        F.when(F.isnull("has_script"), "INSERTED").otherwise("UPDATED").alias("action")
    )
    compiled = registry.stamped(
        with_sum_scripts(outdated, mapping).select(*compiled_entry_columns(), action)
    )
    unchanged = latest_entries.join(outdated, NAME, "left_anti").withColumn(
        "action", F.lit("KEPT")
    )
    registry.replace(unchanged.unionByName(compiled, allowMissingColumns=True))
