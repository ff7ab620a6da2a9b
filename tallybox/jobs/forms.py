"""Convert a folder of XML forms to one CSV table per form version, and merge forms into the mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.operators.forms import deduplicate_form_versions, get_latest_box_rows
from tallybox.operators.keyed import null_safe_join
from tallybox.session import checkpoint
from tallybox.sources.files import FileSource
from tallybox.sources.form_csv import read_form_tables, write_form_tables
from tallybox.sources.form_xml import (
    FILE_ORDER,
    to_mapping_rows,
    form_source,
    is_form_file,
    parse_forms_eagerly,
    parse_listed_forms,
    filter_invalid_forms,
    filter_valid_forms,
)
from tallybox.sources.stored import StoredTable
from tallybox.vocabulary import BOX, MAPPING_COLUMNS


class FormArchive:
    """An output folder with one CSV file per form version and a ledger of all processed files.

    A version is recorded in the ledger only after its CSV file is complete, and only then is it
    considered committed. A CSV file is never written twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.csv_folder = f"{path}/csv"
        self._ledger = StoredTable(spark, f"{path}/ledger")

    def ingest(self, files: DataFrame | FileSource) -> None:
        """Ingest files that are new or modified since they were last processed. No other files are opened."""
        is_file_source = isinstance(files, FileSource)
        new_files = self._ledger.unseen(
            files.listing() if is_file_source else files, FILE_ORDER
        )
        if self._ledger.exists() and (new_files := checkpoint(new_files)).isEmpty():
            return
        forms = (
            checkpoint(parse_listed_forms(files, new_files))
            if is_file_source
            else parse_forms_eagerly(new_files)
        )
        unique_versions = deduplicate_form_versions(
            filter_valid_forms(forms).select("form_key", *FILE_ORDER)
        )
        new_version_files = self._ledger.unseen(unique_versions, ["form_key"]).select(
            "file_name", F.lit(True).alias("creates")
        )
        write_form_tables(
            forms.join(new_version_files, "file_name", "left_semi"), self.csv_folder
        )

        outcome = (
            F.when(F.isnotnull("reason"), "UNUSABLE")
            .when(F.col("creates"), "CREATED")
            .otherwise("EXISTS")
        )
        parsed_files = forms.join(new_version_files, "file_name", "left").select(
            *FILE_ORDER,
            outcome.alias("outcome"),
            "form_key",
            "reason",
            F.array_size("boxes").alias("n_boxes"),
        )
        ignored_files = new_files.filter(~is_form_file()).select(
            *FILE_ORDER, F.lit("IGNORED").alias("outcome")
        )
        ledger_rows = parsed_files.unionByName(ignored_files, allowMissingColumns=True)
        self._ledger.append(
            ledger_rows.withColumn("run_no", F.lit(self._ledger.version + 1))
        )

    def rows(self) -> DataFrame:
        """Read the rows of all archived CSV files."""
        return read_form_tables(
            self._ledger.read().filter("outcome = 'CREATED'"), self.csv_folder
        )

    def account(self) -> DataFrame:
        """Return each file's ``outcome`` and any ``reason``, with the run that stored its version and the row count."""
        ledger = self._ledger.read()
        created = ledger.filter("outcome = 'CREATED'")
        versions = created.selectExpr(
            "form_key", "run_no AS created_in_run", "bigint(n_boxes) AS n_rows"
        )
        return null_safe_join(
            ledger.select("file_name", "outcome", "reason", "form_key"),
            versions,
            ["form_key"],
            "left",
        )


def ingest_form_folder(spark: SparkSession, folder: str, output: str) -> FormArchive:
    """Incrementally ingest the XML files in ``folder``, excluding subfolders, into the archive at ``output``."""
    archive = FormArchive(spark, output)
    archive.ingest(form_source(spark, folder))
    return archive


class StoredMapping:
    """A mapping table that forms are upserted into by box code, with a quarantine table for invalid input.

    Each row has an ``action``: ``KEPT`` from the initial mapping, or ``REPLACED`` or ``INSERTED`` by
    its ``source_file``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = StoredTable(spark, f"{path}/mapping", key=[BOX])
        self._quarantine = StoredTable(spark, f"{path}/quarantine", key=["file_name"])

    def start_from(self, mapping: DataFrame) -> "StoredMapping":
        """Initialize the table from ``mapping``, unless the table already exists."""
        if not self._rows.exists():
            null_source = F.lit(None).cast(
                "struct<modified_at:timestamp,file_name:string>"
            )
            rows = mapping.select(
                *MAPPING_COLUMNS,
                *[null_source[name].alias(name) for name in FILE_ORDER],
            )
            self._quarantine.replace(_get_rows_missing_box(rows))
            self._rows.replace(
                rows.filter(F.isnotnull(BOX))
                .distinct()
                .withColumn("action", F.lit("KEPT"))
            )
        return self

    def merge(self, files: DataFrame) -> None:
        """Upsert each box's rows from the latest file containing it, if that file is newer than the stored source."""
        forms = parse_forms_eagerly(files)
        rows_missing_box = _get_rows_missing_box(
            to_mapping_rows(filter_valid_forms(forms), *FILE_ORDER)
        )
        self._quarantine.upsert(
            rows_missing_box.unionByName(
                filter_invalid_forms(forms), allowMissingColumns=True
            )
        )

        source = F.struct(*FILE_ORDER)
        stored_sources = (
            self._rows.read()
            .select(BOX, source.alias("stored_source"), "action")
            .distinct()
        )
        action = F.when(F.col("action").isin("KEPT", "REPLACED"), "REPLACED").otherwise(
            "INSERTED"
        )
        updates = (
            get_latest_box_rows(filter_valid_forms(forms))
            .join(stored_sources, BOX, "left")
            .filter(F.isnull("stored_source") | (source > F.col("stored_source")))
        )
        self._rows.upsert(
            updates.select(
                *MAPPING_COLUMNS, *FILE_ORDER, action.alias("action")
            ).distinct()
        )

    def read(self) -> DataFrame:
        """Return the distinct mapping rows with their ``action`` and ``source_file``."""
        return self._rows.read().select(
            *MAPPING_COLUMNS, "action", F.col("file_name").alias("source_file")
        )

    def quarantined(self) -> DataFrame:
        """Return invalid files and rows without a box code, each with its ``reason``."""
        return self._quarantine.read()


def _get_rows_missing_box(rows: DataFrame) -> DataFrame:
    return rows.filter(F.isnull(BOX)).withColumn(
        "reason", F.lit("the row has no box code")
    )
