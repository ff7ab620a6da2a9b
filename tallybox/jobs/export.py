"""Export the registry as one SQL notebook per aggregate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.functions.text import encode_base64
from tallybox.operators.keyed import get_latest_per_key
from tallybox.operators.published import entry_order, get_latest_scripts
from tallybox.session import checkpoint
from tallybox.sources.files import file_name_for, read_file_text, write_files
from tallybox.sources.stored import StoredTable
from tallybox.vocabulary import NAME

# Fields shared by every workspace notebook import request.
IMPORT_OPTIONS = {"format": "SOURCE", "language": "SQL", "overwrite": True}


class NotebookExport:
    """An export folder containing script files, their import requests, and the names that have no script."""

    def __init__(self, spark: SparkSession, path: str):
        self.script_folder = f"{path}/notebooks"
        self._requests = StoredTable(
            spark, f"{path}/import_requests", file_format="json"
        )
        self._unscripted = StoredTable(spark, f"{path}/without_script")

    def write_scripts(self, scripts: DataFrame) -> None:
        """Write each aggregate's ``sql_query`` to its own file, overwriting any existing one."""
        files = scripts.select(
            _file_name().alias("file_name"), F.col("sql_query").alias("content")
        )
        write_files(files, self.script_folder, replace=True)

    def script_text(self) -> Column:
        """Return a column with the contents of each aggregate's script file."""
        return read_file_text(self.script_folder, _file_name())

    def export(self, registry: DataFrame) -> None:
        """Export the latest script for each name. Import requests are stored but not sent."""
        scripts = get_latest_scripts(registry.drop("equation", "formula"))
        self.write_scripts(scripts)
        request = _build_import_request(
            F.concat(F.lit(f"{self.script_folder}/"), _file_name())
        )
        self._requests.replace(
            scripts.select(NAME, "entry_id", request.alias("request"))
        )
        script_counts = (
            registry.filter(F.isnotnull(NAME))
            .groupBy(NAME)
            .agg(F.count("sql_query").alias("n_scripts"))
        )
        self._unscripted.replace(script_counts.filter("n_scripts = 0").select(NAME))

    def notebooks(self) -> DataFrame:
        """Return each exported file with its ``content`` and import request fields."""
        return self._requests.read().select(
            NAME,
            "entry_id",
            "request.path",
            self.script_text().alias("content"),
            F.col("request.content").alias("content_b64"),
            *[f"request.{name}" for name in IMPORT_OPTIONS],
        )

    def names_without_script(self) -> DataFrame:
        """Return the names that the latest export skipped because they have no script."""
        return self._unscripted.read()


class WorkspaceImport:
    """Builds requests to import one notebook per aggregate, named after it, into ``workspace_folder``.

    Requests are written to ``output`` as JSON Lines, one complete request body per line. Nothing is sent.
    """

    def __init__(self, spark: SparkSession, workspace_folder: str, output: str):
        self._path = F.concat(F.lit(workspace_folder.rstrip("/") + "/"), NAME)
        self._requests = StoredTable(spark, f"{output}/requests", file_format="json")
        self._names = StoredTable(spark, f"{output}/names")

    def prepare(self, registry: DataFrame) -> "WorkspaceImport":
        """Write an import request for the latest script of each aggregate with a valid notebook name."""
        has_script = F.isnotnull("sql_query")
        entries = registry.filter(F.isnotnull(NAME)).select(
            NAME, "entry_id", "sql_query", entry_order(registry)
        )
        is_invalid_name = F.col(NAME).isin("", ".", "..") | F.col(NAME).contains("/")
        status = (
            F.when(~has_script, "NO_SCRIPT")
            .when(is_invalid_name, "BAD_NAME")
            .otherwise("OK")
        )
        latest = checkpoint(
            get_latest_per_key(entries, [NAME], [has_script, "entry_order"]).withColumn(
                "status", status
            )
        )
        self._requests.replace(
            latest.filter("status = 'OK'").select(
                F.inline(F.array(_build_import_request(self._path)))
            )
        )
        self._names.replace(
            latest.select(
                NAME, F.when(has_script, F.col("entry_id")).alias("entry_id"), "status"
            )
        )
        return self

    def refused(self) -> DataFrame:
        """Return the names that have no request, with ``status`` set to ``NO_SCRIPT`` or ``BAD_NAME``."""
        return self._names.read().filter("status <> 'OK'")

    def report(self) -> DataFrame:
        """Return every name with its ``status`` and the fields of its stored request."""
        joined = self._names.read().join(
            self._requests.read(), self._path == F.col("path"), "left"
        )
        return joined.select(
            NAME,
            "entry_id",
            "status",
            "path",
            "format",
            "language",
            "content",
            "overwrite",
        )


def _build_import_request(path: Column) -> Column:
    options = [F.lit(value).alias(name) for name, value in IMPORT_OPTIONS.items()]
    return F.struct(
        path.alias("path"), encode_base64("sql_query").alias("content"), *options
    )


def _file_name() -> Column:
    return file_name_for(NAME, ".sql")


def export_registry(registry: DataFrame, folder: str) -> NotebookExport:
    """Export registry entries to a folder."""
    export = NotebookExport(registry.sparkSession, folder)
    export.export(registry)
    return export
