"""Input table schemas and readers. A data directory holds one ``<name>.parquet`` file or directory per table."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallybox.sizing import ensure_scan_parallelism
from tallybox.sources.catalog import CatalogTable
from tallybox.sources.files import FileSource
from tallybox.sources.stored import StoredTable
from tallybox.vocabulary import AMOUNT, MAPPING_COLUMNS

PARSED_EQUATION_TYPE = "struct<original_equation:string,operators:array<string>,box_codes:array<string>,execution_order:string>"

_MAPPING_SCHEMA = ", ".join(f"{column} string" for column in MAPPING_COLUMNS)

SCHEMAS = {
    "box_mapping": _MAPPING_SCHEMA,
    "box_positions": (
        "position_id bigint, reporter_id bigint, bank_group string, period_end date, received_at timestamp, "
        f"{_MAPPING_SCHEMA}, country string, {AMOUNT} decimal(18,2)"
    ),
    "country_groups": "group_name string, country string",
    "entry_batches": "batch_id bigint, written_at timestamp, payload string",
    "equation_files": "file_name string, uploaded_at timestamp, content string",
    "equation_list": "row_id bigint, uploaded_at timestamp, aggregate_names string, equations string",
    "mapping_forms": "file_name string, modified_at timestamp, content string",
    "model_replies": (
        "reply_id bigint, stage string, replied_at timestamp, "
        "entries array<struct<aggregate_name:string,equation:string>>, reply string"
    ),
    "script_registry": (
        f"entry_id bigint, aggregate_name string, equation {PARSED_EQUATION_TYPE}, sql_query string, "
        "prompt_version int, created_at timestamp"
    ),
}

# Equation lists use plural column names; all other tables use the singular.
EQUATION_HEADERS = {"aggregate_names": "aggregate_name", "equations": "equation"}

CATALOG_PREFIX = "table:"

# Input to a streaming job: a streaming DataFrame, the writes to a stored table, or the files in a directory.
StreamSource = DataFrame | StoredTable | FileSource

_FILES_PER_BATCH = 1000
# By default, a file stream ignores late files that are over a week older than the latest file.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return df.withColumnsRenamed(EQUATION_HEADERS)


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with enough partitions to parse its text on all cores."""
    df = read_table(spark, data_dir, table_name)
    return ensure_scan_parallelism(df, df.columns[0])


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> StreamSource:
    """Read an input table as a stream that picks up new files as they are added."""
    return open_stream(spark, f"{data_dir}/{table_name}.parquet", table_name)


def open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table (``table:NAME``), a stored table written by a job, or Parquet files."""
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
    elif (stored_table := StoredTable(spark, location)).exists():
        df = stored_table.read()
    else:
        df = spark.read.parquet(location)
    return df.withColumnsRenamed(EQUATION_HEADERS)


def get_append_table(spark: SparkSession, location: str) -> CatalogTable | StoredTable:
    """Return the append target for ``table:NAME`` or a directory path. The table need not exist yet."""
    if str(location).startswith(CATALOG_PREFIX):
        return CatalogTable(spark, location.removeprefix(CATALOG_PREFIX))
    return StoredTable(spark, location)


def open_stream(spark: SparkSession, location: str, table_name: str) -> StreamSource:
    """Streaming version of :func:`open_table`. Parquet files must match the schema of input table ``table_name``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=_FILES_PER_BATCH, maxFileAge=_MAX_FILE_AGE
    )
    if location.startswith(CATALOG_PREFIX):
        df = reader.table(location.removeprefix(CATALOG_PREFIX))
    elif (stored_table := StoredTable(spark, location)).exists():
        return stored_table
    else:
        # File streams reject a path to a single file but accept a glob that matches one.
        parent_dir, basename = posixpath.split(location.rstrip("/"))
        df = reader.schema(SCHEMAS[table_name]).parquet(
            posixpath.join(parent_dir, f"{{{basename}}}")
        )
    return df.withColumnsRenamed(EQUATION_HEADERS)
