"""Read and parse uploaded CSV files of aggregate names and equations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.functions.csv_text import csv_values
from tallybox.functions.text import is_blank
from tallybox.sources.files import FileSource
from tallybox.sources.tables import EQUATION_HEADERS
from tallybox.vocabulary import NAME

# Sort order for deduplication: the latest record for each name takes precedence.
RECORD_ORDER = ("uploaded_at", "file_name", "record_no")


def upload_source(spark: SparkSession, folder: str) -> FileSource:
    """Create a batch or streaming source for all files in ``folder`` and its subfolders, regardless of name."""
    return FileSource(spark, folder, subfolders=True, time_column="uploaded_at")


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files from :func:`upload_source` as ``file_name``, ``uploaded_at`` and ``content``."""
    return upload_source(spark, folder).read()


def parse_equation_records(uploads: DataFrame) -> DataFrame:
    """Parse each file into one row per data line, locating the name and equation columns by header.

    ``status`` is ``OK``, ``NO_NAME`` or ``NO_EQUATION``. A file missing a required header produces a single
    row with ``record_no`` 0 and status ``BAD_HEADER``. Blank lines are skipped and values are not trimmed.
    """
    text = F.regexp_replace("content", r"\A\uFEFF", "")
    lines = F.filter(F.split(text, r"\r?\n"), lambda line: ~is_blank(line))
    positions = F.array(
        *[
            F.array_position(F.get("records", 0), header).cast("int")
            for header in EQUATION_HEADERS
        ]
    )
    has_header = F.coalesce(F.array_min("places") > 0, F.lit(False))
    data_records = F.when(
        has_header, F.slice("records", 2, F.size("records"))
    ).otherwise(F.array(F.lit(None)))
    record_no = F.when(has_header, F.col("index") + 1).otherwise(0)
    values = [
        F.get("fields", F.col("places")[index] - 1).alias(column)
        for index, column in enumerate(EQUATION_HEADERS.values())
    ]
    status = (
        F.when(F.col("record_no") == 0, "BAD_HEADER")
        .when(F.col(NAME).isNull(), "NO_NAME")
        .when(F.col("equation").isNull(), "NO_EQUATION")
        .otherwise("OK")
    )
    # Split fields before exploding rows, or the optimizer would inline the split into downstream filters.
    return (
        uploads.select(
            "file_name", "uploaded_at", F.transform(lines, csv_values).alias("records")
        )
        .withColumn("places", positions)
        .select(
            "file_name",
            "uploaded_at",
            "places",
            F.posexplode(data_records).alias("index", "fields"),
        )
        .select("file_name", "uploaded_at", record_no.alias("record_no"), *values)
        .withColumn("status", status)
    )
