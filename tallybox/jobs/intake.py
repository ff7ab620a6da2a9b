"""Validate incoming data, accepting valid rows and quarantining the rest."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.operators.equations import validation_status
from tallybox.operators.keyed import get_latest_per_key
from tallybox.operators.positions import validate_positions
from tallybox.sources.equation_csv import (
    RECORD_ORDER,
    parse_equation_records,
    read_uploads,
)
from tallybox.sources.stored import StoredTable
from tallybox.vocabulary import NAME

DISPOSITION = "disposition"


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows of an :class:`Intake` table. Other tables are returned unchanged."""
    return (
        df.filter(F.col(DISPOSITION) == "accepted").drop(DISPOSITION)
        if DISPOSITION in df.columns
        else df
    )


@dataclass(frozen=True)
class Intake:
    """Accepted and quarantined rows, in two partitions that are written in one pass and committed together."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> StoredTable:
        return StoredTable(self.spark, self.path, partition_by=[DISPOSITION])

    def replace(self, df: DataFrame, is_accepted: Column) -> "Intake":
        """Overwrite the table with ``df``, partitioning its rows according to ``is_accepted``."""
        self._table.replace(
            df.withColumn(
                DISPOSITION, F.when(is_accepted, "accepted").otherwise("quarantined")
            )
        )
        return self

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return filter_accepted(self._table.read())

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation."""
        return (
            self._table.read()
            .filter(F.col(DISPOSITION) == "quarantined")
            .drop(DISPOSITION)
        )

    def everything(self) -> DataFrame:
        """Return both accepted and quarantined rows."""
        return self._table.read().drop(DISPOSITION)


def load_uploads(uploads: DataFrame, output: str) -> Intake:
    """Parse uploaded CSV files and store the records with their ``status`` and input order."""
    return Intake(uploads.sparkSession, output).replace(
        parse_equation_records(uploads), F.col("status") == "OK"
    )


def load_upload_folder(spark: SparkSession, folder: str, output: str) -> Intake:
    """Run :func:`load_uploads` on the files in a folder."""
    return load_uploads(read_uploads(spark, folder), output)


def get_latest_complete_records(records: DataFrame) -> DataFrame:
    """Return the latest complete record for each name."""
    return get_latest_per_key(
        records.filter("status = 'OK'").select(NAME, "equation", *RECORD_ORDER),
        [NAME],
        RECORD_ORDER,
    )


def check_equations(equations: DataFrame, output: str) -> Intake:
    """Validate equations and store them with their ``verdict``, accepting the named, well-formed ones."""
    validated = equations.withColumn("verdict", validation_status())
    return Intake(equations.sparkSession, output).replace(
        validated, F.col("verdict") == "OK"
    )


def check_positions(positions: DataFrame, mapping: DataFrame, output: str) -> Intake:
    """Accept valid positions, keeping one copy of any duplicates; quarantine the rest with their ``problem``.

    Duplicates are identical, so each stored row represents ``n_rows`` input rows.
    """
    problem = F.col("problem")
    n_copies = F.col("n_copies")
    n_accepted = (
        F.when(problem.isNull() | (problem == "REPEATED"), 1)
        .otherwise(0)
        .cast("bigint")
    )
    disposition_counts = F.array(
        F.struct(
            F.lit(None).cast("string").alias("problem"), n_accepted.alias("n_rows")
        ),
        F.struct(problem, (n_copies - n_accepted).alias("n_rows")),
    )
    validated = validate_positions(positions, mapping).select(
        *positions.columns, "n_copies", F.inline(disposition_counts)
    )
    return Intake(positions.sparkSession, output).replace(
        validated.filter("n_rows > 0"), problem.isNull()
    )
