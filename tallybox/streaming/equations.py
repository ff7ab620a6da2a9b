"""Streaming jobs for uploaded equation files and equation rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.functions.equations import classify_equation, is_medium
from tallybox.functions.sql_text import to_spark_sql
from tallybox.operators.equations import get_latest_equations, with_codes
from tallybox.operators.keyed import get_latest_per_key
from tallybox.operators.rendering import with_sum_scripts
from tallybox.session import checkpoint
from tallybox.sizing import ensure_scan_parallelism
from tallybox.sources.equation_csv import RECORD_ORDER, parse_equation_records
from tallybox.sources.stored import IdempotencyKey, StoredTable
from tallybox.streaming.base import StreamJob
from tallybox.vocabulary import NAME


class EquationStreamJob(StreamJob):
    """Maintains the latest equation per aggregate from a stream of uploaded CSV files."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._equations = StoredTable(spark, f"{output}/equations", key=[NAME])
        self.quarantine = StoredTable(spark, f"{output}/quarantine")

    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        records = checkpoint(
            parse_equation_records(ensure_scan_parallelism(batch_df, "file_name"))
        )
        self.quarantine.append(records.filter("status <> 'OK'"), idempotency_key)
        valid_df = records.filter("status = 'OK'").withColumn("n_records", F.lit(1))
        self._equations.merge(
            _get_latest_with_count(valid_df), _get_latest_with_count, idempotency_key
        )

    def result(self) -> DataFrame:
        equations_df = self._equations.read()
        return equations_df.select(
            NAME,
            "equation",
            classify_equation("equation").alias("category"),
            "file_name",
            "n_records",
        )


def _get_latest_with_count(records: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct(*RECORD_ORDER, "equation")).alias("newest")
    latest_df = records.groupBy(NAME).agg(
        latest_record, F.sum("n_records").alias("n_records")
    )
    return latest_df.select(NAME, "newest.*", "n_records")


class ScriptStreamJob(StreamJob):
    """Generates scripts from a stream of equations for aggregates that are not in the registry."""

    def __init__(
        self,
        mapping: DataFrame,
        registry: DataFrame,
        output: str,
        position_table: str | None = None,
    ):
        super().__init__(mapping.sparkSession, output)
        self._mapping = mapping
        self._script = to_spark_sql("sql_query", position_table).alias("sql_query")
        self._published = registry.select(NAME).distinct()
        self._scripts = StoredTable(self.spark, f"{output}/scripts", key=[NAME])

    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        unpublished_df = get_latest_equations(batch_df).join(
            self._published, NAME, "left_anti"
        )
        # A medium equation has no sum script, but it still supersedes an earlier simple one.
        aggregates_df = with_codes(
            unpublished_df.withColumn(
                "equation", F.when(~is_medium("equation"), F.col("equation"))
            )
        )
        scripts_df = with_sum_scripts(aggregates_df, self._mapping).select(
            NAME, "row_id", self._script
        )
        self._scripts.merge(
            scripts_df,
            lambda df: get_latest_per_key(df, [NAME], ["row_id"]),
            idempotency_key,
        )

    def result(self) -> DataFrame:
        return self._scripts.read()
