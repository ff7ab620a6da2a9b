"""Streaming job that exports registry entries as script files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.jobs.export import NotebookExport
from tallybox.operators.keyed import find_unmatched_rows, get_latest_per_key
from tallybox.operators.published import entry_order
from tallybox.session import checkpoint
from tallybox.sizing import broadcast_if_small
from tallybox.sources.stored import IdempotencyKey, StoredTable
from tallybox.streaming.base import StreamJob
from tallybox.vocabulary import NAME

_N_BUCKETS = 32


class NotebookStreamJob(StreamJob):
    """Maintains one script file per aggregate, containing its latest registry entry.

    Files are written before their entries are marked as seen, so a replayed batch rewrites the same files.
    Duplicate entries count once. Each batch is compared only with existing entries for the same aggregate names.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.export = NotebookExport(spark, output)
        self._seen = StoredTable(
            spark, f"{output}/entries", partition_by=["name_bucket"]
        )

    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        bucket = F.pmod(F.hash(NAME), F.lit(_N_BUCKETS)).alias("name_bucket")
        valid_df = batch_df.filter(F.isnotnull(NAME) & F.isnotnull("sql_query"))
        new_df = candidates_df = valid_df.select(
            NAME, bucket, "entry_id", entry_order(batch_df), "sql_query"
        )
        if self._seen.exists() and not idempotency_key.restarts:
            names_df = broadcast_if_small(new_df.select(NAME).distinct())
            existing_df = checkpoint(
                self._seen.read_beside(new_df).join(names_df, NAME, "left_semi")
            )
            new_df = find_unmatched_rows(new_df, existing_df, [NAME, "entry_order"])
            candidates_df = new_df.unionByName(existing_df, allowMissingColumns=True)
        # Existing entries are stored without their script, so no file is written if one of them is still the latest.
        self.export.write_scripts(
            get_latest_per_key(candidates_df, [NAME], ["entry_order"]).filter(
                F.isnotnull("sql_query")
            )
        )
        self._seen.append(
            new_df.drop("sql_query").distinct().hint("rebalance", "name_bucket"),
            idempotency_key,
        )

    def result(self) -> DataFrame:
        latest_entry_id = F.max_by("entry_id", "entry_order").alias("entry_id")
        latest_df = (
            self._seen.read()
            .groupBy(NAME)
            .agg(latest_entry_id, F.count("*").alias("n_versions"))
        )
        return latest_df.select(
            NAME, "entry_id", self.export.script_text().alias("content"), "n_versions"
        )
