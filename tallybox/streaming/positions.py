"""Streaming jobs that aggregate and ingest reported positions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybox.functions.text import identifier
from tallybox.jobs.values import IncrementalAggregates
from tallybox.operators.keyed import null_safe_join
from tallybox.operators.positions import count_daily_arrivals
from tallybox.operators.simple import Selection
from tallybox.scratch import Scratch
from tallybox.session import setting
from tallybox.sizing import can_broadcast
from tallybox.sources.stored import IdempotencyKey, StoredTable
from tallybox.streaming.base import StreamJob

# IDs follow load order, so a batch spans few ranges. Ranges wrap around to cap the number of partition directories.
IDS_PER_RANGE = 2**22
_N_RANGES = 4096
_KEY_COLUMNS = ("id_range", "position_id")

# Number of tasks each range is split across when its positions are shuffled.
_SLICES_PER_RANGE = 16
# Estimated size of one ID in a hash table.
_BYTES_PER_ID = 32
# A task keeps one file open per range up to this limit, which avoids a sort before writing.
_RANGES_PER_TASK = 8
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class ValueStreamJob(StreamJob):
    """Maintains running totals per simple aggregate and period. Filters are computed once, at startup."""

    def __init__(self, aggregates: DataFrame, mapping: DataFrame, output: str):
        super().__init__(mapping.sparkSession, output)
        self._selection = Selection.of(aggregates, mapping)
        self._values = IncrementalAggregates(self.spark, f"{output}/values")

    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        self._values.merge(self._selection, batch_df, idempotency_key)

    def result(self) -> DataFrame:
        return self._values.read()


class PositionIngestJob(StreamJob):
    """Maintains a deduplicated positions table, regardless of how far apart duplicates arrive.

    The table is partitioned by ``id_range``, and each batch is compared only with the partitions its IDs fall in.
    Duplicates are detected using IDs alone, and each full row is shuffled at most once.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.positions = StoredTable(
            spark, f"{output}/positions", partition_by=["id_range"]
        )

    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        if self.positions.has_applied(idempotency_key):
            return
        spark = batch_df.sparkSession
        positions_df = batch_df.withColumn(
            "id_range",
            F.expr(f"int(pmod(position_id div {IDS_PER_RANGE}, {_N_RANGES}))"),
        )
        with Scratch(spark, "position-ids") as scratch, setting(
            spark, _MAX_FILE_WRITERS_CONF, _RANGES_PER_TASK
        ):
            ids_df = scratch.store(
                positions_df.select(*_KEY_COLUMNS, F.spark_partition_id().alias("task"))
            )
            is_incremental = self.positions.exists() and not idempotency_key.restarts
            existing_ids_df = (
                (
                    self.positions.read_beside(ids_df)
                    if is_incremental
                    else ids_df.limit(0)
                )
                .select(*_KEY_COLUMNS)
                .dropna()
            )
            self.positions.append(
                _get_new_positions(positions_df, ids_df, existing_ids_df, scratch),
                idempotency_key,
            )

    def result(self) -> DataFrame:
        return count_daily_arrivals(self.positions.read())


def _get_new_positions(
    df: DataFrame, ids_df: DataFrame, existing_ids_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Deduplicate like :func:`_deduplicate_new_rows`, without shuffling rows whose ID occurs only once.

    Falls back to a full shuffle if any task has too many ranges to write, or there are too many duplicate IDs
    to broadcast.
    """
    range_counts_df = ids_df.groupBy("task").agg(
        F.count_distinct("id_range").alias("n_ranges")
    )
    if not range_counts_df.filter(F.col("n_ranges") >= _RANGES_PER_TASK).isEmpty():
        return _deduplicate_new_rows(df, existing_ids_df)
    id_counts = ids_df.unionByName(existing_ids_df, allowMissingColumns=True).groupBy(
        *_KEY_COLUMNS
    )
    id_counts = id_counts.agg(
        F.count("task").alias("n_delivered"), F.count("*").alias("n")
    )
    duplicate_counts_df = scratch.store(id_counts.filter("n_delivered > 0 AND n > 1"))
    if not can_broadcast(df.sparkSession, _BYTES_PER_ID * duplicate_counts_df.count()):
        return _deduplicate_new_rows(df, existing_ids_df)
    duplicate_ids_df = F.broadcast(duplicate_counts_df.select("position_id"))
    unique_df, duplicates_df = (
        null_safe_join(df, duplicate_ids_df, ["position_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(
        _deduplicate_new_rows(
            duplicates_df,
            duplicate_counts_df.filter("n > n_delivered").select(*_KEY_COLUMNS),
        )
    )


def _deduplicate_new_rows(df: DataFrame, existing_ids_df: DataFrame) -> DataFrame:
    """Return distinct rows whose ID is not in ``existing_ids_df``. The single shuffle also clusters them by range."""
    combined_df = df.unionByName(
        existing_ids_df.withColumn("_known", F.lit(True)), allowMissingColumns=True
    )
    salted_df = combined_df.withColumn(
        "_slice", F.pmod(F.xxhash64("position_id"), F.lit(_SLICES_PER_RANGE))
    )
    value_columns = [
        identifier(column) for column in df.columns if column not in _KEY_COLUMNS
    ]
    id_window = Window.partitionBy("id_range", "_slice", "position_id").orderBy(
        F.desc("_known"), *value_columns
    )
    running_window = id_window.rowsBetween(Window.unboundedPreceding, 0)
    is_first = F.first("_known").over(running_window).isNull() & (
        F.rank().over(id_window) == F.row_number().over(id_window)
    )
    flagged_df = salted_df.repartition("id_range", "_slice").withColumn(
        "_first", is_first
    )
    return flagged_df.filter("_first").drop("_known", "_slice", "_first")
