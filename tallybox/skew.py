"""Key salting and skew handling for joins and aggregations with hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.session import checkpoint
from tallybox.sizing import can_broadcast, estimate_row_bytes, get_shuffle_partitions

SALT = "_tallybox_salt"
_N_SALTS = "_tallybox_n_salts"

# A key is hot if its load exceeds this fraction of the average partition load.
_SHARE_OF_PARTITION = 0.5
# Narrow rows occupy several times their raw size in a hash table.
_HASH_TABLE_OVERHEAD = 4

# Target number of rows per aggregation task.
ROWS_PER_TASK = 500_000

# Number of rows sampled per task, and the sample count above which a key is hot.
_SAMPLES_PER_TASK = 1000
_HOT_KEY_SAMPLES = 100
_KEY_HASH = "_tallybox_key_hash"


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores and limits each task to about :data:`ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


class KeySalter:
    """Splits each hot key into a number of salt buckets proportional to its load.

    ``key_loads_df`` has one row per key, with its load in ``load_col``. The number of hot keys cannot exceed
    twice the number of shuffle partitions, so they are safe to broadcast.
    """

    def __init__(self, key_loads_df: DataFrame, keys: Sequence[str], load_col: str):
        total_load = key_loads_df.agg(F.zeroifnull(F.sum(load_col))).first()[0]
        load_per_salt = max(
            1.0,
            _SHARE_OF_PARTITION
            * total_load
            / get_shuffle_partitions(key_loads_df.sparkSession),
        )
        n_salts = F.ceil(F.col(load_col) / load_per_salt).cast("int").alias(_N_SALTS)
        self._crowded = F.broadcast(
            key_loads_df.filter(F.col(load_col) > load_per_salt).select(*keys, n_salts)
        )
        self._keys = list(keys)

    def dealt(self, rows: DataFrame, salt_by: Column) -> DataFrame:
        """Assign each row one of its key's ``SALT`` values by hashing ``salt_by``."""
        return self._salted(
            rows, F.pmod(F.xxhash64(salt_by), self._n_salts()).cast("int")
        )

    def repeated(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per ``SALT`` value of its key."""
        return self._salted(rows, F.explode(F.sequence(F.lit(0), self._n_salts() - 1)))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(self._crowded, self._keys, "left")
            .withColumn(SALT, salt)
            .drop(_N_SALTS)
        )

    @staticmethod
    def _n_salts() -> Column:
        return F.coalesce(_N_SALTS, F.lit(1))


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    load_col: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key and that key's row count in ``load_col``.

    Hot keys are salted on ``salt_by``, which should vary within a key. ``lookup_df`` is read
    several times, so it should be materialized.
    """
    salter = KeySalter(lookup_df, keys, load_col)
    return (
        salter.dealt(rows, salt_by)
        .join(salter.repeated(lookup_df.drop(load_col)), [*keys, SALT], how)
        .drop(SALT)
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    load_col: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join ``lookup_df`` if its measured size allows, otherwise fall back to :func:`salted_lookup`."""
    n_bytes = lookup_df.agg(F.zeroifnull(F.sum(estimate_row_bytes(lookup_df)))).first()[
        0
    ]
    if can_broadcast(rows.sparkSession, _HASH_TABLE_OVERHEAD * n_bytes):
        return rows.join(F.broadcast(lookup_df.drop(load_col)), list(keys), how)
    return salted_lookup(rows, lookup_df, keys, load_col, salt_by, how)


def skew_aware_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner sort-merge join, first counting ``rows`` per key to detect and salt hot keys."""
    rows = checkpoint(rows)
    key_counts_df = checkpoint(rows.groupBy(*keys).count())
    salter = KeySalter(key_counts_df, keys, "count")
    salted_df = salter.dealt(rows, F.struct(*rows.columns))
    return salted_df.join(salter.repeated(right_df).hint("merge"), [*keys, SALT]).drop(
        SALT
    )


def balanced_group_by(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by high-cardinality (nearly unique) keys, in tasks of about :data:`ROWS_PER_TASK` rows.

    Map-side aggregation would save little and hold every key of an input split in memory, so it is used
    only for hot keys detected by sampling. The sample affects performance, never the result.
    ``rows`` is read several times, so it should come directly from a table.
    """
    if (n_rows := rows.count()) <= ROWS_PER_TASK:
        return rows.groupBy(*keys).agg(*agg_exprs)
    hashed_df = rows.withColumn(_KEY_HASH, F.xxhash64(*keys))
    sample_counts_df = (
        hashed_df.sample(min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK), seed=0)
        .groupBy(_KEY_HASH)
        .count()
    )
    hot_keys_df = F.broadcast(
        checkpoint(
            sample_counts_df.filter(F.col("count") > _HOT_KEY_SAMPLES).select(_KEY_HASH)
        )
    )
    skewed_df, non_skewed_df = (
        hashed_df.join(hot_keys_df, _KEY_HASH, how)
        for how in ("left_semi", "left_anti")
    )
    repartitioned_df = non_skewed_df.repartition(
        estimate_task_count(rows.sparkSession, n_rows), *keys
    )
    return (
        repartitioned_df.groupBy(*keys)
        .agg(*agg_exprs)
        .union(skewed_df.groupBy(*keys).agg(*agg_exprs))
    )
