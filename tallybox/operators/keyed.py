"""Skew-tolerant joins, deduplication and ordering by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybox.functions.text import ColumnOrName, identifier
from tallybox.session import checkpoint
from tallybox.sizing import broadcast_if_small


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, allowing adaptive execution to split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that was
    just grouped by the join key does not, except in a null-safe join, which partitions differently.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def find_unmatched_rows(
    df: DataFrame, reference: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows with no match in ``reference`` on ``columns``. Columns missing from it are treated as null."""
    reference_keys = reference.select(
        *[
            column if column in reference.columns else F.lit(None).alias(column)
            for column in columns
        ]
    )
    return null_safe_join(df, reference_keys.distinct(), columns, "left_anti")


def salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], partners_per_task: int
) -> DataFrame:
    """Inner join with salting to spread each hot key of ``right`` across tasks. Reads ``right`` twice.

    Adaptive execution detects skew by byte size, so it misses small partitions with a high join fan-out.
    """
    salt_counts = right.groupBy(keys).agg(
        F.ceil(F.count("*") / partners_per_task).alias("_n_salts")
    )
    hot_keys = broadcast_if_small(salt_counts.filter("_n_salts > 1"))
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_n_salts")
        )

    replicated_left = add_salt(left, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    salted_right = add_salt(right, F.pmod(F.xxhash64(*right.columns), n_salts))
    return replicated_left.join(salted_right.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(
        *[identifier(column) for column in df.columns if column not in keys]
    )
    return (
        df.groupBy(*keys)
        .agg(agg_fn(payload, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the earliest row for each key."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a 1-based row number (``place``) and the ``previous`` and ``following`` rows within each key.

    Adjacent rows are structs of ``value_cols``; ``order_by`` must have no ties within a key.
    A plain window would sort all rows of a key in one task. Instead, rows are range-partitioned and windowed
    per partition, and a summary row per key and partition supplies the offsets and boundary rows.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    payload = F.struct(*value_cols)
    sort_key = F.struct(*order_by)
    boundary_window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries = (
        partitioned.groupBy(*keys, "_slice")
        .agg(
            F.count("*").alias("size"),
            F.min_by(payload, sort_key).alias("first"),
            F.max_by(payload, sort_key).alias("last"),
        )
        .select(
            *keys,
            "_slice",
            (F.sum("size").over(boundary_window) - F.col("size")).alias("_offset"),
            F.lag("last").over(boundary_window).alias("_before"),
            F.lead("first").over(boundary_window).alias("_after"),
        )
        .filter("_before IS NOT NULL OR _after IS NOT NULL")
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return null_safe_join(partitioned, boundaries, [*keys, "_slice"], "left").select(
        *df.columns,
        (F.row_number().over(local_window) + F.zeroifnull("_offset")).alias("place"),
        F.coalesce(F.lag(payload).over(local_window), "_before").alias("previous"),
        F.coalesce(F.lead(payload).over(local_window), "_after").alias("following"),
    )
