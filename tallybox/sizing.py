"""Size-based tuning of partitions, Arrow batches and broadcast joins. Results are unaffected."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tallybox.session import checkpoint, setting

# Session config key for the maximum measured size at which a join side is broadcast.
BROADCAST_LIMIT_CONF = "spark.tallybox.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Spark config key for the maximum size of an Arrow batch sent to Python, and the size to use if it is unset.
BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 * 2**19


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession, n_bytes: int = BATCH_BYTES) -> None:
    """Limit Arrow batches sent to Python to about ``n_bytes``, unless the session already sets a limit.

    By default a batch of strings can reach 64 MiB, and each task holds several copies outside the JVM heap.
    The setting is not restored, because Spark reads it only at execution time.
    """
    if spark.conf.get(BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(BATCH_LIMIT_CONF, n_bytes)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply :func:`limit_arrow_batch_size` and return a context that temporarily caps any larger session limit."""
    limit_arrow_batch_size(spark)
    session_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    return setting(spark, BATCH_LIMIT_CONF, min(session_limit, BATCH_BYTES))


def ensure_scan_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan that has too few splits to spread expensive row processing across all cores.

    Text compresses so well that a single Parquet row group can take minutes to parse.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > n_cores
        else df.repartition(n_cores, partition_key)
    )


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same rows but without the optimizer's size estimate."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size as its string bytes plus a fixed overhead per value."""

    def build_size_sql(expr: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            return " + ".join(
                build_size_sql(f"{expr}.`{field.name}`", field.dataType)
                for field in data_type
            )
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            item_size_sql = build_size_sql("item", data_type.elementType)
            return f"24 + coalesce(aggregate({expr}, 0L, (n, item) -> n + 16 + {item_size_sql}), 0)"
        if isinstance(data_type, ArrayType):
            return f"24 + coalesce(octet_length(array_join({expr}, '')) + 12L * array_size({expr}), 0)"
        return (
            f"12 + coalesce(octet_length({expr}), 0)"
            if isinstance(data_type, StringType)
            else "8"
        )

    return F.expr(
        " + ".join(
            [
                "0L",
                *(
                    build_size_sql(f"`{field.name}`", field.dataType)
                    for field in df.schema
                ),
            ]
        )
    )


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the broadcast limit and the session has broadcast joins enabled."""
    limit = int(spark.conf.get(BROADCAST_LIMIT_CONF, str(_DEFAULT_BROADCAST_LIMIT)))
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return n_bytes <= limit and not broadcast_disabled


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and measure ``df``, then hint a broadcast join if it fits or a sort-merge join otherwise.

    Adaptive query execution also detects small join sides, but only after it starts shuffling the large side.
    """
    checkpointed_df = checkpoint(df)
    n_bytes = (
        checkpointed_df.agg(F.sum(estimate_row_bytes(checkpointed_df))).first()[0] or 0
    )
    return (
        F.broadcast(checkpointed_df)
        if can_broadcast(df.sparkSession, n_bytes)
        else checkpointed_df.hint("merge")
    )
