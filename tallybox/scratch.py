"""Materialize intermediate results as Parquet tables in the shared folder, so they survive executor loss.

Unlike checkpoints, Parquet tables use columnar compression and let downstream steps prune columns.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession

from tallybox.session import resolve_hadoop_path, new_run_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a new table that is retained in the shared folder."""
    return _materialize_to_parquet(df, new_run_folder(df.sparkSession, prefix))


class Scratch:
    """Context manager that provides a new folder for a job's temporary tables and deletes it on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_run_folder(spark, prefix)
        self._numbers = itertools.count()

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as a temporary table that is readable until the context exits."""
        return _materialize_to_parquet(
            df, f"{self._folder}/{next(self._numbers)}", *partition_by
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        file_system, path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)


def _materialize_to_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    # Shuffle files are not needed after the write, but would otherwise remain until garbage collection.
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, partitionBy=list(partition_by))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)
