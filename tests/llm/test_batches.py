"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from tallybox.llm.batches import BATCH_LIMIT, TEXT_SLICE_BYTES, limit_batches


def test_splits_large_partition_into_small_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [batch.nbytes], "n_rows": [len(batch)]})

    spark.conf.unset(BATCH_LIMIT)
    limit_batches(spark)
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat('word ', 1000) || id AS text"
    )
    batch_sizes = texts_df.mapInArrow(
        get_batch_sizes, "n_bytes bigint, n_rows bigint"
    ).collect()
    assert sum(row.n_rows for row in batch_sizes) == 3000
    assert max(row.n_bytes for row in batch_sizes) <= 2 * TEXT_SLICE_BYTES


def test_preserves_existing_session_batch_limit(spark, settings):
    settings({BATCH_LIMIT: "20m"})
    original_limit = spark.conf.get(BATCH_LIMIT)
    limit_batches(spark)
    assert spark.conf.get(BATCH_LIMIT) == original_limit
