"""Tests for joins and window operations on skewed keys."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallybox.operators.keyed import with_adjacent_rows, null_safe_join, salted_join
from tallybox.sizing import BROADCAST_LIMIT_CONF
from tallybox.skew import SALT, KeySalter, lookup
from tests.support.compare import get_executed_plan, collect_sorted_tuples


def _make_skewed_df(spark, n_rows):
    ids_df = spark.range(0, n_rows, 1, 8)
    return ids_df.selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 101) AS key", "md5(string(id)) AS text"
    )


def test_aqe_splits_skewed_null_key_in_join_with_own_aggregate(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = _make_skewed_df(spark, 10_000)
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.filter("key IS NULL AND count = 5000").count() == 5000


def test_salted_join_matches_plain_join_and_spreads_skewed_key(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    left_df = spark.range(20).selectExpr("id AS row_no", "IF(id < 10, 0, id) AS key")
    right_df = spark.range(1000).selectExpr(
        "id AS partner_no", "IF(id < 15, id, 0) AS key"
    )
    joined_df = salted_join(left_df, right_df, ["key"], partners_per_task=10)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_with_adjacent_rows_matches_plain_window_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = _make_skewed_df(spark, 600)
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "id",
        F.row_number().over(window),
        F.lag("id").over(window),
        F.lead("id").over(window),
    )
    actual_df = with_adjacent_rows(df, ["key"], ["id"], ["id"]).selectExpr(
        "id", "place", "previous.id a", "following.id b"
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_skewed_key_is_salted_and_still_matches_lookup_row(spark, settings):
    settings({BROADCAST_LIMIT_CONF: 0})
    df = spark.range(900).selectExpr("id", "IF(id < 600, 0, id) AS k")
    lookup_df = df.groupBy("k").count().selectExpr("k", "count", "-k AS v")
    salted_df = KeySalter(lookup_df, ["k"], "count").dealt(df, F.col("id"))
    assert (
        max(
            n
            for (n,) in collect_sorted_tuples(
                salted_df.groupBy("k", SALT).count(), "count"
            )
        )
        < 150
    )
    joined_df = lookup(df, lookup_df, ["k"], "count", F.col("id"))
    assert collect_sorted_tuples(joined_df, "id", "v") == collect_sorted_tuples(
        df.selectExpr("id", "-k")
    )
