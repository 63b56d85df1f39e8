"""Salting redistributes skewed keys across partitions without changing join results."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators.joins import SkewProbe, colocate, fan_out_join, lookup_join
from tests.support import executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame in which a third of the rows have key 7 and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END").alias("key")
    return spark.range(6000, numPartitions=12).select(key)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, large_data_paths, skewed, how):
    lookup_df = spark.range(900).select(
        (F.col("id") % 600).alias("key"), F.col("id").alias("value")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_hot_keys_are_spread_across_partitions(spark, large_data_paths, skewed):
    joined_df = lookup_join(
        skewed, spark.range(10).toDF("key").withColumn("value", F.lit(1)), ["key"]
    )
    with_partition_df = joined_df.withColumn("task", F.spark_partition_id())
    partition_counts = dict(
        with_partition_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )
    assert partition_counts[7] > 1 and partition_counts[None] > 1


def test_join_keys_of_different_types_match(spark, large_data_paths, skewed):
    lookup_df = spark.range(10).select(F.col("id").cast("int").alias("key"))
    assert (
        lookup_join(skewed, lookup_df, ["key"], "inner").count()
        == skewed.join(lookup_df, "key").count()
    )


def test_colocate_avoids_extra_shuffle_unless_skewed(spark, large_data_paths, skewed):
    def count_shuffles(df) -> int:
        counts_df = colocate(df, ["key"]).groupBy("key", F.col("key") % 2).count()
        return executed_plan(counts_df.groupBy("key").count()).count("Exchange")

    assert (
        count_shuffles(spark.range(1000).select((F.col("id") % 500).alias("key"))) == 1
    )
    assert count_shuffles(skewed) == 2


def test_broadcast_join_is_not_salted(spark, skewed):
    assert "_salt" not in executed_plan(
        lookup_join(skewed, spark.range(10).toDF("key"), ["key"])
    )


@pytest.mark.parametrize("hot_key", [7, 8])
def test_right_side_hot_key_is_split_without_full_replication(
    spark, large_data_paths, skewed, hot_key
):
    key = F.expr(
        f"CASE id % 3 WHEN 0 THEN {hot_key} WHEN 1 THEN NULL ELSE id END"
    ).alias("key")
    addresses_df = spark.range(90, numPartitions=6).select(
        key, F.col("id").alias("address")
    )
    joined_df = fan_out_join(skewed, addresses_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(addresses_df, "key", "left")
    )
    by_partition = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
        "key", "task"
    )
    address_counts = [
        n
        for key, _, n in by_partition.agg(F.count_distinct("address")).collect()
        if key == hot_key
    ]
    assert len(address_counts) > 1 and min(address_counts) < 30


def test_hot_key_splits_scale_with_partition_count_and_key_frequency(
    spark, large_data_paths
):
    key = F.expr(
        "CASE WHEN id < 10000 THEN -1 WHEN id < 10010 THEN -2 ELSE id END"
    ).alias("key")
    spark.conf.set("spark.sql.shuffle.partitions", "4000")
    try:
        splits = SkewProbe(spark.range(40_000).select(key), ["key"]).splits(["key"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert {num_splits: len(keys) for num_splits, keys in splits.items()} == {
        2048: 1,
        2: 1,
    }
