"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tests.support.inspection import get_physical_plan, tuples
from tests.support.tables import create_df
from tonewire.operators.joins import (
    join_broadcast_if_small,
    join_salted,
    join_skewed,
    profile_key,
)
from tonewire.operators.model_output import prefilter_by_articles
from tonewire.operators.sizing import MAX_BROADCAST_BYTES, DataFrameSize
from tonewire.session import configured

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark's thresholds, scaled down to match the test data.
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_across_partitions(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=16).select(key.alias("key"), xxhash64("id"))
    with configured(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        joined = join_skewed(df, df.groupBy("key").count(), ["key"], how)
        partition_ids = joined.withColumn("task", spark_partition_id()).toPandas()[
            "task"
        ]

    assert len(partition_ids) == 60_000
    assert partition_ids.value_counts().max() < 6_000


@pytest.mark.parametrize(("how", "n_joined"), [("inner", 40_000), ("left", 60_000)])
def test_salted_join_splits_hot_key_without_aqe(spark, how, n_joined):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=64).select(key.alias("key"))
    lookup = spark.range(30_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    no_aqe_conf = {"spark.sql.adaptive.enabled": "false"}
    with configured(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF | no_aqe_conf):
        joined = join_salted(df, lookup, "key", how)
        result = joined.withColumn("task", spark_partition_id()).toPandas()

    assert len(result) == n_joined and (result["key"] == 0).sum() == 20_000
    assert (result["value"] == -result["key"]).sum() == 40_000
    assert result["task"].value_counts().max() < 6_000


def test_skew_join_is_null_safe(spark):
    df = create_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup = create_df(spark, [("a", 1), (None, 2)], "key string, n int")
    assert tuples(join_skewed(df, lookup, ["key"], "left")) == [
        ("a", 1),
        ("b", None),
        (None, 2),
    ]


@pytest.mark.parametrize("size", [MAX_BROADCAST_BYTES, MAX_BROADCAST_BYTES + 1])
def test_lookup_is_broadcast_only_within_size_limit(spark, size):
    joined = join_broadcast_if_small(
        spark.range(3), spark.range(2, 9), "id", size=DataFrameSize(7, size)
    )
    assert ("Broadcast" in get_physical_plan(joined)) == (size <= MAX_BROADCAST_BYTES)
    assert tuples(joined) == [(2,)]


@pytest.mark.parametrize("max_ids", [3, 2], ids=["ids", "bloom_filter"])
def test_model_output_is_filtered_before_shuffle_despite_outlier_id(spark, max_ids):
    articles = create_df(spark, [(2,), (2,), (9_000,)], "article_id bigint")
    profile = profile_key(articles, "article_id")
    output = spark.range(10_000).toDF("article_id")
    assert (profile.rows, profile.lowest, profile.highest, profile.hot_hashes) == (
        3,
        2,
        9_000,
        (),
    )

    with configured(spark, NO_BROADCAST_CONF):
        [filtered] = prefilter_by_articles(
            articles, profile, output, max_broadcast_ids=max_ids
        )
        assert "BroadcastHashJoin" in get_physical_plan(filtered)
    assert tuples(filtered) == [(2,), (9_000,)]
