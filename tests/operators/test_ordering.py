"""Tests for row indexing, previous-row lookup and top-k per group."""

import random

import pytest
from pyspark.sql.functions import col, desc

from tests.support.inspection import get_physical_plan, collect_records, tuples
from tests.support.tables import create_df
from tonewire.operators.ordering import (
    MAX_WINDOW_ROWS,
    add_row_index,
    with_previous_row,
)
from tonewire.operators.ranking import top_k_per_group
from tonewire.session import configured

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_index_is_contiguous_regardless_of_partitioning(spark, partitions):
    keys = random.Random(0).choices(range(500), k=1000) + [250] * 500
    with configured(spark, NO_COALESCE_CONF):
        df = create_df(spark, [(key,) for key in keys], "key int").repartition(
            partitions
        )
        indexed = add_row_index(df, ["key"])
    assert sorted(tuples(indexed)) == list(enumerate(sorted(keys), start=1))


def test_row_index_splits_duplicate_keys_across_partitions(spark):
    with configured(spark, NO_COALESCE_CONF):
        duplicates = spark.range(8000, numPartitions=8).select(
            (col("id") * 0).alias("key")
        )
        assert len(add_row_index(duplicates, ["key"]).inputFiles()) >= 4


@pytest.mark.parametrize("max_window_rows", [MAX_WINDOW_ROWS, 2, 0])
def test_previous_row_is_looked_up_within_each_key(spark, max_window_rows):
    history = [("hot", step) for step in range(50)] + [
        ("cold", 7),
        (None, 1),
        (None, 2),
    ]
    with configured(spark, NO_COALESCE_CONF):
        df = create_df(spark, history, "key string, step int").repartition(5)
        lagged = with_previous_row(df, "key", ["step"], ["step"], max_window_rows)
        actual = {
            (row["key"], row["step"]): row["previous"]
            for row in collect_records(lagged)
        }

    assert actual == {
        (key, step): {"step": step - 1} if (key, step - 1) in history else None
        for key, step in history
    }


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    top_k = top_k_per_group(df, ["parity"], [desc("id")], 2)

    assert tuples(top_k) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_k)
