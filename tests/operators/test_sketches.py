"""Test that sketches stay within their error bounds when cardinality far exceeds capacity."""

import pytest
from pyspark.sql.functions import col, when

from tests.support.inspection import collect_records
from tonewire.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    frequent_items,
)


def estimate_distinct(df) -> int:
    sketches = df.groupBy(col("id") % 7).agg(distinct_sketch("id").alias("sketch"))
    return sketches.agg(distinct_estimate("sketch")).first()[0]


def test_distinct_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    df = spark.range(300_000)
    estimate = estimate_distinct(df)

    assert estimate == pytest.approx(300_000, rel=0.05)
    assert estimate_distinct(df.union(spark.range(100_000)).repartition(5)) == estimate


def test_frequent_items_finds_heavy_hitters_in_long_tailed_data(spark):
    total = 400_000
    counts = {"hot": 130_000, "just enough": 800, "too rare": 399}
    name_col, start = col("id").cast("string"), 0
    for item, count in counts.items():
        name_col = when(col("id").between(start, start + count - 1), item).otherwise(
            name_col
        )
        start += count

    actual = collect_records(
        frequent_items(spark.range(total).select(name_col.alias("name")), "name", 0.002)
    )
    assert {row["item"] for row in actual} == {"hot", "just enough"}
    for row in actual:
        assert row["total"] == total
        assert row["count"] == pytest.approx(counts[row["item"]], abs=0.001 * total)
