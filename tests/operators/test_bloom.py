"""Tests for Bloom filter splitting and the duplicate counting built on it."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.support.inspection import tuples
from tonewire.operators import bloom
from tonewire.operators.copies import deduplicate_with_counts


def test_split_preserves_all_rows_and_has_no_false_negatives(spark):
    df = spark.range(10_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key % 10 = 0 OR key IS NULL")
    candidates, unmatched = map(
        tuples, bloom.split_by_bloom_filter(df, keys_df, ["key"])
    )
    assert set(tuples(keys_df)) <= set(candidates) and len(candidates) < 1_010
    assert sorted(candidates + unmatched, key=repr) == tuples(df)


@pytest.mark.parametrize("words", [bloom.MAX_WORDS, 1], ids=["sparse", "saturated"])
def test_duplicate_counts_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", words)
    df = spark.range(300).select((col("id") % 200).alias("article_id"), lit("body"))
    assert sorted(tuples(deduplicate_with_counts(df))) == [
        (key, "body", 1 + (key < 100)) for key in range(200)
    ]
