"""Mergeable, bounded-size sketches for distinct counts and frequent items."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

# A sketch keeps at most 2^13 hashes: exact up to that limit, with a 1.1% standard error above it.
DISTINCT_SKETCH_BITS = 13
MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a theta sketch.

    Unlike Spark's HyperLogLog sketch, its estimate depends only on the set of values, not on
    their order or on duplicates. Values are hashed first because sketches skip empty strings.
    """
    hashed_value = when(col(column).isNotNull(), xxhash64(column))
    return theta_sketch_agg(hashed_value, DISTINCT_SKETCH_BITS)


def distinct_estimate(sketch_col: str) -> Column:
    """Union theta sketches and estimate their combined distinct count."""
    return theta_sketch_estimate(theta_union_agg(sketch_col, DISTINCT_SKETCH_BITS))


def profile_column(
    df: DataFrame, column: str, min_share: float, range_of: str
) -> DataFrame:
    """Profile a column's non-null values as (total, lowest, highest, partitions, frequent).

    The result is empty if there are no non-null values. ``lowest`` and ``highest`` are the minimum
    and maximum of the column ``range_of`` over the same rows. ``frequent`` lists (item, count) for
    values that make up at least ``min_share`` of ``total``. It never includes values below half
    that share, and its count error is at most ``min_share * total / 8``. Other fields are exact.

    A single pass builds one frequent-items sketch per task. The sketches are merged in two stages,
    so raw values are never shuffled.
    """
    # The error of a sketch with m counters is less than 3.5 / m of the total.
    num_counters = math.ceil(32 / min_share)
    k = math.ceil(2 / min_share)
    sketch = call_function("approx_top_k_accumulate", col(column), lit(num_counters))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(num_counters))
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    stat_cols = ("sketch", "total", "lowest", "highest", "partitions")
    partial_aggs = (
        sketch,
        count("*"),
        F.min(range_of),
        F.max(range_of),
        F.max("task") + 1,
    )
    final_aggs = (
        merged,
        F.sum("total"),
        F.min("lowest"),
        F.max("highest"),
        F.max("partitions"),
    )

    non_null_df = df.filter(col(column).isNotNull()).withColumn(
        "task", spark_partition_id()
    )
    partial_df = (
        non_null_df.groupBy(col("task") % MERGE_GROUPS)
        .agg(*partial_aggs)
        .toDF("group", *stat_cols)
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no row.
    final_df = partial_df.groupBy(lit(True)).agg(*final_aggs).toDF("group", *stat_cols)
    frequent = F.filter(
        top_k, lambda item: item["count"] >= 0.75 * min_share * col("total")
    )
    return final_df.select(*stat_cols[1:], frequent.alias("frequent"))


def frequent_items(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return (item, count, total) for each frequent value found by :func:`profile_column`."""
    return profile_column(df, column, min_share, column).select(
        inline("frequent"), "total"
    )
