"""Row numbering and lag without shuffling a whole table, or a hot key, into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tonewire.operators.joins import join_broadcast_if_small
from tonewire.operators.sizing import measure_size
from tonewire.sources.scratch import materialize

MAX_WINDOW_ROWS = 10_000

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def add_row_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a consecutive, 1-based ``row_index`` in the given sort order.

    The rows are range-partitioned, sorted and materialized, so each row's partition and offset
    are stable. Only the partition sizes are collected. Rows that tie on ``order_by`` can span
    several partitions, so heavy duplication causes no skew.
    """
    sorted_df = df.withColumn("origin", spark_partition_id()).orderBy(
        *order_by, "origin"
    )
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
    }
    materialized = materialize(
        sorted_df.withColumns(position_cols).drop("origin"), "sorted_rows"
    )

    sizes = dict(materialized.groupBy("range").count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    start_indices = expr(f"array({', '.join(f'{start}L' for start in starts)})")
    row_index = get(start_indices, "range") + col("place")
    return materialized.select(row_index.alias("row_index"), *df.columns)


def with_previous_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, null for its first.

    Keys with up to ``max_window_rows`` rows use a window function. Rows of hot keys are indexed
    across many tasks and self-joined on the preceding row index.
    """
    hashed = df.withColumn("key_hash", xxhash64(key))
    hot_keys = (
        hashed.groupBy("key_hash")
        .count()
        .filter(col("count") > max_window_rows)
        .drop("count")
    )
    size = measure_size(hot_keys)

    previous = lag(struct(*columns)).over(Window.partitionBy(key).orderBy(*order_by))
    if not size.rows:
        return df.withColumn("previous", previous)
    unskewed, skewed = (
        join_broadcast_if_small(hashed, hot_keys, "key_hash", how, size).select(
            *df.columns
        )
        for how in ("left_anti", "left_semi")
    )
    return unskewed.withColumn("previous", previous).union(
        _lag_by_row_index(skewed, key, order_by, columns)
    )


def _lag_by_row_index(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    indexed = add_row_index(df, [key, *order_by])
    shifted = indexed.select(
        (col("row_index") + 1).alias("row_index"),
        col(key).alias("previous_key"),
        struct(*columns).alias("previous"),
    )
    previous = when(col(key).eqNullSafe(col("previous_key")), col("previous"))
    joined = indexed.join(shifted, "row_index", "left")
    return joined.select(*df.columns, previous.alias("previous"))
