"""Per-group top-k ranking and share-of-total calculations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark keeps only ``k`` rows per group in each task before the shuffle (for ``k`` up to 1000),
    so large groups do not cause shuffle skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def share_of_group_total(count_col: str, *group_cols: str) -> Column:
    """Divide a count by its group's total. Intended for aggregated data with few rows per group."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
