"""Shared helpers for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, greatest, lit

HELD_OUT_FOLD = 0


def training_rows(labelled_df: DataFrame) -> DataFrame:
    """Return the training split, which excludes the held-out fold."""
    return labelled_df.filter(col("fold") != HELD_OUT_FOLD)


def held_out_rows(labelled_df: DataFrame) -> DataFrame:
    """Return the held-out split used for model evaluation."""
    return labelled_df.filter(col("fold") == HELD_OUT_FOLD)


def encode_label(label: Column, classes: tuple[str, ...]) -> Column:
    """Encode a class as a Spark ML ``label`` index. Unknown labels map to the first class."""
    position = array_position(lit(list(classes)), label)
    return greatest(position - 1, lit(0)).cast("double").alias("label")


def pad_missing_classes(
    train_df: DataFrame, n_classes: int, placeholder: Column
) -> DataFrame:
    """Add one example with ``placeholder`` input per class, as a weak prior.

    Spark ML infers the classes from the training data and fails on an empty dataset.
    """
    classes_df = train_df.sparkSession.range(n_classes, numPartitions=1)
    return train_df.unionByName(
        classes_df.select(col("id").cast("double").alias("label"), placeholder)
    )
