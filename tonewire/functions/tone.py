"""The three sentiment classes and the output columns shared by all sentiment models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, when

CLASSES = ("positive", "neutral", "negative")
SCORE_COLUMNS = (*CLASSES, "score")
SENTIMENT_COLUMNS = ("sentiment", *SCORE_COLUMNS)


def sentiment_columns(
    label: Column, positive: Column, neutral: Column, negative: Column
) -> dict[str, Column]:
    """Return the label, class probabilities and score (``positive - negative``) for ``withColumns``."""
    return dict(
        zip(
            SENTIMENT_COLUMNS, (label, positive, neutral, negative, positive - negative)
        )
    )


def majority_label(n_positive: Column, n_negative: Column) -> Column:
    """Return the sentiment with the higher word count, or neutral on a tie."""
    return (
        when(n_positive > n_negative, "positive")
        .when(n_negative > n_positive, "negative")
        .otherwise("neutral")
    )


def argmax_label(positive: Column, neutral: Column, negative: Column) -> Column:
    """Return the class with the highest probability. Ties go to neutral, then to positive."""
    return (
        when(neutral >= greatest(positive, negative), "neutral")
        .when(positive >= negative, "positive")
        .when(negative > positive, "negative")
    )


def is_valid_score(score_col: str = "score") -> Column:
    """Check whether a stored score is in [-1, 1], which excludes NaN and percentages."""
    return col(score_col).between(-1.0, 1.0)


def valid_score(score_col: str = "score") -> Column:
    """Return the stored score if it is valid, otherwise null."""
    return when(is_valid_score(score_col), col(score_col))
