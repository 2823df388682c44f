"""Evaluation metrics computed from counts of ground-truth, predicted and correct items."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide


def precision_recall_f1() -> dict[str, Column]:
    """Compute precision, recall and F1 from ``n_true``, ``n_predicted`` and ``n_correct``.

    A metric is null where it is undefined.
    """
    n_true = col("n_true")
    n_predicted = col("n_predicted")
    n_correct = col("n_correct")
    return {
        "precision": try_divide(n_correct, n_predicted),
        "recall": try_divide(n_correct, n_true),
        "f1": try_divide(2 * n_correct, n_true + n_predicted),
    }
