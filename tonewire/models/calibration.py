"""Calibration of a sentiment model's probabilities against human labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, ln

from tonewire.functions.tone import CLASSES
from tonewire.models.fitting import encode_label, pad_missing_classes
from tonewire.sources.storage import join_path

# Added to a probability before taking its log, so that zero does not produce an extreme feature.
_MIN_PROBABILITY = 1e-4


def _features(*probabilities: Column) -> Column:
    log_probabilities = (
        ln(probability + _MIN_PROBABILITY) for probability in probabilities
    )
    return array_to_vector(array(*probabilities, *log_probabilities)).alias("features")


class Calibration:
    """Logistic regression on the three class probabilities and their logarithms.

    Corrects overconfidence, class bias and confusion between two classes. Output probabilities
    always sum to 1. With no training examples, it predicts 1/3 for every class.
    """

    NAME = "sentiment_calibration"

    def __init__(self, model: LogisticRegressionModel):
        self.model = model

    @classmethod
    def fit(cls, labelled_df: DataFrame, iterations: int = 25) -> "Calibration":
        """Fit on the three class probabilities and a ``label`` from ``CLASSES``."""
        label = encode_label(col("label"), CLASSES)
        train_df = labelled_df.select(label, _features(*map(col, CLASSES)))
        uniform_features = _features(*[lit(1 / len(CLASSES))] * len(CLASSES))
        estimator = LogisticRegression(
            maxIter=iterations, regParam=1e-3, family="multinomial"
        )
        return cls(
            estimator.fit(pad_missing_classes(train_df, len(CLASSES), uniform_features))
        )

    def save(self, store_path: str) -> None:
        """Save the calibration model to a model store, which must not already contain one."""
        self.model.save(join_path(store_path, self.NAME))

    @classmethod
    def load(cls, spark: SparkSession, store_path: str) -> "Calibration":
        """Load the calibration model from a model store."""
        return cls(
            LogisticRegressionModel.read()
            .session(spark)
            .load(join_path(store_path, cls.NAME))
        )

    def correct(self, scored_df: DataFrame) -> DataFrame:
        """Calibrate the three probabilities, which must be non-null, and recompute ``score``."""
        predictions_df = self.model.transform(
            scored_df.select("*", _features(*map(col, CLASSES)))
        )
        probabilities_df = predictions_df.select(
            *scored_df.columns, vector_to_array("probability").alias("shares")
        )
        probability_columns = {name: col("shares")[i] for i, name in enumerate(CLASSES)}
        calibrated_df = probabilities_df.withColumns(probability_columns)
        return calibrated_df.drop("shares").withColumn(
            "score", col("positive") - col("negative")
        )
