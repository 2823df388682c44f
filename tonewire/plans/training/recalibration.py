"""Fit and apply probability calibration for the external sentiment model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonewire.functions.tone import CLASSES
from tonewire.models.calibration import Calibration
from tonewire.models.fitting import training_rows
from tonewire.operators.model_output import headline_sentiment
from tonewire.sources.scratch import materialize, output_path
from tonewire.sources.sinks import create_table
from tonewire.sources.tables import read_table, get_table_path


def recalibrate_sentiment_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Calibrate the external model's probabilities and scores against human labels.

    The calibration is fitted without the held-out fold and saved to the model store ``output``,
    next to the ``calibrated_scores`` table. That table has one row per article with three valid
    probabilities, including its ``raw_score`` and its human ``label``, if any.
    """
    model_store = output_path(spark, output)
    raw_scores = headline_sentiment(
        read_table(spark, data_dir, "sentiment_annotations")
    )
    labels = read_table(spark, data_dir, "labeled_headlines").filter(
        col("label").isin(*CLASSES)
    )
    joined = raw_scores.dropna(subset=list(CLASSES)).join(labels, "article_id", "left")
    columns = ["article_id", "label", col("score").alias("raw_score"), *CLASSES, "fold"]
    scores_with_labels = materialize(joined.select(*columns), "raw_scores")

    Calibration.fit(training_rows(scores_with_labels)).save(model_store)
    calibrated = Calibration.load(spark, model_store).correct(
        scores_with_labels.drop("fold")
    )
    return create_table(calibrated, get_table_path(model_store, "calibrated_scores"))
