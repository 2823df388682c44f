"""Train sentiment models on labelled headlines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    ln,
)

from tonewire.functions.text import lower_tokens
from tonewire.functions.tone import CLASSES, SCORE_COLUMNS
from tonewire.models.classifier import SentimentClassifier
from tonewire.models.fitting import held_out_rows, training_rows
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.scratch import output_path
from tonewire.sources.sinks import create_table
from tonewire.sources.tables import read_table, get_table_path

log = logging.getLogger(__name__)


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a classifier, save it to the model store ``output`` and score held-out headlines.

    Predictions come from the reloaded model and are returned alongside the human ``label``.
    """
    labelled = read_table(spark, data_dir, "labeled_headlines")
    has_valid_label = coalesce(col("label").isin(*CLASSES), lit(False))
    log.info(
        "Skipped %d headlines with unusable labels.",
        labelled.filter(~has_valid_label).count(),
    )

    model_store = output_path(spark, output)
    valid_headlines = labelled.filter(has_valid_label)
    SentimentClassifier.fit(
        repartition_small_scan(training_rows(valid_headlines))
    ).save(model_store)
    scored = SentimentClassifier.load(spark, model_store).add_sentiment(
        repartition_small_scan(held_out_rows(valid_headlines))
    )
    predicted = col("sentiment").alias("predicted")
    return scored.select("article_id", "label", predicted, *SCORE_COLUMNS)


def learn_tone_lexicon(
    spark: SparkSession,
    data_dir: str,
    *,
    min_headlines: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Weight terms by their smoothed log frequency ratio in positive versus negative headlines.

    The weights are saved as the ``lexicon`` table in the model store ``output`` and returned
    alongside the weights from the current lexicon.
    """
    labelled = read_table(spark, data_dir, "labeled_headlines")
    polarities = ("positive", "negative")
    counts = [
        count_if(col("label") == polarity).alias(f"n_{polarity}")
        for polarity in polarities
    ]
    headlines = labelled.filter(col("label").isin(*polarities)).select("label", "text")
    total_positive, total_negative = headlines.agg(*counts).first()

    terms = repartition_small_scan(headlines).select(
        "label", explode(array_distinct(lower_tokens("text"))).alias("term")
    )
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    weight = ln(
        (n_positive + 1)
        * (total_negative + 2.0)
        / ((n_negative + 1) * (total_positive + 2.0))
    )
    frequent_terms = (
        terms.groupBy("term")
        .agg(*counts)
        .filter(n_positive + n_negative >= min_headlines)
    )
    path = get_table_path(output_path(spark, output), "lexicon")
    learned_lexicon = create_table(frequent_terms.withColumn("weight", weight), path)

    current_lexicon = read_table(spark, data_dir, "lexicon").withColumnRenamed(
        "weight", "listed_weight"
    )
    return learned_lexicon.join(current_lexicon, "term", "left")
