"""Evaluate the sentiment models for classification quality, calibration and drift."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    ln,
    struct,
    zip_with,
)

from tonewire.functions.annotations import class_probability, first_class
from tonewire.functions.dates import utc_date
from tonewire.functions.metrics import precision_recall_f1
from tonewire.functions.tone import CLASSES, is_valid_score
from tonewire.models.fitting import held_out_rows
from tonewire.models.lexicon import Lexicon
from tonewire.models.registry import SENTIMENT_MODELS
from tonewire.operators.copies import deduplicate_articles
from tonewire.operators.model_output import headline_labels, headline_sentiment
from tonewire.operators.ranking import share_of_group_total
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.archive import read_archive_rows
from tonewire.sources.crawl import read_english_articles, prepare_articles
from tonewire.sources.tables import read_table

BINS = 10


def _read_human_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = read_table(spark, data_dir, "labeled_headlines")
    return labelled.filter(col("label").isin(*CLASSES))


def _build_classification_report(predictions: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 per class for ``sentiment`` against ``label``."""

    def build_class_counts(name: str) -> Column:
        is_true = col("label") == name
        is_predicted = col("sentiment") == name
        return struct(
            lit(name).alias("label"),
            count_if(is_true).alias("n_true"),
            count_if(is_predicted).alias("n_predicted"),
            count_if(is_true & is_predicted).alias("n_correct"),
        )

    class_counts = predictions.agg(
        array(*map(build_class_counts, CLASSES)).alias("classes")
    )
    return class_counts.select(inline("classes")).withColumns(precision_recall_f1())


def _bin_index(scaled_value: Column) -> Column:
    """Return the bin index of a value in [0, ``BINS``]; the last bin includes the upper bound."""
    return least(floor(scaled_value), lit(BINS - 1)).cast("int").alias("bin")


def sentiment_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the external model's labels against the lexicon's.

    ``share`` is each label pair's fraction of the articles with that ``model_label``.
    """
    articles = prepare_articles(read_english_articles(spark, data_dir)).select(
        "article_id", "text"
    )
    scored = Lexicon.load(spark, data_dir).add_sentiment(
        repartition_small_scan(articles)
    )
    external_labels = headline_labels(
        read_table(spark, data_dir, "sentiment_annotations")
    )
    pairs = (
        deduplicate_articles(scored, col("sentiment").alias("lexicon_label"))
        .join(
            external_labels.withColumnRenamed("sentiment", "model_label"), "article_id"
        )
        .groupBy("model_label", "lexicon_label")
        .agg(count("*").alias("n_articles"))
    )
    return pairs.withColumn("share", share_of_group_total("n_articles", "model_label"))


def evaluate_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the external model on human labels per class; missing predictions count as wrong."""
    predictions = headline_labels(read_table(spark, data_dir, "sentiment_annotations"))
    return _build_classification_report(
        _read_human_labels(spark, data_dir).join(predictions, "article_id", "left")
    )


def compare_sentiment_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = ("lexicon", "weighted_lexicon"),
    model_store: str | None = None,
) -> DataFrame:
    """Evaluate registered sentiment models on held-out human labels, to choose one for the job."""
    headlines = repartition_small_scan(
        held_out_rows(_read_human_labels(spark, data_dir)).select("text", "label")
    )

    def evaluate_model(name: str) -> DataFrame:
        model = SENTIMENT_MODELS.load(spark, name, model_store or data_dir)
        return _build_classification_report(model.add_sentiment(headlines)).select(
            lit(name).alias("model"), "*"
        )

    return reduce(lambda left, right: left.union(right), map(evaluate_model, models))


def sentiment_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with human label frequencies, in ten bins per class.

    Scores are derived from these probabilities. A bin is well calibrated if ``observed_share`` is
    close to ``mean_probability``; ``brier`` is the Brier score (mean squared error).
    """
    predictions = headline_sentiment(
        read_table(spark, data_dir, "sentiment_annotations")
    )
    joined = _read_human_labels(spark, data_dir).join(predictions, "article_id")
    class_predictions = joined.unpivot(
        "label", list(CLASSES), "class_name", "probability"
    )
    probability = col("probability")
    outcome = (col("label") == col("class_name")).cast("double")
    return (
        class_predictions.filter(probability.isNotNull())
        .groupBy("class_name", _bin_index(BINS * probability))
        .agg(
            count("*").alias("n_headlines"),
            avg(probability).alias("mean_probability"),
            avg(outcome).alias("observed_share"),
            avg((probability - outcome) * (probability - outcome)).alias("brier"),
        )
    )


def _smoothed_bin_shares() -> Column:
    """Aggregate scores into per-bin proportions, with add-one smoothing to avoid zeros."""
    score_bin = _bin_index((col("score") + 1) * (BINS / 2))
    shares = ((count_if(score_bin == i) + 1) / (count("*") + BINS) for i in range(BINS))
    return array(*shares).alias("shares")


def sentiment_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each day's model scores against the archive's.

    Scores are grouped into ten equal-width bins. ``drift`` is 0 if a day's distribution matches
    the archive's, and increases as they diverge.
    """
    history = read_archive_rows(spark, data_dir).filter(is_valid_score())
    baseline = history.agg(_smoothed_bin_shares()).scalar()

    first_annotation = first_class()
    score = class_probability(first_annotation, "positive") - class_probability(
        first_annotation, "negative"
    )
    scores = deduplicate_articles(
        read_table(spark, data_dir, "sentiment_annotations"),
        utc_date("annotated_at").alias("day"),
        score.alias("score"),
    )
    aggregations = [count("*").alias("n_scores"), avg("score").alias("mean_score")]
    daily_stats = (
        scores.dropna(subset="score")
        .groupBy("day")
        .agg(*aggregations, _smoothed_bin_shares())
    )
    psi_terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * ln(actual / expected),
    )
    drift = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("drift")
    return daily_stats.withColumn("baseline", baseline).select(
        "day", "n_scores", "mean_score", drift
    )
