"""Standalone entry points for each step of the daily job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tonewire.config import (
    DEFAULT_ENTITY_MODEL,
    DEFAULT_LANGUAGE,
    DEFAULT_SENTIMENT_MODEL,
    DateLike,
)
from tonewire.functions.tone import SENTIMENT_COLUMNS
from tonewire.models.registry import ENTITY_MODELS, SENTIMENT_MODELS
from tonewire.operators.annotate import ARTICLE_COLUMNS, predict_entities
from tonewire.operators.sizing import repartition_small_scan
from tonewire.plans.daily.job import EXAMPLE_DAY
from tonewire.sources.crawl import read_english_articles, load_day, prepare_articles
from tonewire.sources.tables import read_table, get_table_path


def load_daily_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    date: DateLike | None = EXAMPLE_DAY,
    language: str = DEFAULT_LANGUAGE,
    partitions: int | None = None,
) -> DataFrame:
    """Load the articles for one crawl date and language, prepared for analysis."""
    return load_day(
        spark, get_table_path(data_dir, "articles"), date, language, partitions
    )


def limited_trial_load(
    spark: SparkSession,
    data_dir: str,
    *,
    date: DateLike | None = EXAMPLE_DAY,
    limit: int | None = 100,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Load up to ``limit`` of a day's headlines, to test models cheaply before a full run."""
    source = get_table_path(data_dir, "articles")
    return load_day(spark, source, date, limit=limit, order_by=order_by).drop(
        "url", "maintext"
    )


def identify_entities(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DEFAULT_ENTITY_MODEL,
    model_store: str | None = None,
    drop_empty: bool = False,
) -> DataFrame:
    """List the named entities of every headline, in all languages.

    Articles without any keep an empty list, unless ``drop_empty`` is set.
    """
    entity_model = ENTITY_MODELS.load(spark, model, model_store or data_dir)
    articles = prepare_articles(read_table(spark, data_dir, "articles"))
    headlines = repartition_small_scan(articles.select("article_id", *ARTICLE_COLUMNS))
    return predict_entities(headlines, entity_model, drop_empty)


def score_headline_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DEFAULT_SENTIMENT_MODEL,
    model_store: str | None = None,
) -> DataFrame:
    """Predict a label, three class probabilities and a score for every English headline."""
    sentiment_model = SENTIMENT_MODELS.load(spark, model, model_store or data_dir)
    articles = prepare_articles(read_english_articles(spark, data_dir))
    scored = sentiment_model.add_sentiment(
        repartition_small_scan(articles.select("article_id", "text"))
    )
    return scored.select("article_id", *SENTIMENT_COLUMNS)


def plugin_model_inference(
    spark: SparkSession, data_dir: str, *, model: str = "weighted_lexicon"
) -> DataFrame:
    """Score every English headline with a Python plug-in registered under the name ``model``."""
    return score_headline_sentiment(spark, data_dir, model=model)
