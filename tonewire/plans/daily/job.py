"""The daily job: load a crawl day, analyse its headlines and append the results to the sink."""

from pyspark.sql import DataFrame, SparkSession

from tonewire.config import (
    DEFAULT_ENTITY_MODEL,
    DEFAULT_SENTIMENT_MODEL,
    DateLike,
    JobConfig,
)
from tonewire.models.base import EntityModel, SentimentModel
from tonewire.models.registry import ENTITY_MODELS, SENTIMENT_MODELS
from tonewire.operators.annotate import ARTICLE_COLUMNS, analyse_articles, dated_columns
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.crawl import logged_load, read_prepared_day
from tonewire.sources.scratch import output_path
from tonewire.sources.sinks import append_to_sink, replace_day
from tonewire.sources.tables import get_table_path

# Default crawl date for single-day jobs that read from a data directory.
EXAMPLE_DAY = "2022-04-26"


def load_models(
    spark: SparkSession, config: JobConfig
) -> tuple[EntityModel, SentimentModel]:
    """Load the configured entity and sentiment models, validating both names first."""
    SENTIMENT_MODELS.check(config.sentiment_model)
    return (
        ENTITY_MODELS.load(spark, config.entity_model, config.model_store),
        SENTIMENT_MODELS.load(spark, config.sentiment_model, config.model_store),
    )


def run_daily_job(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write one row per headline with an entity to the sink, and return this run's rows.

    In append mode with the dictionary models, the job runs in a single pass without a shuffle.
    """
    day, language = config.date, config.language
    models = load_models(spark, config)
    articles = read_prepared_day(spark, config.source, day, language, config.limit)

    is_append = config.write_mode == "append"
    headlines = articles.select(
        *(ARTICLE_COLUMNS if is_append else dated_columns(articles))
    )
    headlines = (
        headlines.repartition(config.partitions)
        if config.partitions
        else repartition_small_scan(headlines)
    )
    with logged_load(headlines, day, language) as observed:
        results = analyse_articles(observed, *models, headlines.columns)
        if is_append:
            return append_to_sink(results, config.sink)
        return replace_day(results, config.sink, day, language)


def daily_entity_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    date: DateLike = EXAMPLE_DAY,
    entity_model: str = DEFAULT_ENTITY_MODEL,
    sentiment_model: str = DEFAULT_SENTIMENT_MODEL,
    model_store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job on one day's English articles in a data directory."""
    config = JobConfig(
        source=get_table_path(data_dir, "articles"),
        sink=output_path(spark, output),
        date=date,
        entity_model=entity_model,
        sentiment_model=sentiment_model,
        model_store=model_store or data_dir,
    )
    return run_daily_job(spark, config)
