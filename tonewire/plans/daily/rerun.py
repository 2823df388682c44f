"""Relabel one stored day partition with a different model."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonewire.config import DateLike, resolve_crawl_date
from tonewire.models.lexicon import Lexicon
from tonewire.operators.joins import join_salted, profile_key
from tonewire.operators.model_output import headline_labels, prefilter_by_articles
from tonewire.operators.sizing import repartition_small_scan
from tonewire.plans.daily.job import EXAMPLE_DAY
from tonewire.sources.crawl import (
    PARTITION_COLUMNS,
    read_english_articles,
    has_day_partitions,
    prepare_articles,
)
from tonewire.sources.scratch import output_path
from tonewire.sources.sinks import overwrite_day_partitions, overwrite_partitions
from tonewire.sources.tables import read_table

_SINK_SCHEMA = "article_id bigint, model string, sentiment string, date_crawled date, language string"


def _to_sink_rows(labelled: DataFrame, model: str) -> DataFrame:
    return labelled.select(
        "article_id", lit(model).alias("model"), "sentiment", *PARTITION_COLUMNS
    )


def relabel_day(
    articles: DataFrame,
    labels: DataFrame,
    model: str,
    sink: str,
    day: dt.date,
    language: str,
) -> int:
    """Overwrite one day's partition with (article_id, sentiment) ``labels``; return the row count.

    Articles without a new label are removed from the partition. Other partitions are untouched.
    """
    day_articles = articles.filter(
        (col("date_crawled") == day) & (col("language") == language)
    )
    key_profile = profile_key(day_articles, "article_id")
    [labels] = prefilter_by_articles(day_articles, key_profile, labels)
    relabelled = _to_sink_rows(
        join_salted(day_articles, labels, "article_id", profile=key_profile), model
    )
    return overwrite_day_partitions(relabelled, sink, [day], language)[day]


def rerun_day_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    date: DateLike = EXAMPLE_DAY,
    reruns: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Overwrite one day's English labels with the external model's, and return the sink's rows.

    An empty sink is first seeded with the lexicon's labels for all days. The overwrite is
    idempotent: any positive number of ``reruns`` gives the same result.
    """
    day = resolve_crawl_date(date)
    sink = output_path(spark, output)
    articles = read_english_articles(spark, data_dir)
    if not has_day_partitions(spark, sink):
        headlines = repartition_small_scan(
            prepare_articles(articles).select("article_id", "text", *PARTITION_COLUMNS)
        )
        labelled = Lexicon.load(spark, data_dir).add_sentiment(headlines)
        overwrite_partitions(
            _to_sink_rows(labelled, "lexicon"), sink, PARTITION_COLUMNS
        )

    labels = headline_labels(read_table(spark, data_dir, "sentiment_annotations"))
    for _ in range(reruns):
        relabel_day(articles, labels, "outside", sink, day, "en")
    stored = spark.read.schema(_SINK_SCHEMA).parquet(sink)
    return stored.select("article_id", "date_crawled", "model", "sentiment")
