"""Streaming jobs over incoming crawl data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tonewire.config import DEFAULT_LANGUAGE
from tonewire.models.base import EntityModel, SentimentModel
from tonewire.models.gazetteer import Gazetteer, matched_brand_ids
from tonewire.models.lexicon import Lexicon
from tonewire.operators.annotate import DATED_ARTICLE_COLUMNS, analyse_articles
from tonewire.operators.copies import deduplicate_stream
from tonewire.sources.crawl import PARTITION_COLUMNS, prepare_articles
from tonewire.sources.layouts import partitioned_layout
from tonewire.sources.merge_table import MergeTable
from tonewire.sources.sinks import overwrite_partitions
from tonewire.streaming.runtime import (
    StreamTarget,
    start_foreach_batch,
    start_merge_stream,
)

_BATCH_PARTITION_COLUMNS = (*PARTITION_COLUMNS, "batch")
_OUTLET_DAY_KEYS = (*PARTITION_COLUMNS, "source_domain")
_CRAWL_COUNT_COLUMNS = ("n_articles", "n_undated", "n_untitled")
_BRAND_COUNT_COLUMNS = ("n_articles", "n_positive", "n_negative")


def start_entity_sentiment(
    crawl: DataFrame,
    entity_model: EntityModel,
    sentiment_model: SentimentModel,
    target: StreamTarget,
    language: str = DEFAULT_LANGUAGE,
) -> StreamingQuery:
    """Start the entity sentiment pipeline, writing results partitioned by day and language.

    Each micro-batch writes its own ``batch=N`` subpartitions, which are overwritten on replay. This
    gives exactly-once output for any Parquet reader and works with any model. Read the sink with
    :func:`tonewire.sources.sinks.read_dated_results`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        results = analyse_articles(
            batch_df, entity_model, sentiment_model, DATED_ARTICLE_COLUMNS
        )
        batch_results = results.withColumn("batch", lit(batch_id))
        overwrite_partitions(batch_results, target.output, _BATCH_PARTITION_COLUMNS)

    articles = prepare_articles(crawl.filter(col("language") == language))
    headlines = articles.select(*DATED_ARTICLE_COLUMNS)
    return start_foreach_batch(
        headlines, write_batch, target, partitioned_layout(_BATCH_PARTITION_COLUMNS)
    )


def crawl_count_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table of total, undated and untitled counts per day, language and outlet."""

    def merge_counts(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in _CRAWL_COUNT_COLUMNS)
        return df.groupBy(*_OUTLET_DAY_KEYS).agg(*totals)

    return MergeTable(spark, path, merge_counts)


def start_crawl_counts(crawl: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Start a query that updates :func:`crawl_count_table`, deduplicating redelivered articles."""
    articles = crawl.select(
        "article_id",
        *_OUTLET_DAY_KEYS,
        lit(1).alias("n_articles"),
        isnull("date_publish").cast("int").alias("n_undated"),
        isnull("title").cast("int").alias("n_untitled"),
    )
    table = crawl_count_table(crawl.sparkSession, target.output)
    return start_merge_stream(
        deduplicate_stream(articles), lambda batch_df: batch_df, table, target
    )


def scoreboard_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table of article counts and the ``latest`` article per brand."""

    def merge_scores(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in _BRAND_COUNT_COLUMNS)
        return df.groupBy("brand_id").agg(*totals, F.max("latest").alias("latest"))

    return MergeTable(spark, path, merge_scores)


def start_brand_scoreboard(
    crawl: DataFrame, gazetteer: Gazetteer, lexicon: Lexicon, target: StreamTarget
) -> StreamingQuery:
    """Start a query that tracks sentiment counts and the latest English headline per brand.

    The gazetteer's matches must include ``brand_id``.
    """

    def score_brand_mentions(headlines: DataFrame) -> DataFrame:
        annotated = lexicon.with_word_counts(
            gazetteer.with_matches(headlines, "title"), "title"
        )
        return annotated.select(
            explode(matched_brand_ids()).alias("brand_id"),
            lit(1).alias("n_articles"),
            (col("p") > col("n")).cast("int").alias("n_positive"),
            (col("n") > col("p")).cast("int").alias("n_negative"),
            struct("date_crawled", "article_id", "title").alias("latest"),
        )

    english_headlines = crawl.filter(col("language") == "en").select(
        "article_id", "date_crawled", "title"
    )
    table = scoreboard_table(crawl.sparkSession, target.output)
    return start_merge_stream(
        deduplicate_stream(english_headlines), score_brand_mentions, table, target
    )


def read_brand_scoreboard(spark: SparkSession, path: str) -> DataFrame:
    """Read the scoreboard as of the last completed micro-batch."""
    scoreboard = scoreboard_table(spark, path).read()
    return scoreboard.select(
        "brand_id",
        *_BRAND_COUNT_COLUMNS,
        col("latest.article_id").alias("latest_article_id"),
        col("latest.title").alias("latest_title"),
    )
