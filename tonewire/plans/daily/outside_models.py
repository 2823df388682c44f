"""Jobs that process the raw output tables written by external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, inline, posexplode, transform

from tonewire.config import DEFAULT_LANGUAGE, DateLike, resolve_crawl_date
from tonewire.functions.annotations import chunk_entities, class_probabilities
from tonewire.functions.tags import chunk_name, chunk_spans, tagged_entities
from tonewire.functions.tone import SENTIMENT_COLUMNS
from tonewire.operators.joins import profile_key
from tonewire.operators.model_output import combine_model_output, prefilter_by_articles
from tonewire.operators.sizing import repartition_small_scan
from tonewire.plans.daily.job import EXAMPLE_DAY
from tonewire.sources.crawl import (
    read_english_articles,
    log_load,
    prepare_articles,
    read_prepared_day,
)
from tonewire.sources.scratch import output_path
from tonewire.sources.sinks import append_to_sink
from tonewire.sources.tables import read_validated_table, read_table, get_table_path


def _read_model_output(
    spark: SparkSession, data_dir: str, table: str, column: str
) -> DataFrame:
    columns = ["article_id", column]
    return read_validated_table(spark, data_dir, table, columns).select(*columns)


def daily_results_from_model_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    date: DateLike = EXAMPLE_DAY,
    output: str | None = None
) -> DataFrame:
    """Join one day's articles to stored entity chunks and sentiment, and append the results.

    Articles without chunks are dropped. Articles without a sentiment prediction are kept, with
    null sentiment columns.
    """
    chunks = _read_model_output(spark, data_dir, "entity_annotations", "ner_chunk")
    classes = _read_model_output(spark, data_dir, "sentiment_annotations", "class")
    day = resolve_crawl_date(date)
    articles = read_prepared_day(spark, get_table_path(data_dir, "articles"), day)
    key_profile = profile_key(articles, "article_id")
    log_load(day, DEFAULT_LANGUAGE, key_profile.rows, key_profile.partitions)

    chunks, classes = prefilter_by_articles(articles, key_profile, chunks, classes)
    entity_lists = chunks.select("article_id", chunk_entities().alias("entities"))
    results = combine_model_output(articles, entity_lists, classes, ids=key_profile)
    return append_to_sink(results, output_path(spark, output))


def results_from_model_tags(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join all English articles to stored token tags and sentiment, and append the results."""
    tags = _read_model_output(spark, data_dir, "token_annotations", "tokens")
    classes = _read_model_output(spark, data_dir, "sentiment_annotations", "class")
    articles = prepare_articles(read_english_articles(spark, data_dir))
    entity_lists = repartition_small_scan(tags).select(
        "article_id", tagged_entities("tokens").alias("entities")
    )
    results = combine_model_output(articles, entity_lists, classes)
    return append_to_sink(results, output_path(spark, output))


def decode_tag_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored token tags into one row per entity chunk, with its token span.

    Spans are zero-based and inclusive. See :mod:`tonewire.functions.tags` for the decoding rules.
    """
    tags = repartition_small_scan(
        read_table(spark, data_dir, "token_annotations").select("article_id", "tokens")
    )
    named_spans = transform(
        chunk_spans("tokens"),
        lambda span: span.withField("entity", chunk_name("tokens", span)),
    )
    chunks = tags.select("article_id", inline(named_spans)).distinct()
    return chunks.select(
        "article_id", "first_token", "last_token", "entity", "entity_type"
    )


def extract_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sentiment model's nested string output into typed columns, one row per sentence.

    A probability that is missing, malformed or outside [0, 1] becomes null. ``joined_labels``
    concatenates all of the article's labels.
    """
    annotations = read_table(spark, data_dir, "sentiment_annotations")
    labelled = annotations.withColumn("joined_labels", array_join("class.result", ""))
    sentences = labelled.select(
        "article_id", "joined_labels", posexplode("class").alias("position", "sentence")
    )
    parsed = sentences.select(
        "*",
        col("sentence.result").alias("sentiment"),
        *class_probabilities(col("sentence"))
    )
    scored = parsed.withColumn("score", col("positive") - col("negative"))
    return scored.select(
        "article_id", "position", *SENTIMENT_COLUMNS, "joined_labels"
    ).distinct()
