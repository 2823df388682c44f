"""Find articles the external models have not processed and backfill them with dictionary models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, current_timestamp, size, zeroifnull

from tonewire.functions.annotations import (
    to_chunk_annotations,
    to_class_annotations,
    chunk_entities,
    class_probabilities,
    first_class,
    first_label,
)
from tonewire.models.gazetteer import Gazetteer
from tonewire.models.lexicon import Lexicon
from tonewire.operators.bloom import split_by_bloom_filter
from tonewire.operators.copies import deduplicate_articles
from tonewire.operators.joins import join_skewed
from tonewire.sources.crawl import read_english_articles
from tonewire.sources.scratch import materialize, output_path
from tonewire.sources.sinks import create_table
from tonewire.sources.tables import read_table, get_table_path


def _get_pending_articles(articles: DataFrame, annotations: str) -> DataFrame:
    """Return articles that have no chunk list, or have chunks but no sentiment (``unscored``)."""

    def read_annotation_counts(table: str, column: str) -> DataFrame:
        df = read_table(articles.sparkSession, annotations, table)
        return deduplicate_articles(df, array_size(f"{column}.result").alias(column))

    progress = articles.join(
        read_annotation_counts("entity_annotations", "ner_chunk"), "article_id", "left"
    ).join(
        read_annotation_counts("sentiment_annotations", "class"), "article_id", "left"
    )
    is_unscored = zeroifnull("class") == 0
    flagged = progress.select(
        *articles.columns,
        col("ner_chunk").isNull().alias("needs_entities"),
        ((zeroifnull("ner_chunk") > 0) & is_unscored).alias("needs_sentiment"),
        is_unscored.alias("unscored"),
    )
    return flagged.filter(col("needs_entities") | col("needs_sentiment"))


def annotation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the English articles that an external model has yet to process.

    An empty chunk list counts as processed, and an article without entities needs no sentiment.
    """
    articles = deduplicate_articles(
        read_english_articles(spark, data_dir), "date_crawled"
    )
    return _get_pending_articles(articles, data_dir).drop("unscored")


def finish_annotation_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    annotations: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill only the missing annotations of an interrupted run with the gazetteer and lexicon.

    Reads ``entity_annotations`` and ``sentiment_annotations`` from ``annotations`` (default:
    ``data_dir``) and writes completed copies to the new data directory ``output``. Returns one row
    per newly annotated article, with nulls for any model that did not need to run on it.
    """
    source_dir = annotations or data_dir
    output_dir = output_path(spark, output)
    articles = deduplicate_articles(
        read_english_articles(spark, data_dir), col("title").alias("text")
    )
    backlog = materialize(_get_pending_articles(articles, source_dir), "backlog")

    tagged = Gazetteer.load(spark, data_dir).add_entities(
        backlog.filter("needs_entities")
    )
    tagged = materialize(tagged, "searched")
    with_entities = tagged.filter((size("entities") > 0) & col("unscored")).drop(
        "entities"
    )
    scored = Lexicon.load(spark, data_dir).add_sentiment(
        backlog.filter("needs_sentiment").union(with_entities)
    )

    def upsert_annotations(
        table: str, predictions: DataFrame, annotation: Column
    ) -> DataFrame:
        """Write a copy of the table with new rows upserted by article, and return the new rows."""
        existing = read_table(spark, source_dir, table)
        updates = predictions.select(
            "article_id", current_timestamp(), annotation
        ).toDF(*existing.columns)
        updates = materialize(updates, table)
        candidates, unmatched = split_by_bloom_filter(existing, updates, ["article_id"])
        false_positives = join_skewed(
            candidates, updates.select("article_id"), ["article_id"], "left_anti"
        )
        create_table(
            unmatched.union(false_positives).union(updates),
            get_table_path(output_dir, table),
        )
        return updates

    chunks = upsert_annotations(
        "entity_annotations", tagged, to_chunk_annotations("entities")
    )
    classes = upsert_annotations(
        "sentiment_annotations", scored, to_class_annotations()
    )
    sentiment_columns = [
        first_label().alias("sentiment"),
        *class_probabilities(first_class()),
    ]
    return chunks.select("article_id", chunk_entities().alias("entities")).join(
        classes.select("article_id", *sentiment_columns), "article_id", "full"
    )
