"""Stored output of external models, deduplicated to one row per article and joined to articles.

Rows of these tables that share an ``article_id`` are duplicates. Columns are pruned before
deduplication, so metadata maps and token arrays are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tonewire.functions.annotations import class_probabilities, first_class, first_label
from tonewire.operators.annotate import (
    ARTICLE_COLUMNS,
    to_result_rows,
    drop_without_entities,
)
from tonewire.operators.bloom import split_by_bloom_filter
from tonewire.operators.copies import deduplicate_articles
from tonewire.operators.joins import KeyProfile, join_salted

MAX_BROADCAST_IDS = 2_000_000


def prefilter_by_articles(
    articles: DataFrame,
    ids: KeyProfile,
    *tables: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> list[DataFrame]:
    """Prefilter tables that span all dates before they are shuffled for a join with ``articles``.

    A range predicate from the ``ids`` profile lets the scans skip row groups. The remaining rows
    go through a broadcast semi join on the ids, or a Bloom filter if there are too many ids.
    """
    article_ids = articles.select("article_id")
    in_range = col("article_id").between(lit(ids.lowest), lit(ids.highest))
    pruned = [table.filter(in_range) for table in tables]
    if ids.rows > max_broadcast_ids:
        return [
            split_by_bloom_filter(table, article_ids, ["article_id"])[0]
            for table in pruned
        ]
    return [
        table.join(broadcast(article_ids), "article_id", "left_semi")
        for table in pruned
    ]


def headline_labels(sentiment_annotations: DataFrame) -> DataFrame:
    """Return (article_id, sentiment) for the articles whose first sentence has a label."""
    labelled = sentiment_annotations.filter(first_label().isNotNull())
    return deduplicate_articles(labelled, first_label().alias("sentiment"))


def headline_sentiment(sentiment_annotations: DataFrame) -> DataFrame:
    """Return each article's first-sentence label, probabilities and score; null where invalid."""
    headlines = deduplicate_articles(
        sentiment_annotations,
        first_label().alias("sentiment"),
        *class_probabilities(first_class()),
    )
    return headlines.withColumn("score", col("positive") - col("negative"))


def combine_model_output(
    articles: DataFrame,
    entity_lists: DataFrame,
    sentiment_annotations: DataFrame,
    keep_columns: Sequence[str] = ("article_id", *ARTICLE_COLUMNS),
    ids: KeyProfile | None = None,
) -> DataFrame:
    """Return result rows for the prepared articles that have entities, joined on ``article_id``.

    ``entity_lists`` has ``article_id`` and ``entities``. Duplicate articles are preserved, model
    output is deduplicated, and articles without sentiment get a null label and scores. Supply
    ``ids`` if the article ids are already profiled, to avoid an extra scan.
    """
    entities = deduplicate_articles(drop_without_entities(entity_lists), "entities")
    # Both sides are already partitioned by article, so this join adds no shuffle.
    output = entities.join(
        headline_sentiment(sentiment_annotations), "article_id", "left"
    )
    return to_result_rows(
        join_salted(articles, output, "article_id", profile=ids), keep_columns
    )
