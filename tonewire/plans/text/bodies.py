"""Entity extraction and entity-level sentiment for full article bodies.

The body is by far the widest column, so matching runs map-side. Only the extracted mentions are
shuffled, and articles are deduplicated after extraction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    posexplode,
    size,
)

from tonewire.functions.text import MODEL_TOKEN_LIMIT, split_sentences
from tonewire.functions.tone import majority_label
from tonewire.models.gazetteer import Gazetteer
from tonewire.models.lexicon import Lexicon
from tonewire.operators.barrier import with_optimizer_barrier
from tonewire.operators.copies import deduplicate_articles
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.crawl import read_english_articles


def _read_article_bodies(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    with_body = read_english_articles(spark, data_dir).filter(
        col("maintext").isNotNull()
    )
    return repartition_small_scan(with_body.select("article_id", "maintext", *columns))


def body_entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entity mentions per body to show what headline-only or length-limited models miss.

    ``in_title`` is true if the entity also appears in the headline. ``n_beyond_limit`` counts the
    mentions beyond a transformer's 512-token context window.
    """
    gazetteer = Gazetteer.load(spark, data_dir)
    articles = gazetteer.with_matches(
        _read_article_bodies(spark, data_dir, "title"), "title", "in_headline"
    )
    matched = with_optimizer_barrier(
        gazetteer.with_matches(articles, "maintext", spans=True), "matches"
    )
    with_entities = matched.filter(size("matches") > 0)
    deduplicated = deduplicate_articles(
        with_entities, col("in_headline.phrase").alias("title_phrases"), "matches"
    )

    # The rows are now partitioned by article, so this aggregation needs no extra shuffle.
    mentions = deduplicated.select("article_id", "title_phrases", inline("matches"))
    return mentions.groupBy(
        "article_id", col("phrase").alias("entity"), "entity_type"
    ).agg(
        count("*").alias("n_mentions"),
        F.min("first_token").alias("first_token"),
        count_if(col("first_token") >= MODEL_TOKEN_LIMIT).alias("n_beyond_limit"),
        bool_or(array_contains("title_phrases", col("phrase"))).alias("in_title"),
    )


def sentence_entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each entity in a body from the sentences that mention it.

    The daily job assigns one label to all entities in an article. This job sums the tone word
    counts over each entity's sentences and applies the lexicon model's scoring formula.
    """
    sentences = _read_article_bodies(spark, data_dir).select(
        "article_id",
        posexplode(split_sentences("maintext")).alias("position", "sentence"),
    )
    matched = Gazetteer.load(spark, data_dir).with_matches(sentences, "sentence")
    with_entities = with_optimizer_barrier(matched, "matches").filter(
        size("matches") > 0
    )
    word_counts = Lexicon.load(spark, data_dir).with_word_counts(
        with_entities, "sentence"
    )
    entity = explode(array_distinct("matches.phrase")).alias("entity")
    mentions = word_counts.select("article_id", "position", "p", "n", entity).distinct()

    n_positive, n_negative = F.sum("p"), F.sum("n")
    return mentions.groupBy("article_id", "entity").agg(
        count("*").alias("n_sentences"),
        ((n_positive - n_negative) / (n_positive + n_negative + 3)).alias("score"),
        majority_label(n_positive, n_negative).alias("sentiment"),
    )
