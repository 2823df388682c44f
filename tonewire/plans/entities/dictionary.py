"""Compare a model's predicted entities with the gazetteer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
)

from tonewire.functions.annotations import chunk_entities, chunk_type
from tonewire.functions.entries import typed_names
from tonewire.models.gazetteer import Gazetteer
from tonewire.operators.annotate import predict_entities
from tonewire.operators.copies import deduplicate_articles
from tonewire.operators.joins import join_broadcast_if_small
from tonewire.operators.linking import link_names
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.crawl import read_english_articles, prepare_articles
from tonewire.sources.tables import read_table


def link_names_to_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link predicted organisation names to brands, tolerating case differences and typos.

    Returns one row per name with its mention count. See :func:`link_names` for ``match_kind``.
    """
    chunks = read_table(spark, data_dir, "entity_annotations").select(
        "article_id", posexplode("ner_chunk").alias("position", "chunk")
    )
    is_organisation = col("chunk.result").isNotNull() & (
        chunk_type(col("chunk")) == "ORG"
    )
    names = (
        chunks.filter(is_organisation)
        .groupBy(col("chunk.result").alias("name"))
        .agg(count_distinct("article_id", "position").alias("n_mentions"))
    )
    gazetteer = read_table(spark, data_dir, "gazetteer")
    brand_aliases = gazetteer.filter(col("brand_id").isNotNull()).select(
        "phrase", "brand_id"
    )
    return link_names(names, brand_aliases)


def _is_first_of_name(mentions: str, position: str) -> Column:
    """Check whether a mention is its name's first occurrence in an article's sorted mentions."""
    previous_name = get(mentions, col(position) - 1)["entity"]
    return ~previous_name.eqNullSafe(get(mentions, position)["entity"])


def unlisted_entity_candidates(
    spark: SparkSession, data_dir: str, *, min_outlets: int = 2
) -> DataFrame:
    """Suggest gazetteer additions: unlisted names predicted in at least ``min_outlets`` outlets.

    ``entity_type`` is the name's most frequently predicted type, and ``type_share`` is the
    fraction of its mentions with that type.
    """
    predictions = deduplicate_articles(
        read_table(spark, data_dir, "entity_annotations"),
        sort_array(typed_names(chunk_entities())).alias("mentions"),
    )
    mentions = predictions.select(
        "*", posexplode("mentions").alias("position", "mention")
    ).select(
        "article_id",
        col("mention.entity").alias("name"),
        "mention.entity_type",
        _is_first_of_name("mentions", "position").alias("is_first"),
    )
    known_names = read_table(spark, data_dir, "gazetteer").select(
        col("phrase").alias("name")
    )
    raw_articles = read_table(spark, data_dir, "articles")
    articles = deduplicate_articles(raw_articles, "source_domain", "date_crawled")
    unlisted = join_broadcast_if_small(mentions, known_names, "name", "left_anti").join(
        articles, "article_id"
    )

    # Count each name by type and by outlet in one pass. The type is never null in the first set.
    grouped_counts = unlisted.groupingSets(
        [["name", "entity_type"], ["name", "source_domain"]],
        "name",
        "entity_type",
        "source_domain",
    ).agg(
        count("*").alias("mentions"),
        count_if("is_first").alias("articles"),
        F.min("date_crawled").alias("earliest"),
    )
    is_type_group = col("entity_type").isNotNull()
    type_mention_count = when(is_type_group, col("mentions"))
    most_frequent_type = F.min(
        when(is_type_group, struct(-col("mentions"), "entity_type"))
    )
    candidates = grouped_counts.groupBy("name").agg(
        most_frequent_type["entity_type"].alias("entity_type"),
        (F.max(type_mention_count) / F.sum(type_mention_count)).alias("type_share"),
        F.sum(when(is_type_group, col("articles"))).alias("n_articles"),
        count("source_domain").alias("n_outlets"),
        F.min("earliest").alias("first_crawled"),
    )
    return candidates.filter(col("n_outlets") >= min_outlets)


def doubtful_gazetteer_phrases(
    spark: SparkSession, data_dir: str, *, min_articles: int = 2, max_share: float = 0.5
) -> DataFrame:
    """Suggest gazetteer removals: phrases whose matches the entity model rarely confirms.

    Such phrases are mostly common words or parts of unlisted names. A phrase is reported if the
    model predicts an exact match in less than ``max_share`` of its articles.
    """
    articles = prepare_articles(read_english_articles(spark, data_dir)).select(
        "article_id", "text"
    )
    tagged = predict_entities(
        repartition_small_scan(articles),
        Gazetteer.load(spark, data_dir),
        drop_empty=True,
    )
    annotations = read_table(spark, data_dir, "entity_annotations")
    predicted_names = deduplicate_articles(
        annotations, col("ner_chunk.result").alias("names")
    )
    joined = deduplicate_articles(tagged, "entities").join(
        predicted_names.dropna(), "article_id"
    )

    confirmed_count = count_if(array_contains("names", col("entity")))
    phrases = (
        joined.select("names", inline(array_distinct(typed_names("entities"))))
        .groupBy(col("entity").alias("phrase"), "entity_type")
        .agg(
            count("*").alias("n_articles"),
            confirmed_count.alias("n_confirmed"),
            (confirmed_count / count("*")).alias("share"),
        )
    )
    return phrases.filter(
        (col("n_articles") >= min_articles) & (col("share") < max_share)
    )
