"""Detect stories syndicated across outlets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lower, min_by, struct

from tonewire.functions.text import TOKEN_PATTERN, tokens
from tonewire.sources.crawl import publish_time
from tonewire.sources.tables import read_table


def headline_syndication(
    spark: SparkSession, data_dir: str, *, min_outlets: int = 2
) -> DataFrame:
    """Return syndicated stories with their first publisher and their outlet and article counts.

    Headlines belong to the same story if their tokens match, ignoring case and punctuation.
    Articles are aggregated by story and outlet, then by story, to avoid skew from boilerplate
    headlines that every outlet repeats.
    """
    crawl = read_table(spark, data_dir, "articles")
    valid_articles = crawl.filter(
        col("source_domain").isNotNull() & col("title").rlike(TOKEN_PATTERN)
    )
    articles = valid_articles.select(
        "article_id", "source_domain", "title", publish_time(crawl).alias("time")
    ).distinct()

    story_key = lower(array_join(tokens("title"), " ")).alias("story")
    outlet_stories = articles.groupBy(story_key, "source_domain").agg(
        count("*").alias("n"),
        F.min(struct("time", "article_id")).alias("earliest"),
        F.max("time").alias("latest"),
    )
    stories = outlet_stories.groupBy("story").agg(
        count("*").alias("n_outlets"),
        F.sum("n").alias("n_articles"),
        F.min("earliest.time").alias("first_seen"),
        F.max("latest").alias("last_seen"),
        min_by("source_domain", "earliest").alias("first_outlet"),
    )
    return stories.filter(col("n_outlets") >= min_outlets)
