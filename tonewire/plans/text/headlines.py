"""Convert headlines to tokens, tags and embeddings for entity models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    length,
    posexplode,
    size,
    when,
)

from tonewire.functions.tags import span_tags
from tonewire.functions.text import (
    MODEL_TOKEN_LIMIT,
    exceeds_token_limit,
    tokens,
    tokens_with_separators,
)
from tonewire.models.gazetteer import Gazetteer
from tonewire.operators.copies import deduplicate_articles
from tonewire.operators.pooling import mean_token_vectors
from tonewire.sources.crawl import read_english_articles
from tonewire.sources.tables import read_table


def tokenize_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every headline into tokens, with the offsets of their first and last character.

    Positions and offsets are zero-based. Offsets are measured in code points.
    """
    articles = deduplicate_articles(read_table(spark, data_dir, "articles"), "title")
    parts = arrays_zip(
        tokens("title").alias("token"), tokens_with_separators("title").alias("piece")
    )
    token_rows = articles.select(
        "article_id", posexplode(parts).alias("position", "part")
    )
    # The rows are already partitioned by article, so the cumulative sum needs no extra shuffle.
    article_window = Window.partitionBy("article_id").orderBy("position")
    end_offset = F.sum(length("part.piece")).over(
        article_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return token_rows.withColumn("stop", end_offset.cast("int")).select(
        "article_id",
        "position",
        "part.token",
        (col("stop") - length("part.token")).alias("begin_char"),
        (col("stop") - 1).alias("end_char"),
    )


def tag_tokens_from_gazetteer(
    spark: SparkSession, data_dir: str, *, max_tokens: int = MODEL_TOKEN_LIMIT
) -> DataFrame:
    """Tag each headline's tokens using the gazetteer, emulating a token classifier.

    As with a classifier, input is limited to ``max_tokens``; ``truncated`` flags longer headlines.
    """
    titles = (
        read_table(spark, data_dir, "articles").select("article_id", "title").distinct()
    )
    flagged = titles.withColumn("truncated", exceeds_token_limit("title", max_tokens))
    title_prefix = array_join(
        F.slice(tokens_with_separators("title"), 1, max_tokens), ""
    )
    model_input = flagged.withColumn(
        "title", when(col("truncated"), title_prefix).otherwise(col("title"))
    )
    matched = Gazetteer.load(spark, data_dir).with_matches(
        model_input, "title", spans=True
    )
    return matched.withColumn("words", tokens("title")).select(
        "article_id",
        "words",
        span_tags("matches", size("words")).alias("tags"),
        "truncated",
    )


def embed_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the token embeddings of each English headline, skipping out-of-vocabulary tokens."""
    headlines = deduplicate_articles(read_english_articles(spark, data_dir), "title")
    vectors = read_table(spark, data_dir, "token_vectors")
    return mean_token_vectors(headlines, "article_id", "title", vectors)
