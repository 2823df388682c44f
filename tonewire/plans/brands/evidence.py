"""Headlines and terms that drive a brand's sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    max_by,
    size,
    when,
)

from tonewire.functions.entries import brand_names
from tonewire.functions.text import lower_tokens
from tonewire.functions.tone import is_valid_score
from tonewire.models.lexicon import filter_sentiment_terms
from tonewire.operators.joins import join_broadcast_if_small
from tonewire.operators.ranking import top_k_per_group
from tonewire.sources.archive import (
    read_archive_articles,
    read_archive_rows,
    explode_brands,
)
from tonewire.sources.tables import read_table


def brand_extreme_headlines(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Return each brand's most positive and most negative headlines, deduplicated by text.

    These headlines help explain a brand's sentiment. ``side`` is ``best`` for the highest scores
    above 0 and ``worst`` for the lowest scores below 0.
    """
    # Duplicate rows cannot change a maximum, so the archive needs no deduplication here.
    nonzero_df = read_archive_rows(spark, data_dir).filter(
        is_valid_score() & (col("score") != 0)
    )
    polarity = when(col("score") > 0, "best").otherwise("worst").alias("side")
    headlines_df = (
        explode_brands(nonzero_df, polarity, "text", "score")
        .groupBy("brand", "side", "text")
        .agg(max_by("score", F.abs("score")).alias("score"))
    )
    ranked_df = top_k_per_group(
        headlines_df, ["brand", "side"], [F.abs("score").desc(), "text"], top
    )
    return ranked_df.select("brand", "side", "place", "text", "score")


def brand_tone_drivers(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return each brand's top sentiment terms by absolute contribution (article count * weight)."""
    articles_df = read_archive_articles(spark, data_dir).select(
        "text", brand_names().alias("brands")
    )
    terms_df = articles_df.filter(size("brands") > 0).select(
        "brands", explode(array_distinct(lower_tokens("text"))).alias("term")
    )
    weighted_df = join_broadcast_if_small(
        terms_df, filter_sentiment_terms(read_table(spark, data_dir, "lexicon")), "term"
    )
    drivers_df = (
        weighted_df.select(explode("brands").alias("brand"), "term", "weight")
        .groupBy("brand", "term", "weight")
        .agg(count("*").alias("n_articles"))
        .withColumn("contribution", col("n_articles") * col("weight"))
    )
    ranked_df = top_k_per_group(
        drivers_df, ["brand"], [F.abs("contribution").desc(), "term"], top
    )
    return ranked_df.select("brand", "place", "term", "n_articles", "contribution")
