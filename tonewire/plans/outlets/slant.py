"""Separate outlet slant from brand tone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tonewire.operators.effects import fit_crossed_effects
from tonewire.operators.joins import join_skewed
from tonewire.sources.archive import explode_brands, read_scored_articles


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (brand, source_domain, score) per scored article and brand, excluding null outlets."""
    articles = read_scored_articles(spark, data_dir).filter(
        col("source_domain").isNotNull()
    )
    return explode_brands(articles, "source_domain", "score")


def outlet_brand_slant(
    spark: SparkSession, data_dir: str, *, min_articles: int = 2
) -> DataFrame:
    """Compare each outlet's sentiment towards a brand with that of all other outlets.

    ``slant`` is the outlet's mean score for the brand minus that of all other outlets' articles.
    Both groups must have at least ``min_articles`` articles.
    """
    outlet_brand_totals = (
        _load_observations(spark, data_dir)
        .groupBy("brand", "source_domain")
        .agg(count("*").alias("n_articles"), F.sum("score").alias("total"))
    )
    brand_totals = outlet_brand_totals.groupBy("brand").agg(
        F.sum("n_articles").alias("brand_articles"), F.sum("total").alias("brand_total")
    )
    n_others = col("brand_articles") - col("n_articles")
    eligible_pairs = join_skewed(outlet_brand_totals, brand_totals, ["brand"]).filter(
        (col("n_articles") >= min_articles) & (n_others >= min_articles)
    )
    return eligible_pairs.select(
        "brand",
        "source_domain",
        "n_articles",
        (col("total") / col("n_articles")).alias("mean_score"),
        n_others.alias("n_others"),
        ((col("brand_total") - col("total")) / n_others).alias("others_mean"),
    ).withColumn("slant", col("mean_score") - col("others_mean"))


def outlet_adjusted_brand_tone(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Estimate each brand's tone, adjusted for the overall slant of the outlets that cover it.

    ``shrinkage`` regularises brands and outlets with few articles towards the global mean.
    """
    observations = _load_observations(spark, data_dir)
    brands = fit_crossed_effects(
        observations, "brand", "source_domain", iterations, shrinkage
    )
    return brands.withColumnRenamed("n", "n_articles")
