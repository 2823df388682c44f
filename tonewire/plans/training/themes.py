"""Unsupervised training on crawl data: token embeddings and headline topics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    explode,
    lit,
    signum,
    struct,
    when,
    zip_with,
)

from tonewire.models.embeddings import learn_embeddings
from tonewire.operators.copies import deduplicate_with_counts
from tonewire.operators.joins import join_broadcast_if_small
from tonewire.operators.sizing import repartition_small_scan
from tonewire.plans.text.headlines import embed_headlines
from tonewire.sources.crawl import read_english_articles
from tonewire.sources.scratch import materialize, output_path
from tonewire.sources.sinks import create_table
from tonewire.sources.tables import read_table, get_table_path


def train_token_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = 32,
    min_count: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train case-sensitive token embeddings on English titles and bodies.

    They are saved as the ``token_vectors`` table in the model store ``output``. ``polarity`` is
    the sign of a token's lexicon weight, joined after training to evaluate the vectors.
    """
    articles = read_english_articles(spark, data_dir).select(
        "article_id", "title", "maintext"
    )
    exploded_text = explode(array("title", "maintext")).alias("text")
    texts = deduplicate_with_counts(repartition_small_scan(articles)).select(
        exploded_text
    )
    path = get_table_path(output_path(spark, output), "token_vectors")
    vectors = create_table(learn_embeddings(texts, dimensions, min_count), path)

    polarities = read_table(spark, data_dir, "lexicon").select(
        col("term").alias("token"), signum("weight").cast("int").alias("polarity")
    )
    return vectors.join(polarities, "token", "left").select(
        "token", "n_occurrences", "polarity", "vector"
    )


def _squared_distance(left: Column | str, right: Column | str) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def headline_topics(
    spark: SparkSession, data_dir: str, *, n_topics: int = 12, output: str | None = None
) -> DataFrame:
    """Cluster English headlines into topics using k-means on their mean embeddings.

    The (topic, centre) table of centroids is saved to ``output`` for :func:`assign_topics`.
    """
    embeddings = embed_headlines(spark, data_dir).filter(col("n_known") > 0)
    points = materialize(
        embeddings.select("article_id", "embedding"), "headline_vectors"
    )
    points = points.withColumn("features", array_to_vector("embedding"))
    if points.isEmpty():
        clustered = points.withColumn("topic", lit(0))
    else:
        # Spark's block solver fails if there are fewer distinct points than topics.
        kmeans = KMeans(
            k=n_topics, predictionCol="topic", maxIter=10, seed=0, solver="row"
        )
        clustered = kmeans.fit(points).transform(points)

    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    centroids = create_table(
        clustered.groupBy("topic").agg(centroid), output_path(spark, output)
    )
    distance = _squared_distance("embedding", "centre").alias("distance")
    return join_broadcast_if_small(clustered, centroids, "topic").select(
        "article_id", "topic", distance
    )


def assign_topics(embeddings: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the nearest centroid's ``topic`` and squared ``distance`` to rows with an ``embedding``."""
    candidates = (
        struct(
            _squared_distance("embedding", lit(row["centre"])).alias("distance"),
            lit(row["topic"]).alias("topic"),
        )
        for row in centroids.collect()
    )
    nearest = when(col("embedding").isNotNull(), array_min(array(*candidates)))
    return embeddings.withColumn("nearest", nearest).select(
        *embeddings.columns, "nearest.topic", "nearest.distance"
    )
