"""Analyse the co-occurrence graph, which links entities mentioned in the same headline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, explode

from tonewire.functions.entries import entity_names
from tonewire.functions.tone import valid_score
from tonewire.operators.cooccurrence import Cooccurrence
from tonewire.operators.graph import connected_components, shared_group_pagerank
from tonewire.operators.joins import join_skewed
from tonewire.sources.archive import read_archive_articles

MIN_SHARED_ARTICLES = 2
DAMPING = 0.85

# Two entities are clustered if the Jaccard similarity of their articles is at least 1 / this value.
CLUSTER_SHARE_DENOMINATOR = 20


def _build_cooccurrence(
    spark: SparkSession, data_dir: str, *measures: Column
) -> Cooccurrence:
    articles = read_archive_articles(spark, data_dir)
    return Cooccurrence(articles.select(entity_names().alias("names"), *measures))


def entity_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List co-occurring entity pairs with their lift and mean sentiment score.

    A pair must share at least two articles. Its ``lift`` is the ratio of the observed article count
    to the count expected if the two entities were independent.
    """
    cooccurrence = _build_cooccurrence(spark, data_dir, valid_score().alias("score"))
    pairs = cooccurrence.pair_counts(
        MIN_SHARED_ARTICLES, avg("score").alias("mean_score")
    )
    # Cast to double, since products of counts can overflow a 64-bit integer.
    count_product = col("n_a").cast("double") * col("n_b")
    lift = col("n_shared") * float(cooccurrence.n_articles) / count_product
    return cooccurrence.with_name_counts(pairs).select(
        col("a").alias("entity_a"),
        col("b").alias("entity_b"),
        col("n_shared").alias("n_articles"),
        lift.alias("lift"),
        "mean_score",
    )


def entity_influence_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Rank entities by weighted PageRank in the co-occurrence graph.

    An edge's weight is the number of articles its two entities share. ``strength`` is the sum of an
    entity's edge weights, and ``influence`` sums to 1 over all entities that have an edge.
    """
    cooccurrence = _build_cooccurrence(spark, data_dir)
    members = cooccurrence.shared_mentions().toDF("group", "node")
    ranks = shared_group_pagerank(members, iterations, DAMPING)
    endpoints = cooccurrence.pair_counts(1).select(
        explode(array("a", "b")).alias("node")
    )
    node_stats = endpoints.groupBy("node").count().join(ranks, "node")
    return node_stats.toDF("entity", "n_links", "strength", "influence")


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring entities into connected components.

    Two entities are linked if they share at least two articles and have a Jaccard similarity of at
    least 1/20. Each cluster is named after its first entity in code point order.
    """
    cooccurrence = _build_cooccurrence(spark, data_dir)
    pairs = cooccurrence.with_name_counts(cooccurrence.pair_counts(MIN_SHARED_ARTICLES))
    union_size = col("n_a") + col("n_b") - col("n_shared")
    members = connected_components(
        pairs.filter(CLUSTER_SHARE_DENOMINATOR * col("n_shared") >= union_size)
    )
    with_sizes = join_skewed(
        members, members.groupBy("component").count(), ["component"]
    )
    return with_sizes.toDF("entity", "cluster_name", "cluster_size")
