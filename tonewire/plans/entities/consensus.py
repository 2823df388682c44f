"""Combine the entity models and the gazetteer by majority vote."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, inline, lit, struct

from tonewire.functions.annotations import chunk_entities
from tonewire.functions.entries import typed_names
from tonewire.functions.tags import tagged_entities
from tonewire.models.gazetteer import Gazetteer
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.crawl import read_english_articles, prepare_articles
from tonewire.sources.tables import read_table


def consensus_entities(
    spark: SparkSession, data_dir: str, *, min_sources: int = 2
) -> DataFrame:
    """Return the entities in English headlines that at least ``min_sources`` sources agree on.

    The sources are the gazetteer and the two entity models. Each entity gets the type with the
    most votes. Ties are broken in favour of the gazetteer's type, then by code point order.
    """
    headlines = prepare_articles(read_english_articles(spark, data_dir)).select(
        "article_id", "text"
    )
    tags = read_table(spark, data_dir, "token_annotations").select(
        "article_id", "tokens"
    )
    sources = [
        (
            Gazetteer.load(spark, data_dir).add_entities(
                repartition_small_scan(headlines)
            ),
            col("entities"),
        ),
        (read_table(spark, data_dir, "entity_annotations"), chunk_entities()),
        (repartition_small_scan(tags), tagged_entities("tokens")),
    ]
    # Bitmask with one bit per source (the lowest is the gazetteer), so duplicate votes count once.
    source_votes = (
        df.select(
            "article_id", inline(typed_names(entities)), lit(1 << i).alias("voters")
        )
        for i, (df, entities) in enumerate(sources)
    )
    votes = reduce(lambda left, right: left.union(right), source_votes)
    voter_mask = bit_or("voters").alias("voters")
    type_votes = votes.groupBy("article_id", "entity", "entity_type").agg(voter_mask)

    # This join leaves the rows partitioned by article, so the final aggregation needs no shuffle.
    english_votes = type_votes.join(
        headlines.select("article_id").distinct(), "article_id"
    )
    sort_key = struct(-bit_count("voters"), -(col("voters") % 2), "entity_type")
    consensus = english_votes.groupBy("article_id", "entity").agg(
        F.min(sort_key)["entity_type"].alias("entity_type"),
        bit_count(bit_or("voters")).alias("n_sources"),
    )
    return consensus.filter(col("n_sources") >= min_sources)
