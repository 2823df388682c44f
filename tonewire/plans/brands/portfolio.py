"""Sector share of voice and ownership rollups for tracked brands, across all their aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    first,
    sort_array,
    to_json,
    when,
)

from tonewire.functions.dates import week_start
from tonewire.functions.entries import entity_names
from tonewire.functions.text import text_key
from tonewire.models.gazetteer import Gazetteer, matched_brand_ids
from tonewire.operators.graph import find_ancestors
from tonewire.operators.joins import join_broadcast_if_small
from tonewire.operators.ranking import share_of_group_total
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.archive import read_scored_articles
from tonewire.sources.crawl import read_english_articles
from tonewire.sources.tables import read_table


def sector_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly share of its sector's headlines from the raw crawl.

    An article counts once for each brand it mentions under any alias. Weeks start on Monday and
    are based on crawl date. Shares sum to 1 within each week and sector.
    """
    titles_df = repartition_small_scan(
        read_english_articles(spark, data_dir).select(
            "article_id", "date_crawled", "title"
        )
    )
    matched_df = Gazetteer.load(spark, data_dir, "brand_id").with_matches(
        titles_df, "title"
    )
    coverage_df = matched_df.select(
        "article_id",
        week_start("date_crawled").alias("week"),
        explode(matched_brand_ids()).alias("brand_id"),
    )
    weekly_df = coverage_df.groupBy("week", "brand_id").agg(
        count_distinct("article_id").alias("n_articles")
    )
    brands_df = read_table(spark, data_dir, "brands").filter(col("sector").isNotNull())
    share = share_of_group_total("n_articles", "week", "sector").alias("share")
    return weekly_df.join(brands_df, "brand_id").select(
        "week", "brand_id", "brand_name", "sector", "n_articles", share
    )


def owner_group_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up brand coverage and sentiment through an ownership hierarchy of any depth.

    An article that mentions several members of a group counts once for that group.
    """
    brands_df = read_table(spark, data_dir, "brands")
    ancestors_df = find_ancestors(
        brands_df.select("brand_id", "parent_id").toDF("node", "parent")
    )
    members_df = ancestors_df.toDF("member", "brand_id")
    aliases_df = read_table(spark, data_dir, "gazetteer").select(
        "phrase", col("brand_id").alias("member")
    )

    # Articles with the same entity names map to the same groups, so pre-aggregate before the join.
    preaggregated_df = (
        read_scored_articles(spark, data_dir)
        .groupBy(sort_array(entity_names()).alias("names"))
        .agg(count("*").alias("n"), F.sum("score").alias("total"))
        .withColumn("bundle", text_key(to_json("names")))
    )
    mentions_df = preaggregated_df.select(
        "bundle", "n", "total", explode("names").alias("phrase")
    )
    matched_df = join_broadcast_if_small(
        mentions_df, aliases_df.join(members_df, "member"), "phrase"
    )
    deduplicated_df = matched_df.groupBy("bundle", "brand_id").agg(
        first("n").alias("n"),
        first("total").alias("total"),
        bool_or(col("member") == col("brand_id")).alias("is_own"),
    )
    coverage_df = deduplicated_df.groupBy("brand_id").agg(
        F.sum(when(col("is_own"), col("n"))).alias("own_articles"),
        F.sum("n").alias("group_articles"),
        (F.sum("total") / F.sum("n")).alias("group_score"),
    )

    member_counts_df = members_df.groupBy("brand_id").agg(count("*").alias("n_members"))
    groups_df = brands_df.select("brand_id", "brand_name").join(
        member_counts_df, "brand_id"
    )
    return groups_df.join(coverage_df, "brand_id", "left").fillna(
        0, ["own_articles", "group_articles"]
    )
