"""Rank entities by news coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    inline,
    unix_date,
    zeroifnull,
)

from tonewire.functions.dates import utc_date, week_start
from tonewire.functions.entries import (
    ARCHIVE_ENTRIES,
    entity_names,
    entry_name,
    typed_names,
)
from tonewire.operators.ranking import top_k_per_group
from tonewire.operators.sketches import frequent_items
from tonewire.sources.archive import (
    read_archive_articles,
    read_archive_rows,
    publish_day,
)


def top_entities_per_day(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """List the top entities by article count for each day and entity type.

    Repeated mentions within an article count once. Ties are broken by entity name.
    """
    mentions = read_archive_articles(spark, data_dir).select(
        publish_day(), inline(array_distinct(typed_names()))
    )
    counts = mentions.groupBy("day", "entity_type", "entity").agg(
        count("*").alias("n_articles")
    )
    ranked = top_k_per_group(
        counts, ["day", "entity_type"], [desc("n_articles"), "entity"], top
    )
    return ranked.select("day", "entity_type", "place", "entity", "n_articles")


def trending_entities(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """List the entities whose coverage grew most from one calendar week to the next.

    ``growth`` is (``n_articles`` + 1) / (``n_before`` + 1), so it is finite for new entities too.
    """
    mentions = read_archive_articles(spark, data_dir).select(
        week_start(utc_date("date_publish")).alias("week"),
        explode(entity_names()).alias("entity"),
    )
    weekly_counts = mentions.groupBy("entity", "week").agg(
        count("*").alias("n_articles")
    )

    previous_week = (
        Window.partitionBy("entity").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    compared = weekly_counts.withColumn(
        "n_before", zeroifnull(F.sum("n_articles").over(previous_week))
    )
    trending = compared.filter(col("n_articles") > col("n_before")).withColumn(
        "growth", (col("n_articles") + 1) / (col("n_before") + 1)
    )
    order_by = [desc("growth"), desc("n_articles"), "entity"]
    ranked = top_k_per_group(trending, ["week"], order_by, top)
    return ranked.select("week", "place", "entity", "n_articles", "n_before", "growth")


def approx_frequent_entities(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find entities with at least ``min_share`` of all mentions, using a frequent-items sketch.

    Rows are not deduplicated. See :func:`frequent_items` for the error bounds.
    """
    entries = read_archive_rows(spark, data_dir).select(
        explode(ARCHIVE_ENTRIES).alias("entry")
    )
    frequent = frequent_items(
        entries.select(entry_name("entry").alias("name")), "name", min_share
    )
    return frequent.toDF("entity", "n_mentions", "total_mentions")
