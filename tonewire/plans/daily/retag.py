"""Incrementally update stored entity lists when phrases are added to the gazetteer."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, coalesce, col, lit

from tonewire.models.gazetteer import Gazetteer, matches_as_entities
from tonewire.operators.annotate import predict_entities
from tonewire.operators.barrier import with_optimizer_barrier
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.crawl import read_english_articles, prepare_articles
from tonewire.sources.merge_table import MergeTable, latest_version_by
from tonewire.sources.scratch import materialize, output_path
from tonewire.sources.tables import read_table


def entity_list_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the (article_id, entities) merge table of articles with at least one entity."""
    return MergeTable(
        spark, path, latest_version_by(["article_id"]), keys=["article_id"]
    )


def retag(headlines: DataFrame, phrases: DataFrame, table: MergeTable) -> DataFrame:
    """Upsert entity lists changed by new phrases into ``table``; return the old and new lists.

    ``phrases`` is the full gazetteer, with ``is_new`` set on added phrases. A list can only change
    if an added phrase is now among its matches, so only those articles are shuffled and written.
    """
    matched = with_optimizer_barrier(
        Gazetteer(phrases).with_matches(headlines, "text"), "matches"
    )
    affected = matched.filter(array_contains("matches.is_new", True))
    retagged = affected.select(
        "article_id", matches_as_entities("matches").alias("new_entities")
    )
    old_entities = coalesce("entities", array()).alias("old_entities")
    joined = retagged.distinct().join(table.read(), "article_id", "left")
    compared = joined.select("article_id", old_entities, "new_entities")
    changes = materialize(
        compared.filter(col("old_entities") != col("new_entities")), "changes"
    )
    table.merge(changes.select("article_id", col("new_entities").alias("entities")))
    return changes


def retag_after_gazetteer_update(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2022-04-01",
    output: str | None = None
) -> DataFrame:
    """Store and return the entity changes caused by phrases added on or after ``since``.

    An empty table is first seeded using the gazetteer as it was before that date.
    """
    is_new = coalesce(col("added_on") >= dt.date.fromisoformat(since), lit(False))
    gazetteer = read_table(spark, data_dir, "gazetteer")
    phrases = gazetteer.select("phrase", "entity_type", is_new.alias("is_new"))
    articles = prepare_articles(read_english_articles(spark, data_dir))
    headlines = repartition_small_scan(articles.select("article_id", "text"))

    table = entity_list_table(spark, output_path(spark, output))
    if not table.exists():
        previous_gazetteer = Gazetteer(phrases.filter(~col("is_new")))
        table.merge(
            predict_entities(headlines, previous_gazetteer, drop_empty=True)
            .drop("text")
            .distinct()
        )
    return retag(headlines, phrases, table)
