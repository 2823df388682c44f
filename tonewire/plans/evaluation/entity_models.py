"""Evaluate the entity models.

Each article's entities are compared as arrays within its row, so the only shuffles are one per
input, by article, and a final one to aggregate a few counts.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from tonewire.functions.annotations import chunk_entities
from tonewire.functions.entries import typed_names
from tonewire.functions.metrics import precision_recall_f1
from tonewire.functions.tags import chunk_spans, tagged_entities
from tonewire.models.base import EntityModel
from tonewire.models.feature_tagger import FeatureTagger
from tonewire.models.fitting import held_out_rows, training_rows
from tonewire.models.registry import ENTITY_MODELS
from tonewire.operators.copies import deduplicate_articles
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.tables import read_table


def _read_predictions(
    spark: SparkSession, data_dir: str, table: str, column: str, entities: Column
) -> DataFrame:
    """Return ``article_id`` and ``entities``, one row per article whose ``column`` is not null."""
    df = read_table(spark, data_dir, table).select("article_id", column)
    return deduplicate_articles(
        repartition_small_scan(df.filter(col(column).isNotNull())), entities
    )


def _distinct_typed_names(entities: Column | str) -> Column:
    return array_distinct(typed_names(entities))


def _count_by_type(articles: DataFrame, arrays: dict[str, Column]) -> DataFrame:
    """Count the items in each named array per ``entity_type``."""
    labelled = [
        struct(lit(name).alias("list"), items["entity_type"].alias("types"))
        for name, items in arrays.items()
    ]
    items = articles.select(inline(array(*labelled))).select(
        "list", explode("types").alias("entity_type")
    )
    counts = (count_if(col("list") == name).alias(name) for name in arrays)
    return items.groupBy("entity_type").agg(*counts)


def _compute_metrics_by_type(articles: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 per type for ``predicted`` against ``marked``."""
    arrays = {
        "n_true": col("marked"),
        "n_predicted": col("predicted"),
        "n_correct": array_intersect("marked", "predicted"),
    }
    return _count_by_type(articles, arrays).withColumns(precision_recall_f1())


def entity_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the entity sets that the two entity models predict for the same headlines.

    Per type, ``agreement`` is the Jaccard similarity of the two models' predictions.
    """
    from_chunks = _distinct_typed_names(chunk_entities()).alias("chunks")
    from_tags = _distinct_typed_names(tagged_entities("tokens")).alias("tags")
    joined = _read_predictions(
        spark, data_dir, "entity_annotations", "ner_chunk", from_chunks
    ).join(
        _read_predictions(spark, data_dir, "token_annotations", "tokens", from_tags),
        "article_id",
    )
    arrays = {
        "n_both": array_intersect("chunks", "tags"),
        "n_chunks_only": array_except("chunks", "tags"),
        "n_tags_only": array_except("tags", "chunks"),
    }
    agreement = col("n_both") / sum(col(name) for name in arrays)
    return _count_by_type(joined, arrays).withColumn("agreement", agreement)


def evaluate_entity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the token-tagging model against human tags, with entity-level metrics per type.

    A predicted chunk is correct only if its first token, last token and type all match.
    """
    spans = chunk_spans("tokens")
    joined = _read_predictions(
        spark, data_dir, "tagged_headlines", "tokens", spans.alias("marked")
    ).join(
        _read_predictions(
            spark, data_dir, "token_annotations", "tokens", spans.alias("predicted")
        ),
        "article_id",
    )
    return _compute_metrics_by_type(joined)


def compare_entity_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = ("gazetteer", FeatureTagger.NAME),
    model_store: str | None = None,
) -> DataFrame:
    """Evaluate registered entity models on the held-out human tags, to choose one for the job.

    Models tokenize text differently, so each headline's distinct names and types are compared,
    not token positions. Without a ``model_store``, the feature tagger is first fitted on the
    training folds, and dictionaries are loaded from the data directory.
    """
    tagged = read_table(spark, data_dir, "tagged_headlines")
    headlines = repartition_small_scan(held_out_rows(tagged)).select(
        array_join("tokens.word", " ").alias("text"),
        _distinct_typed_names(tagged_entities("tokens")).alias("marked"),
    )

    def load_model(name: str) -> EntityModel:
        if name == FeatureTagger.NAME and model_store is None:
            return FeatureTagger.fit(repartition_small_scan(training_rows(tagged)))
        return ENTITY_MODELS.load(spark, name, model_store or data_dir)

    def evaluate_model(name: str) -> DataFrame:
        with_entities = load_model(name).add_entities(headlines)
        predictions = with_entities.withColumn(
            "predicted", _distinct_typed_names("entities")
        )
        return _compute_metrics_by_type(predictions).select(
            lit(name).alias("model"), "*"
        )

    return reduce(lambda left, right: left.union(right), map(evaluate_model, models))
