"""Adapters for distributed inference with any Python model.

A plugin is a ``load`` function that returns a ``predict`` function. Each Python worker calls
``load`` once, then calls ``predict`` with lists of texts (nulls are passed as ``None``).
``predict`` must return one result per text, in input order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tonewire.config import validate_count
from tonewire.functions.tone import argmax_label, sentiment_columns
from tonewire.models.base import ENTITIES_TYPE
from tonewire.models.word_tagger import WordTagger
from tonewire.operators.shipping import register_pickle_by_value

PredictFn = Callable[[list], Sequence]


@dataclass(frozen=True)
class _Plugin:
    load: Callable[[], PredictFn]
    batch_size: int = 1024

    def __post_init__(self) -> None:
        validate_count(self.batch_size, "Batch size")

    def _as_function(
        self,
        spark: SparkSession,
        result_type: str,
        to_arrow: Callable[[list, list], pa.Array],
    ) -> Callable[[Column | str], Column]:
        load, batch_size = self.load, self.batch_size
        # Workers reuse broadcast values across tasks, so this caches the loaded model per worker.
        model_cache = spark.sparkContext.broadcast({})

        @arrow_udf(result_type)
        def run_model(column):
            if "predict" not in model_cache.value:
                model_cache.value["predict"] = load()
            texts, results = column.to_pylist(), []
            for start in range(0, len(texts), batch_size):
                batch = texts[start : start + batch_size]
                predictions = list(model_cache.value["predict"](batch))
                if len(predictions) != len(batch):
                    raise ValueError(
                        f"The model returned {len(predictions)} results for {len(batch)} texts."
                    )
                results += predictions
            return to_arrow(texts, results)

        return run_model


class PluginSentimentModel(_Plugin):
    """Adapter for a model that predicts (positive, neutral, negative) probabilities per text."""

    def add_sentiment(self, articles_df: DataFrame) -> DataFrame:
        """Add the predicted probabilities, sentiment score and most likely label for ``text``."""
        return self.add_sentiment_of(articles_df, make_valid_utf8("text"))

    def add_sentiment_of(
        self, articles_df: DataFrame, model_input: Column
    ) -> DataFrame:
        """Add sentiment columns predicted from ``model_input`` instead of ``text``."""
        predict = self._as_function(
            articles_df.sparkSession, "array<double>", _probabilities_to_arrow
        )
        probabilities = [col("probabilities")[index] for index in range(3)]
        columns = sentiment_columns(argmax_label(*probabilities), *probabilities)
        scored_df = articles_df.withColumn("probabilities", predict(model_input))
        return scored_df.withColumns(columns).drop("probabilities")


class PluginEntityModel(_Plugin):
    """Adapter for a model that returns a list of (name, type) pairs per text."""

    def add_entities(self, articles_df: DataFrame) -> DataFrame:
        """Add the ``entities`` that the model finds in ``text``."""
        predict = self._as_function(
            articles_df.sparkSession, ENTITIES_TYPE, _entities_to_arrow
        )
        return articles_df.withColumn("entities", predict(make_valid_utf8("text")))


class PluginWordTagger(_Plugin, WordTagger):
    """Adapter for a model that takes each text as a list of words and predicts one tag per word."""

    def with_tags(self, rows: DataFrame) -> DataFrame:
        """Add the model's ``tags`` for ``words``."""
        predict = self._as_function(rows.sparkSession, "array<string>", _tags_to_arrow)
        return rows.withColumn("tags", predict("words"))


def _tags_to_arrow(word_lists: list, results: list) -> pa.Array:
    if any(
        len(tags or ()) != len(words or ()) for words, tags in zip(word_lists, results)
    ):
        raise ValueError("The model must return one tag per word.")
    return pa.array(results, pa.list_(pa.string()))


def _probabilities_to_arrow(_: list, results: list) -> pa.Array:
    if any(len(result) != 3 for result in results):
        raise ValueError("The model must return three probabilities per text.")
    return pa.array(results).cast(pa.list_(pa.float64()))


def _entities_to_arrow(_: list, results: list) -> pa.Array:
    pairs = [
        [[name, entity_type] for name, entity_type in entities or ()]
        for entities in results
    ]
    return pa.array(pairs, pa.list_(pa.list_(pa.string())))


register_pickle_by_value(__name__)
