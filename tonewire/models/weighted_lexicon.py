"""A sentiment plug-in that sums lexicon term weights instead of counting matches.

If s is the total weight of a text's tokens, the positive, neutral and negative probabilities are
the softmax of (s, 1, -s). A text is therefore neutral unless s exceeds 1 or falls below -1.
Weights are summed as fixed-point decimals, so neither summation order nor rounding error can push
a text across that threshold. This module also serves as a template for plug-ins.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list

from tonewire.functions.text import python_token_pattern
from tonewire.models.base import SentimentModel
from tonewire.models.lexicon import join_terms, filter_sentiment_terms
from tonewire.models.plugin import PluginSentimentModel, PredictFn
from tonewire.operators.joins import annotate_distinct_texts
from tonewire.operators.shipping import register_pickle_by_value
from tonewire.operators.sizing import collect_if_small
from tonewire.sources.tables import read_table

MAX_BROADCAST_TERMS = 250_000
NEUTRAL_LOGIT = 1.0

# Beyond this sum the probabilities are exactly 0 and 1 in double precision.
_SATURATION = 1000

# Weights are represented as fixed-point integers with this many decimal places.
_DECIMAL_PLACES = 15
_BATCH_SIZE = 10_000


def load_weighted_lexicon(
    spark: SparkSession, store: str, max_broadcast_terms: int = MAX_BROADCAST_TERMS
) -> SentimentModel:
    """Load the model from the ``lexicon`` table, using a join if it is too large to broadcast."""
    terms = filter_sentiment_terms(read_table(spark, store, "lexicon"))
    rows = collect_if_small(terms, max_broadcast_terms)
    if rows is None:
        return _JoinBasedLexiconModel(terms)
    scaled_weights = {
        row["term"]: _to_fixed_point(row["weight"]) for row in rows.to_pylist()
    }
    broadcast_lexicon = spark.sparkContext.broadcast(
        (scaled_weights, python_token_pattern(spark))
    )
    return PluginSentimentModel(
        lambda: _make_predictor(*broadcast_lexicon.value), _BATCH_SIZE
    )


def _to_fixed_point(weight: float) -> int:
    return round(Decimal(repr(weight)).scaleb(_DECIMAL_PLACES))


def _totals_to_probabilities(totals: Iterable[int]) -> list[list[float]]:
    limit = _SATURATION * 10**_DECIMAL_PLACES
    scores = np.array(
        [max(-limit, min(total, limit)) / 10**_DECIMAL_PLACES for total in totals]
    )
    logits = np.column_stack([scores, np.full(len(scores), NEUTRAL_LOGIT), -scores])
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).tolist()


def _make_predictor(weights: dict[str, int], pattern: re.Pattern) -> PredictFn:
    def predict(texts: list[str | None]) -> list[list[float]]:
        lookups = (
            map(weights.get, map(str.lower, pattern.findall(text or "")))
            for text in texts
        )
        return _totals_to_probabilities(
            sum(filter(None, text_weights)) for text_weights in lookups
        )

    return predict


def _predict_from_weights(lists: list[list[float] | None]) -> list[list[float]]:
    return _totals_to_probabilities(
        sum(map(_to_fixed_point, weights or ())) for weights in lists
    )


@dataclass(frozen=True)
class _JoinBasedLexiconModel:
    terms: DataFrame

    def add_sentiment(self, articles: DataFrame) -> DataFrame:
        def look_up_weights(texts: DataFrame) -> DataFrame:
            weights = collect_list("weight").alias("weights")
            return join_terms(texts, self.terms).groupBy("text_key").agg(weights)

        with_weights = annotate_distinct_texts(articles, "text", look_up_weights)
        model = PluginSentimentModel(lambda: _predict_from_weights, _BATCH_SIZE)
        return model.add_sentiment_of(with_weights, col("weights")).drop("weights")


register_pickle_by_value(__name__)
