"""Tests of registering and loading models by name."""

import pytest

from tests.support.inspection import tuples
from tests.support.tables import article
from tonewire.models.plugin import PluginSentimentModel
from tonewire.models.registry import ENTITY_MODELS, SENTIMENT_MODELS
from tonewire.plans.daily.steps import plugin_model_inference


@pytest.mark.parametrize(
    "registry", [ENTITY_MODELS, SENTIMENT_MODELS], ids=lambda registry: registry.kind
)
def test_unknown_and_non_string_names_are_rejected(spark, registry):
    with pytest.raises(
        ValueError, match=f"Unknown {registry.kind} model 'guess'; choose from"
    ):
        registry.load(spark, "guess")
    with pytest.raises(TypeError, match="Model name is not a string"):
        registry.load(spark, 3)


def test_loading_saved_model_requires_model_store(spark):
    with pytest.raises(ValueError, match="needs a model store"):
        ENTITY_MODELS.load(spark, "gazetteer")


def test_registered_model_runs_without_job_changes(spark, make_data):
    negative_model = PluginSentimentModel(
        lambda: lambda texts: [(0.0, 0.25, 0.75)] * len(texts)
    )
    SENTIMENT_MODELS.register("gloomy", lambda spark, store: negative_model)

    scored_df = plugin_model_inference(
        spark, make_data(articles=[article(1, "wins")]), model="gloomy"
    )
    assert tuples(scored_df) == [(1, "negative", 0.0, 0.25, 0.75, -0.75)]
