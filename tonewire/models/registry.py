"""Model registries that let a job's configuration select models by name.

A loader is a function ``(spark, store) -> model``, where ``store`` is the directory containing
dictionaries and saved weights. To add a model, register a loader::

    SENTIMENT_MODELS.register("mine", lambda spark, store: PluginSentimentModel(load_my_model))

Use the ``--models`` CLI option to import a module that registers custom loaders.
"""

from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from tonewire.config import validate_string
from tonewire.models import spark_nlp, transformers
from tonewire.models.base import EntityModel, SentimentModel
from tonewire.models.classifier import SentimentClassifier
from tonewire.models.embedding_tagger import EmbeddingTagger
from tonewire.models.feature_tagger import FeatureTagger
from tonewire.models.gazetteer import Gazetteer
from tonewire.models.lexicon import Lexicon
from tonewire.models.weighted_lexicon import load_weighted_lexicon

Model = TypeVar("Model")


class ModelRegistry(Generic[Model]):
    """A registry of named loaders for one kind of model."""

    def __init__(self, kind: str):
        self.kind = kind
        self._loaders: dict[str, Callable[[SparkSession, str | None], Model]] = {}
        self._stored: set[str] = set()

    def register(
        self,
        name: str,
        loader: Callable[[SparkSession, str | None], Model],
        needs_store: bool = False,
    ) -> None:
        """Register a loader under ``name``, replacing any existing entry."""
        self._loaders[validate_string(name, "Model name")] = loader
        self._stored.discard(name)
        if needs_store:
            self._stored.add(name)

    def names(self) -> list[str]:
        """Return the registered model names in sorted order."""
        return sorted(self._loaders)

    def check(self, name: object) -> str:
        """Validate that ``name`` is registered and return it."""
        if validate_string(name, "Model name") not in self._loaders:
            raise ValueError(
                f"Unknown {self.kind} model {name!r}; choose from {self.names()}."
            )
        return name

    def load(self, spark: SparkSession, name: str, store: str | None = None) -> Model:
        """Load a model by name, reading any required artifacts from the ``store`` directory."""
        if self.check(name) in self._stored and store is None:
            raise ValueError(
                f"The {self.kind} model {name!r} needs a model store to load from."
            )
        return self._loaders[name](spark, store)


ENTITY_MODELS: ModelRegistry[EntityModel] = ModelRegistry("entity")
SENTIMENT_MODELS: ModelRegistry[SentimentModel] = ModelRegistry("sentiment")


def _register_built_in_models() -> None:
    for name, loader in (
        ("gazetteer", Gazetteer.load),
        (FeatureTagger.NAME, FeatureTagger.load),
        (EmbeddingTagger.NAME, EmbeddingTagger.load),
        (transformers.TOKEN_CLASSIFIER, transformers.load_token_classifier),
        (transformers.EMBEDDING_TAGGER, transformers.load_embedding_tagger),
    ):
        ENTITY_MODELS.register(name, loader, needs_store=True)

    for name, loader in (
        ("lexicon", Lexicon.load),
        ("weighted_lexicon", load_weighted_lexicon),
        (SentimentClassifier.NAME, SentimentClassifier.load),
        (transformers.SENTIMENT_CLASSIFIER, transformers.load_sentiment_classifier),
    ):
        SENTIMENT_MODELS.register(name, loader, needs_store=True)

    for name in spark_nlp.ENTITY_CHAINS:
        ENTITY_MODELS.register(
            name,
            lambda spark, store, name=name: spark_nlp.load_entity_pipeline(spark, name),
        )
    SENTIMENT_MODELS.register(
        spark_nlp.FINANCE_SENTIMENT,
        lambda spark, store: spark_nlp.load_sentiment_pipeline(
            spark_nlp.FINANCE_SENTIMENT
        ),
    )


_register_built_in_models()
