"""Model interfaces used by the jobs."""

from typing import Protocol

from pyspark.sql import DataFrame

ENTITIES_TYPE = "array<array<string>>"


class EntityModel(Protocol):
    """Extracts named entities from a text."""

    def add_entities(self, articles: DataFrame) -> DataFrame:
        """Add non-null ``entities``, one [name, type] per entity in ``text``, keeping all rows."""


class SentimentModel(Protocol):
    """Classifies a text as positive, neutral or negative."""

    def add_sentiment(self, articles: DataFrame) -> DataFrame:
        """Add ``sentiment``, class probabilities and ``score`` for ``text``, keeping all rows."""
