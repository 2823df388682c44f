"""Entity models based on word-level BIO (begin, inside, outside) tagging."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    transform,
)

from tonewire.functions.tags import chunk_spans
from tonewire.functions.text import extract_span_text
from tonewire.operators.barrier import with_optimizer_barrier

# Match a word and its leading whitespace, following the annotators' tokenization: an initial with
# its dot, a non-whitespace run without leading or trailing punctuation, or one punctuation mark.
_PUNCTUATION = '.,;:!?%"«»'
_WORD_PATTERN = rf"(?U)\G\s*+(\p{{Lu}}\.(?=\s)|[^\s{_PUNCTUATION}]++(?:[{_PUNCTUATION}][^\s{_PUNCTUATION}]++)*+|\S)"


class WordTagger(ABC):
    """Base class that adapts a word-level tagger to extract entities from raw text."""

    @abstractmethod
    def with_tags(self, df: DataFrame) -> DataFrame:
        """Add ``tags``, with one tag per element of ``words``, preserving every row."""

    def add_entities(self, articles: DataFrame) -> DataFrame:
        """Add ``entities``, whose names are exact substrings of ``text``."""
        text = coalesce("text", lit(""))
        spaced, words = (
            regexp_extract_all(text, lit(_WORD_PATTERN), group) for group in (0, 1)
        )
        tagged = self.with_tags(articles.withColumn("words", words)).withColumns(
            {"spaced": spaced, "tokens": arrays_zip(col("tags").alias("tag"))}
        )
        entities = transform(chunk_spans("tokens"), _span_to_entity).alias("entities")
        return with_optimizer_barrier(tagged, "spaced").select(
            *articles.columns, entities
        )


def _span_to_entity(span: Column) -> Column:
    name = extract_span_text("words", "spaced", span["first_token"], span["last_token"])
    return array(name, span["entity_type"])
