"""Adapters for Spark ML pipelines that emit annotations, such as pretrained Spark NLP pipelines.

The loaders require the optional ``spark-nlp`` package and its JAR, and download model weights.
"""

import importlib
from collections.abc import Callable
from dataclasses import dataclass
from types import ModuleType

from pyspark.ml import Pipeline, Transformer
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_list,
    flatten,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from tonewire.functions.annotations import (
    chunk_entities,
    class_probability,
    first_class,
    first_label,
)
from tonewire.functions.text import MODEL_TOKEN_LIMIT, extract_matches
from tonewire.functions.tone import CLASSES, argmax_label, sentiment_columns
from tonewire.operators.joins import annotate_distinct_texts

# Pretrained Spark NLP models. Each entity model lists (annotator, weights, output column) stages.
ENTITY_CHAINS = {
    "xlnet_base": [
        ("XlnetForTokenClassification", "xlnet_base_token_classifier_conll03", "tags")
    ],
    "ner_conll_bert_base_cased": [
        ("BertEmbeddings", "bert_base_cased", "vectors"),
        ("NerDLModel", "ner_conll_bert_base_cased", "tags"),
    ],
}
FINANCE_SENTIMENT = "classifierdl_bertwiki_finance_sentiment_pipeline"

# A window of this many characters always fits the subword token limit, including special tokens.
WINDOW_CHARS = MODEL_TOKEN_LIMIT - 12

# Window boundaries in order of preference: end of text, end of sentence, end of word, hard cut.
_WINDOW_PATTERN = (
    rf"(?s).{{1,{WINDOW_CHARS}}}\z|.{{1,{WINDOW_CHARS - 2}}}[.!?]\s"
    rf"|.{{1,{WINDOW_CHARS - 1}}}\s|.{{{WINDOW_CHARS}}}"
)


@dataclass(frozen=True)
class AnnotationPipeline:
    """A fitted pipeline that reads ``text`` and adds ``ner_chunk`` or ``class`` annotations.

    These pipelines truncate input beyond their length limit, so long texts are split into windows.
    """

    pipeline: Transformer

    def add_entities(self, articles_df: DataFrame) -> DataFrame:
        """Add ``entities`` from the pipeline's NER chunks."""

        def concat_entities(windows: GroupedData) -> DataFrame:
            entity_lists = sort_array(collect_list(struct("position", "entities")))[
                "entities"
            ]
            return windows.agg(flatten(entity_lists).alias("entities"))

        return _annotate_in_windows(articles_df, self._entities, concat_entities)

    def add_sentiment(self, articles_df: DataFrame) -> DataFrame:
        """Add sentiment from the first class annotation, averaged over windows for long texts."""

        def average_sentiment(windows: GroupedData) -> DataFrame:
            means = [avg(name) for name in CLASSES]
            columns = sentiment_columns(argmax_label(*means), *means)
            return windows.agg(*(value.alias(name) for name, value in columns.items()))

        return _annotate_in_windows(articles_df, self._sentiment, average_sentiment)

    def _entities(self, texts_df: DataFrame) -> DataFrame:
        entities = coalesce(chunk_entities(), array()).alias("entities")
        return self.pipeline.transform(texts_df).select(*texts_df.columns, entities)

    def _sentiment(self, texts_df: DataFrame) -> DataFrame:
        probabilities = (class_probability(first_class(), name) for name in CLASSES)
        columns = sentiment_columns(first_label(), *probabilities)
        return (
            self.pipeline.transform(texts_df)
            .withColumns(columns)
            .select(*texts_df.columns, *columns)
        )


def _annotate_in_windows(
    articles_df: DataFrame,
    annotate: Callable[[DataFrame], DataFrame],
    combine: Callable[[GroupedData], DataFrame],
) -> DataFrame:
    """Annotate short texts directly and long texts in windows. Only long texts need a shuffle."""

    def annotate_long_texts(texts_df: DataFrame) -> DataFrame:
        windows = posexplode(extract_matches("text", _WINDOW_PATTERN)).alias(
            "position", "text"
        )
        return combine(
            annotate(texts_df.select("text_key", windows)).groupBy("text_key")
        )

    is_long = zeroifnull(length("text")) > WINDOW_CHARS
    annotated_long_df = annotate_distinct_texts(
        articles_df.filter(is_long), "text", annotate_long_texts
    )
    return annotate(articles_df.filter(~is_long)).unionByName(annotated_long_df)


def _import_spark_nlp(module: str) -> ModuleType:
    try:
        return importlib.import_module(f"sparknlp.{module}")
    except ImportError as exc:
        raise ImportError(
            "This model needs the spark-nlp package and its jar."
        ) from exc


def load_entity_pipeline(spark: SparkSession, name: str) -> AnnotationPipeline:
    """Download one of :data:`ENTITY_CHAINS` and add tokenizer and NER converter stages."""
    annotators = _import_spark_nlp("annotator")
    stages = [
        _import_spark_nlp("base")
        .DocumentAssembler()
        .setInputCol("text")
        .setOutputCol("document")
    ]

    def add_stage(annotator, input_cols: list[str], output_col: str) -> list[str]:
        stages.append(annotator.setInputCols(input_cols).setOutputCol(output_col))
        return [*input_cols, output_col]

    tokenized_cols = available_cols = add_stage(
        annotators.Tokenizer(), ["document"], "tokens"
    )
    for class_name, model_name, output_col in ENTITY_CHAINS[name]:
        annotator = getattr(annotators, class_name).pretrained(model_name, "en")
        if class_name.endswith("ForTokenClassification"):
            annotator.setCaseSensitive(True)
        if class_name.endswith(("ForTokenClassification", "Embeddings")):
            annotator.setMaxSentenceLength(MODEL_TOKEN_LIMIT)
        available_cols = add_stage(annotator, available_cols, output_col)
    add_stage(annotators.NerConverter(), [*tokenized_cols, "tags"], "ner_chunk")

    # No stage needs training, so fit on an empty DataFrame that only supplies the schema.
    empty_df = spark.range(0).select(lit("").alias("text"))
    return AnnotationPipeline(Pipeline(stages=stages).fit(empty_df))


def load_sentiment_pipeline(name: str) -> AnnotationPipeline:
    """Download a pretrained pipeline whose ``class`` column has the three sentiment classes."""
    return AnnotationPipeline(
        _import_spark_nlp("pretrained").PretrainedPipeline(name, "en")
    )
